"""Point-in-time lookup of daily exchange rates.

The rate of a day is the rate of the latest quoted day on or before it. Both
inputs are day-grained (bounded by the calendar, not by the event volume), so
the lookup is a union with a forward fill over a per-currency window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quoted_rates(rates: DataFrame) -> DataFrame:
    """One row per (currency, rate_day); copies of a quote collapse."""
    return rates.groupBy("currency", "rate_day").agg(F.max("rate").alias("rate"))


def rate_on_days(days: DataFrame, rates: DataFrame, currency: str, day_col: str = "day") -> DataFrame:
    """(day_col, rate): rate of ``currency`` on each distinct day of ``days``.

    Days before the first quote get null.
    """
    quotes = quoted_rates(rates.where(F.col("currency") == currency)).select(
        F.col("rate_day").alias(day_col), "rate", F.lit(0).alias("_probe")
    )
    probes = days.select(day_col).distinct().select(
        day_col, F.lit(None).cast("double").alias("rate"), F.lit(1).alias("_probe")
    )
    # Quotes sort before probes of the same day, so a quoted day sees its own rate.
    fill = Window.orderBy(day_col, "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = quotes.unionByName(probes).select(
        day_col, "_probe", F.last("rate", ignorenulls=True).over(fill).alias("rate")
    )
    return both.where(F.col("_probe") == 1).select(day_col, "rate")


def filled_rates(rates: DataFrame) -> DataFrame:
    """Gap-free daily series per currency from its first to its last quote.

    Returns (currency, rate_day, rate, quoted).
    """
    quotes = quoted_rates(rates)
    spans = quotes.groupBy("currency").agg(F.min("rate_day").alias("lo"), F.max("rate_day").alias("hi"))
    days = spans.select("currency", F.explode(F.sequence("lo", "hi")).alias("rate_day"))
    joined = days.join(quotes, ["currency", "rate_day"], "left")
    fill = (
        Window.partitionBy("currency")
        .orderBy("rate_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        "currency",
        "rate_day",
        F.last("rate", ignorenulls=True).over(fill).alias("rate"),
        F.col("rate").isNotNull().alias("quoted"),
    )

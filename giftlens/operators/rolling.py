"""Trailing statistics over ordered series and gap-free calendars.

These run after a series has been aggregated to one row per day (or week), so
an unpartitioned window sees a few hundred rows per year of data, whatever the
size of the event log behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing(order_col: str, rows: int, partition: list[str] | None = None):
    """Frame of the current row and up to ``rows - 1`` preceding rows."""
    spec = Window.partitionBy(*partition) if partition else Window
    return spec.orderBy(order_col).rowsBetween(-(rows - 1), Window.currentRow)


def ordered(order_col: str, partition: list[str] | None = None):
    spec = Window.partitionBy(*partition) if partition else Window
    return spec.orderBy(order_col)


def trailing_mean(value: str, order_col: str, rows: int, partition: list[str] | None = None) -> Column:
    return F.avg(value).over(trailing(order_col, rows, partition))


def trailing_stddev(value: str, order_col: str, rows: int, partition: list[str] | None = None) -> Column:
    return F.stddev_samp(value).over(trailing(order_col, rows, partition))


def change_vs(value: str, order_col: str, offset: int, partition: list[str] | None = None) -> Column:
    """value minus the value ``offset`` rows earlier (null when there is none)."""
    return F.col(value) - F.lag(value, offset).over(ordered(order_col, partition))


def calendar(series: DataFrame, day_col: str, step: str = "1 day") -> DataFrame:
    """Every step from the first to the last value of ``day_col`` (one column, same name).

    Only the min and max are aggregated, then a ``sequence`` is exploded, so the
    calendar is built on executors without scanning more than the series.
    """
    bounds = series.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"interval {step}"))).alias(day_col)
    )


def calendar_per_key(series: DataFrame, day_col: str, key: str, step: str = "1 day") -> DataFrame:
    """(key, day_col): every key of ``series`` on every step from the first to the last value overall.

    ``series`` is already aggregated (one row per step and key), so the overall
    bounds are a window over a small table; each key then explodes its own
    sequence, with no cross join.
    """
    whole = Window.partitionBy()
    bounds = series.select(
        key, F.min(day_col).over(whole).alias("_lo"), F.max(day_col).over(whole).alias("_hi")
    ).groupBy(key).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return bounds.select(key, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}"))).alias(day_col))


def densify(series: DataFrame, day_col: str, fill: dict[str, object], step: str = "1 day") -> DataFrame:
    """Left join ``series`` onto its gap-free calendar, filling missing measures."""
    return calendar(series, day_col, step).join(series, day_col, "left").fillna(fill)

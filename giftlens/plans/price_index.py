"""A chained weekly price index that compares each collection only with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens.functions.columns import week_start
from giftlens.operators.scope import scoped_sales
from giftlens.plans.collections import exact_quantiles
from giftlens.session import materialize
from giftlens.sources.tables import Sources

START_LEVEL = 100.0


def price_index_mart(events, collections, clean=False) -> DataFrame:
    """Weeks with sales, linked collections, the change of their medians and the level that follows from it."""
    sales = scoped_sales(events, collections, None, clean).where("price_nano > 0")
    weekly = sales.select("collection_address", week_start("block_time").alias("week"), "price_nano")
    medians = materialize(exact_quantiles(weekly, ["collection_address", "week"], "price_nano", {"median": 0.5}, count_as="sales"))
    before = medians.select(
        "collection_address", F.date_add("week", 7).alias("week"), F.col("median").alias("median_before"), F.col("sales").alias("sales_before")
    )
    weight = F.col("sales") + F.col("sales_before")
    log_ratio = F.ln(F.col("median") / F.col("median_before"))
    changes = (
        medians.join(before, ["collection_address", "week"])
        .groupBy("week")
        .agg(F.count("*").alias("linked"), (F.sum(weight * log_ratio) / F.sum(weight)).alias("log_change"))
    )
    span = medians.agg(F.min("week").alias("first"), F.max("week").alias("last")).where("first is not null")
    weeks = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    # One row per week from here on, however many sales there are.
    so_far = F.sum(F.coalesce("log_change", F.lit(0.0))).over(Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        weeks.join(medians.groupBy("week").agg(F.sum("sales").alias("sales")), "week", "left")
        .join(changes, "week", "left")
        .select(
            "week",
            F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
            F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked"),
            F.exp("log_change").alias("change_ratio"),
            (F.lit(START_LEVEL) * F.exp(so_far)).alias("index_level"),
        )
    )


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price index of the whole market, 100 in its first week.

    Medians of collections that sold in two weeks running link the weeks, so that a busier week
    of an expensive collection doesn't look like rising prices.
    """
    s = Sources(spark, root)
    return price_index_mart(s.nft_events, s.gift_collections)

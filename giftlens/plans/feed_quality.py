"""Feed health and reference-data upkeep: delivery lag, exchange-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.columns import count_if, day_of
from giftlens.operators.asof import filled_rates
from giftlens.sources.ingest import split_events
from giftlens.sources.schemas import EVENT_IDENTITY
from giftlens.sources.tables import Sources

LATE_HOURS = 24


def freshness_frame(events: DataFrame) -> DataFrame:
    valid, _ = split_events(events)
    per_event = valid.groupBy(*EVENT_IDENTITY).agg(
        F.min("ingested_at").alias("ingested_at"), F.countDistinct("ingested_at").alias("_deliveries")
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("block_time"), F.col("ingested_at")).cast("double") / 3.6e9
    with_lag = per_event.withColumn("_lag", lag)
    return with_lag.groupBy(day_of("block_time").alias("block_day")).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("_lag") > LATE_HOURS).alias("late_events"),
        F.max("_lag").alias("max_lag_hours"),
        count_if(F.col("_deliveries") > 1).alias("redelivered"),
    )


def ingest_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: events, late deliveries (over 24 h), worst lag and re-delivered events."""
    return freshness_frame(Sources(spark, root).nft_events)


def daily_rates_filled(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily exchange rates per currency, last quote carried forward."""
    return filled_rates(Sources(spark, root).coin_rates)

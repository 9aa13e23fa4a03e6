"""Collection marts: heat ranking, daily statistics, floor prices, holder tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize, coin, count_if, day_of, days_before, safe_div
from giftlens.operators.holdings import value_histogram
from giftlens.operators.scope import clean_scoped, distinct_events, scoped_kinds, scoped_sales, unlisted
from giftlens.plans.wallets import SEGMENT_CUTS, segments_from_histogram
from giftlens.session import materialize
from giftlens.sources.ingest import split_events
from giftlens.sources.tables import Sources


def _heat_level(trades_7d: str):
    return bucketize(
        [(F.col(trades_7d) >= cut, label) for cut, label in C.HEAT_CUTS] + [(F.col(trades_7d) > 0, C.HEAT_ANY)],
        C.HEAT_NONE,
    )


def recent_sales(events, collections, as_of, days: int, clean=False) -> DataFrame:
    return scoped_sales(events, collections, None, clean).where(F.col("block_time") >= days_before(as_of, days))


def collection_heat_mart(events, collections, as_of=C.DEFAULT_AS_OF, top: int = 100, clean=False) -> DataFrame:
    sales = recent_sales(events, collections, as_of, 90, clean)
    daily = sales.groupBy("collection_address", day_of("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("d"), F.countDistinct("owner_address").alias("b")
    )
    in7 = F.col("day") >= days_before(as_of, 7).cast("date")
    in30 = F.col("day") >= days_before(as_of, 30).cast("date")
    per = daily.groupBy("collection_address").agg(
        F.count(F.lit(1)).alias("total_trades_90d"),
        F.countDistinct("b").alias("unique_buyers_90d"),
        F.max("d").alias("peak_daily_trades"),
        F.round(F.avg("d"), 1).alias("avg_daily_trades"),
        F.coalesce(F.sum(F.when(in7, F.col("d"))), F.lit(0)).cast("bigint").alias("trades_7d"),
        F.coalesce(F.sum(F.when(in30, F.col("d"))), F.lit(0)).cast("bigint").alias("trades_30d"),
    )
    t7, t30 = F.col("trades_7d"), F.col("trades_30d")
    trend = bucketize(
        [
            ((t30 > 0) & (C.TREND_WEEKS_PER_MONTH * t7 > t30), C.TREND_UP),
            ((t30 > 0) & (C.TREND_WEEKS_PER_MONTH * t7 < C.TREND_COOL_FACTOR * t30), C.TREND_DOWN),
            (t7 > 0, C.TREND_FLAT),
        ],
        C.TREND_NONE,
    )
    ranked = per.orderBy(F.desc("trades_7d"), F.asc("collection_address")).limit(top)
    return ranked.select(
        "collection_address",
        "total_trades_90d",
        "unique_buyers_90d",
        "peak_daily_trades",
        "avg_daily_trades",
        "trades_7d",
        "trades_30d",
        _heat_level("trades_7d").alias("heat_level"),
        F.round(F.col("unique_buyers_90d") * F.col("avg_daily_trades") / 100, 1).alias("liquidity_score"),
        trend.alias("trend"),
    )


def collection_heat(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Top 100 collections by 7-day sales with 90-day activity, heat level, liquidity and trend."""
    s = Sources(spark, root)
    return collection_heat_mart(s.nft_events, s.gift_collections, as_of)


def heat_corrected_mart(events, collections, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    sales = recent_sales(events, collections, as_of, 90, clean)
    per = sales.groupBy("collection_address").agg(
        F.countDistinct(day_of("block_time")).alias("active_days"),
        F.count(F.lit(1)).alias("trades_90d"),
        F.countDistinct("owner_address").alias("distinct_buyers_90d"),
        count_if(F.col("block_time") >= days_before(as_of, 7)).alias("trades_7d"),
    )
    avg = F.round(F.col("trades_90d") / F.col("active_days"), 1)
    with_avg = per.withColumn("avg_daily_trades", avg)
    return with_avg.select(
        "collection_address",
        "active_days",
        "trades_90d",
        "distinct_buyers_90d",
        "avg_daily_trades",
        "trades_7d",
        F.round(F.col("distinct_buyers_90d") * F.col("avg_daily_trades") / 100, 1).alias("liquidity_score_true"),
    )


def collection_heat_corrected(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Collection heat with real 90-day sales, distinct buyers and the liquidity score from them."""
    s = Sources(spark, root)
    return heat_corrected_mart(s.nft_events, s.gift_collections, as_of)


def heat_v7_mart(events, collections, as_of=C.DEFAULT_AS_OF, top: int = 100, clean=False) -> DataFrame:
    sales = recent_sales(events, collections, as_of, 90, clean)
    daily = sales.groupBy("collection_address", day_of("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("d")
    )
    in7 = F.col("day") >= days_before(as_of, 7).cast("date")
    per_days = daily.groupBy("collection_address").agg(
        F.count(F.lit(1)).alias("total_trades_90d"),
        F.max("d").alias("peak_daily_trades"),
        F.avg("d").alias("_mean"),
        F.coalesce(F.sum(F.when(in7, F.col("d"))), F.lit(0)).cast("bigint").alias("trades_7d"),
    )
    buyers = sales.groupBy("collection_address").agg(F.countDistinct("owner_address").alias("unique_buyers_90d"))
    per = per_days.join(buyers, "collection_address")
    ranked = per.orderBy(F.desc("trades_7d"), F.asc("collection_address")).limit(top)
    return ranked.select(
        "collection_address",
        "total_trades_90d",
        "unique_buyers_90d",
        "peak_daily_trades",
        F.round("_mean", 1).alias("avg_daily_trades"),
        "trades_7d",
        _heat_level("trades_7d").alias("heat_level"),
        (F.col("unique_buyers_90d") * F.col("_mean")).alias("liquidity_score"),
    )


def collection_heat_v7(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Older collection heat: 7-day sales, heat level and an unscaled liquidity score, top 100."""
    s = Sources(spark, root)
    return heat_v7_mart(s.nft_events, s.gift_collections, as_of)


def daily_stats_mart(events, collections, clean=False) -> DataFrame:
    rows = scoped_kinds(events, collections, ("sale", "mint"), None, clean)
    sale = F.col("type") == "sale"
    return rows.groupBy("collection_address", day_of("block_time").alias("day")).agg(
        count_if(sale).alias("sales"),
        count_if(F.col("type") == "mint").alias("mints"),
        F.countDistinct(F.when(sale, F.col("owner_address"))).alias("buyers"),
        F.countDistinct(F.when(sale, F.col("prev_owner"))).alias("sellers"),
        F.countDistinct(F.when(sale, F.col("nft_id"))).alias("tokens_traded"),
    )


def collection_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and day: sales, mints, buyers, sellers and tokens traded."""
    s = Sources(spark, root)
    return daily_stats_mart(s.nft_events, s.gift_collections)


def exact_quantiles(
    values: DataFrame, by: list[str], value: str, quantiles: dict[str, float], count_as: str | None = None
) -> DataFrame:
    """(*by, <name> per quantile): for each q, the value at position ceil(q*n) in ascending order.

    q = 0 gives the minimum and q = 1 the maximum; ``count_as`` adds n under that name.

    This is the nearest-rank (discrete) quantile, exactly. No task sees a whole
    group: values are first counted per distinct value, then range-partitioned
    on (group, value), so a hot group spans many partitions. Each partition
    ranks its own block of a group, the block sizes (one row per partition and
    group) give each block's offset, and the global rank is the block rank plus
    the offset.
    """
    hist = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    # Materialised once: block ranks and block offsets must come from one range
    # partitioning, not from two samplings of the histogram.
    ranged = materialize(hist.repartitionByRange(*by, value).withColumn("_pid", F.spark_partition_id()))
    block = Window.partitionBy("_pid", *by)
    local = ranged.withColumn(
        "_local", F.sum("_c").over(block.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sizes = ranged.groupBy("_pid", *by).agg(F.sum("_c").alias("_size"))
    offsets = sizes.select(
        "_pid",
        *by,
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*by)).alias("_n"),
    )
    ranked = local.join(offsets, ["_pid", *by]).withColumn("_rank", F.col("_local") + F.col("_offset"))
    # Each quantile is the first distinct value whose cumulative count reaches its position.
    picks = [
        F.min(F.when(F.col("_rank") >= F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    if count_as is not None:
        picks.append(F.max("_n").alias(count_as))
    return ranked.groupBy(*by).agg(*picks)


def lower_median(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """(*by, median): the value at position ceil(n/2) in ascending order, exactly."""
    return exact_quantiles(values, by, value, {"median": 0.5})


def floor_price_mart(events, collections, as_of=C.DEFAULT_AS_OF, window_days: int = 7, clean=False) -> DataFrame:
    sales = recent_sales(events, collections, as_of, window_days, clean).where(F.col("price_nano").isNotNull())
    prices = exact_quantiles(sales, ["collection_address"], "price_nano", {"_min": 0.0, "median": 0.5}, count_as="priced_sales")
    return prices.select(
        "collection_address",
        coin("_min").alias("floor_coin"),
        "priced_sales",
        coin("median").alias("median_coin"),
    )


def collection_floor_price(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Lowest and lower-median sale price per collection over the last 7 days."""
    s = Sources(spark, root)
    return floor_price_mart(s.nft_events, s.gift_collections, as_of)


def daily_floor_mart(events, collections, start=C.DEFAULT_START, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, start, clean).where(F.col("price_nano").isNotNull())
    daily = sales.groupBy("collection_address", day_of("block_time").alias("day")).agg(
        coin(F.min("price_nano")).alias("floor_coin"), F.count(F.lit(1)).alias("priced_sales")
    )
    prev = F.lag("floor_coin").over(Window.partitionBy("collection_address").orderBy("day"))
    return daily.withColumn("floor_change_pct", F.round(F.lit(100.0) * (safe_div(F.col("floor_coin"), prev) - 1), 2))


def collection_daily_floor(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Daily floor price per collection with day-over-day change."""
    s = Sources(spark, root)
    return daily_floor_mart(s.nft_events, s.gift_collections, start_date)


PRICE_BANDS = {"_min": 0.0, "_p25": 0.25, "_p50": 0.5, "_p75": 0.75, "_max": 1.0}


def price_bands_mart(events, collections, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """Per collection and day: priced sales, floor, quartiles and the highest price, in coins."""
    sales = scoped_sales(events, collections, start, clean).where(F.col("price_nano").isNotNull())
    sales = sales.select("collection_address", day_of("block_time").alias("day"), "price_nano")
    by = ["collection_address", "day"]
    # Count, floor and highest price come from the same ranked histogram: one pass over the sales.
    bands = exact_quantiles(sales, by, "price_nano", PRICE_BANDS, count_as="priced_sales")
    return bands.select(
        *by,
        "priced_sales",
        coin("_min").alias("floor_coin"),
        coin("_p25").alias("p25_coin"),
        coin("_p50").alias("median_coin"),
        coin("_p75").alias("p75_coin"),
        coin("_max").alias("max_coin"),
    )


def collection_price_bands(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Daily price spread per collection: lower quartile, median and upper quartile of sales.

    The floor alone is set by a single cheapest sale (often a mistaken or
    wash-trade price); the quartiles show where most sales of the day land.
    """
    s = Sources(spark, root)
    return price_bands_mart(s.nft_events, s.gift_collections, start_date)


def unlisted_mart(events, collections) -> DataFrame:
    valid, _ = split_events(events)
    rows = distinct_events(unlisted(valid, collections))
    return rows.groupBy("collection_address").agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("type") == "sale").alias("sales"),
        F.min("block_time").alias("first_seen"),
        F.max("block_time").alias("last_seen"),
    )


def unlisted_collections(spark: SparkSession, root: str) -> DataFrame:
    """Collections trading in the event log but missing from the community list."""
    s = Sources(spark, root)
    return unlisted_mart(s.nft_events, s.gift_collections)


OWNER_CHANGES = (
    "collection_address string, nft_id string, last struct<block_time: timestamp_ntz, owner_address: string>, events bigint"
)


def owner_changes(events: DataFrame) -> DataFrame:
    """Per token, the latest time and owner among distinct ``events`` of any type, and their number."""
    latest = F.max(F.struct("block_time", "owner_address"))
    return events.groupBy("collection_address", "nft_id").agg(latest.alias("last"), F.count(F.lit(1)).alias("events"))


def owners_from_changes(changes: DataFrame) -> DataFrame:
    """Current owner of every token from the ``owner_changes`` of separate sets of events."""
    per = changes.groupBy("collection_address", "nft_id").agg(F.max("last").alias("last"), F.sum("events").alias("events"))
    return per.select(
        "collection_address",
        "nft_id",
        F.col("last.owner_address").alias("owner_address"),
        F.col("last.block_time").alias("last_event_time"),
        "events",
    )


def concentration_current_mart(events, collections, clean=False) -> DataFrame:
    owners = owners_from_changes(owner_changes(clean_scoped(events, collections, clean))).where(F.col("owner_address").isNotNull())
    held = owners.groupBy("owner_address").agg(F.count(F.lit(1)).alias("tokens"))
    names = {n: f"Top {n}" for n in SEGMENT_CUTS}
    return segments_from_histogram(value_histogram(held, "tokens"), names, "All Wallets")


def holder_concentration_current(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 / 50 / 100 holder shares from current token ownership."""
    s = Sources(spark, root)
    return concentration_current_mart(s.nft_events, s.gift_collections)

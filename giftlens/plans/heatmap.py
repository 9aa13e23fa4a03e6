"""Whale activity by weekday and hour.

Whales are a derived wallet set (buyers with many recent purchases). Their
trades are selected with a semi join on that set, which Spark broadcasts when
the set is small and shuffles otherwise; the heatmap itself is at most 168
cells, so its windows are trivial.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize, days_before, dow_sunday0, pct
from giftlens.operators.scope import scoped_sales
from giftlens.plans.wallets import whale_wallets_frame
from giftlens.sources.tables import Sources


def whale_trades(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut: int = C.WHALE_CUT, clean=False) -> DataFrame:
    """In-scope sales of the last 60 days whose buyer is a whale."""
    whales = whale_wallets_frame(events, collections, as_of, whale_cut, clean).select(
        F.col("wallet").alias("owner_address")
    )
    sales = scoped_sales(events, collections, None, clean).where(
        F.col("block_time") >= days_before(as_of, C.HEATMAP_DAYS)
    )
    return sales.join(whales, "owner_address", "left_semi")


def day_name(dow: str):
    return F.element_at(F.array(*[F.lit(n) for n in C.DAY_NAMES_CN]), F.col(dow) + 1)


def _activity(count: str, mean):
    return bucketize(
        [
            (F.col(count) >= C.PEAK_FACTOR * mean, C.ACTIVITY_PEAK),
            (F.col(count) <= C.VALLEY_FACTOR * mean, C.ACTIVITY_LOW),
        ],
        C.ACTIVITY_NORMAL,
    )


def _cells(trades: DataFrame, shift_day: bool) -> DataFrame:
    local = F.col("block_time") + F.expr(f"INTERVAL {C.LOCAL_OFFSET_HOURS} HOURS")
    if shift_day:
        dow, hour = dow_sunday0(local), F.hour(local)
    else:
        dow, hour = dow_sunday0("block_time"), (F.hour("block_time") + C.LOCAL_OFFSET_HOURS) % 24
    return trades.groupBy(dow.alias("day_of_week_num"), hour.cast("int").alias("beijing_hour")).agg(
        F.count(F.lit(1)).alias("whale_trades")
    )


def _present_cells(cells: DataFrame) -> DataFrame:
    day = Window.partitionBy("day_of_week_num")
    return cells.select(
        "day_of_week_num",
        day_name("day_of_week_num").alias("day_name_cn"),
        "beijing_hour",
        "whale_trades",
        pct(F.col("whale_trades"), F.sum("whale_trades").over(day)).alias("pct_of_day"),
        _activity("whale_trades", F.avg("whale_trades").over(day)).alias("activity_level"),
    )


def whale_heatmap_mart(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut=C.WHALE_CUT, clean=False):
    return _present_cells(_cells(whale_trades(events, collections, as_of, whale_cut, clean), shift_day=False))


def whale_heatmap(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whale purchases of the last 60 days by UTC weekday and UTC+8 hour, with share and level."""
    s = Sources(spark, root)
    return whale_heatmap_mart(s.nft_events, s.gift_collections, as_of)


def whale_heatmap_local_day(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whale heatmap with weekday and hour both taken on the UTC+8 clock."""
    s = Sources(spark, root)
    trades = whale_trades(s.nft_events, s.gift_collections, as_of)
    return _present_cells(_cells(trades, shift_day=True))


def whale_heatmap_utc_mart(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut=C.WHALE_CUT, clean=False):
    trades = whale_trades(events, collections, as_of, whale_cut, clean)
    cells = trades.groupBy(
        dow_sunday0("block_time").alias("trade_dow"), F.hour("block_time").cast("int").alias("trade_hour")
    ).agg(F.count(F.lit(1)).alias("whale_trades"))
    day = Window.partitionBy("trade_dow")
    return cells.select(
        "trade_dow",
        day_name("trade_dow").alias("day_name_cn"),
        "trade_hour",
        ((F.col("trade_hour") + C.LOCAL_OFFSET_HOURS) % 24).cast("int").alias("beijing_hour"),
        "whale_trades",
        pct(F.col("whale_trades"), F.sum("whale_trades").over(day), None).alias("pct_of_day"),
    )


def whale_heatmap_utc(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Older heatmap keyed by UTC weekday and hour, UTC+8 hour beside it, unrounded share."""
    s = Sources(spark, root)
    return whale_heatmap_utc_mart(s.nft_events, s.gift_collections, as_of)


def whale_heatmap_grid_mart(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut=C.WHALE_CUT, clean=False):
    spark = events.sparkSession
    cells = _cells(whale_trades(events, collections, as_of, whale_cut, clean), shift_day=False)
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_of_week_num"), (F.col("id") % 24).cast("int").alias("beijing_hour")
    )
    full = grid.join(cells, ["day_of_week_num", "beijing_hour"], "left").fillna({"whale_trades": 0})
    day = Window.partitionBy("day_of_week_num")
    total = F.sum("whale_trades").over(day)
    mean = F.avg("whale_trades").over(day)
    return full.select(
        "day_of_week_num",
        "beijing_hour",
        "whale_trades",
        pct(F.col("whale_trades"), total).alias("pct_of_day"),
        F.when(total > 0, _activity("whale_trades", mean)).alias("activity_level"),
    )


def whale_heatmap_grid(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Complete 7 x 24 whale heatmap, empty cells included."""
    s = Sources(spark, root)
    return whale_heatmap_grid_mart(s.nft_events, s.gift_collections, as_of)


def whale_heatmap_by_collection_mart(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut=C.WHALE_CUT, clean=False):
    """Whale purchases per collection, UTC weekday and UTC+8 hour, with the collection's share per cell."""
    trades = whale_trades(events, collections, as_of, whale_cut, clean)
    cells = trades.groupBy(
        "collection_address",
        dow_sunday0("block_time").alias("day_of_week_num"),
        ((F.hour("block_time") + C.LOCAL_OFFSET_HOURS) % 24).cast("int").alias("beijing_hour"),
    ).agg(F.count(F.lit(1)).alias("whale_trades"), F.countDistinct("owner_address").alias("whale_buyers"))
    # At most 168 cells per collection: the window is small whatever the data size.
    total = F.sum("whale_trades").over(Window.partitionBy("collection_address"))
    return cells.select(
        "collection_address",
        "day_of_week_num",
        day_name("day_of_week_num").alias("day_name_cn"),
        "beijing_hour",
        "whale_trades",
        "whale_buyers",
        total.alias("collection_whale_trades"),
        pct(F.col("whale_trades"), total).alias("pct_of_collection"),
    )


def whale_heatmap_by_collection(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whale heatmap split by collection: which collections whales buy at which hours."""
    s = Sources(spark, root)
    return whale_heatmap_by_collection_mart(s.nft_events, s.gift_collections, as_of)

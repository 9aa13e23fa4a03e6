"""Daily market series: overview, calendar view, anomaly signals, sale value.

Each mart first reduces the event log to one row per day (a shuffle of
partially aggregated rows keyed by day), and only then runs its trailing
windows, which therefore see a day-sized series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize, coin, count_if, day_of, days_before, safe_div
from giftlens.operators import rolling
from giftlens.operators.asof import rate_on_days
from giftlens.operators.scope import scoped_kinds, scoped_sales, until
from giftlens.sources.tables import Sources


def daily_activity(events: DataFrame, collections: DataFrame, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """Per day with a sale: sale counts, distinct parties and same-day mint counts.

    Sales and mints are de-duplicated together and aggregated in one pass with
    conditional aggregates, so the event log is shuffled once.
    """
    rows = scoped_kinds(events, collections, ("sale", "mint"), start, clean)
    is_sale = F.col("type") == "sale"
    is_mint = F.col("type") == "mint"
    daily = rows.groupBy(day_of("block_time").alias("trade_date")).agg(
        count_if(is_sale).alias("trade_count"),
        F.countDistinct(F.when(is_sale, F.col("collection_address"))).alias("active_collections"),
        F.countDistinct(F.when(is_sale, F.col("owner_address"))).alias("unique_buyers"),
        F.countDistinct(F.when(is_sale, F.col("prev_owner"))).alias("unique_sellers"),
        count_if(is_mint).alias("mint_count"),
        F.countDistinct(F.when(is_mint, F.col("collection_address"))).alias("minting_collections"),
    )
    return daily.where(F.col("trade_count") > 0)


def overview_windows(daily: DataFrame) -> DataFrame:
    """Row-based moving averages, week-over-week change and buyer/seller ratio."""
    return daily.select(
        "trade_date",
        "trade_count",
        "active_collections",
        "unique_buyers",
        "unique_sellers",
        "mint_count",
        "minting_collections",
        F.round(rolling.trailing_mean("trade_count", "trade_date", 7), 1).alias("trade_count_7d_ma"),
        F.round(rolling.trailing_mean("trade_count", "trade_date", 30), 1).alias("trade_count_30d_ma"),
        rolling.change_vs("trade_count", "trade_date", 7).alias("trade_count_wow_change"),
        F.round(safe_div(F.col("unique_buyers"), F.col("unique_sellers")), 2).alias("buyer_seller_ratio"),
    )


def daily_volume_mart(events: DataFrame, collections: DataFrame, start=C.DEFAULT_START, clean=False) -> DataFrame:
    return overview_windows(daily_activity(events, collections, start, clean))


def daily_volume(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime | None = None
) -> DataFrame:
    """Daily market overview: sales, parties, mints, 7/30-row averages, week-over-week change."""
    src = Sources(spark, root)
    return daily_volume_mart(until(src.nft_events, end_date), src.gift_collections, start_date)


def day_over_day_mart(events: DataFrame, collections: DataFrame, start=C.DEFAULT_START, clean=False) -> DataFrame:
    daily = daily_activity(events, collections, start, clean)
    return daily.select(
        "trade_date",
        "trade_count",
        "active_collections",
        "unique_buyers",
        "unique_sellers",
        "mint_count",
        "minting_collections",
        rolling.trailing_mean("trade_count", "trade_date", 30).alias("trade_count_30d_ma"),
        rolling.change_vs("trade_count", "trade_date", 1).alias("trade_count_change"),
    )


def day_over_day_volume(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime | None = None
) -> DataFrame:
    """Older overview: unrounded 30-row mean and change against the previous day row."""
    src = Sources(spark, root)
    return day_over_day_mart(until(src.nft_events, end_date), src.gift_collections, start_date)


def daily_unique_txs_mart(
    events: DataFrame, collections: DataFrame, start=C.DEFAULT_START, rsd: float = 0.01, clean=False
) -> DataFrame:
    sales = scoped_sales(events, collections, start, clean)
    return sales.groupBy(day_of("block_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.approx_count_distinct("tx_hash", rsd).alias("unique_txs"),
    )


def daily_unique_txs_approx(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Sales per day with a HyperLogLog++ estimate of distinct transactions (1% relative error)."""
    src = Sources(spark, root)
    return daily_unique_txs_mart(src.nft_events, src.gift_collections, start_date)


def daily_calendar_mart(events: DataFrame, collections: DataFrame, start=C.DEFAULT_START, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, start, clean)
    daily = sales.groupBy(day_of("block_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.countDistinct("owner_address").alias("unique_buyers"),
    )
    dense = rolling.densify(daily, "trade_date", {"trade_count": 0, "unique_buyers": 0})
    return dense.select(
        "trade_date",
        "trade_count",
        "unique_buyers",
        F.round(rolling.trailing_mean("trade_count", "trade_date", 7), 1).alias("trade_count_7d_ma"),
        F.round(rolling.trailing_mean("trade_count", "trade_date", 30), 1).alias("trade_count_30d_ma"),
        rolling.change_vs("trade_count", "trade_date", 7).alias("trade_count_wow_change"),
    )


def daily_volume_calendar(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Daily sales on a gap-free calendar, averages and change by calendar day."""
    src = Sources(spark, root)
    return daily_calendar_mart(src.nft_events, src.gift_collections, start_date)


def recent_daily(events: DataFrame, collections: DataFrame, as_of, days: int, clean=False) -> DataFrame:
    """Per day of the last ``days`` days: trades, distinct buyers and collections, buyer ratio."""
    sales = scoped_sales(events, collections, None, clean).where(F.col("block_time") >= days_before(as_of, days))
    daily = sales.groupBy(day_of("block_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("owner_address").alias("unique_buyers"),
        F.countDistinct("collection_address").alias("collections"),
    )
    return daily.withColumn("buyer_ratio", F.round(safe_div(F.col("unique_buyers"), F.col("trades")), 3))


def volume_anomaly_mart(
    events: DataFrame,
    collections: DataFrame,
    as_of=C.DEFAULT_AS_OF,
    days: int = 60,
    z_cut: float = C.Z_CUT,
    retail_ratio: float = C.RETAIL_RATIO,
    whale_ratio: float = C.WHALE_RATIO,
    clean=False,
) -> DataFrame:
    daily = recent_daily(events, collections, as_of, days, clean)
    stats = daily.select(
        "*",
        rolling.trailing_mean("trades", "trade_date", 7).alias("_m"),
        rolling.trailing_stddev("trades", "trade_date", 14).alias("_s"),
    )
    z = (F.col("trades") - F.col("_m")) / F.col("_s")
    has_s = F.col("_s") > 0
    signal = bucketize(
        [
            (has_s & (z > z_cut), C.SIGNAL_HIGH),
            (has_s & (z < -z_cut), C.SIGNAL_LOW),
            (F.col("buyer_ratio") > retail_ratio, C.SIGNAL_RETAIL),
            (F.col("buyer_ratio") < whale_ratio, C.SIGNAL_WHALE),
        ],
        C.SIGNAL_NORMAL,
    )
    return stats.select(
        "trade_date",
        "trades",
        "unique_buyers",
        "collections",
        "buyer_ratio",
        F.round("_m", 1).alias("ma_7d"),
        F.round("_s", 1).alias("volatility_14d"),
        F.when(has_s, F.round(z, 2)).otherwise(F.lit(0.0)).alias("volume_z_score"),
        signal.alias("signal_type"),
        F.round("_m", 1).alias("baseline_trades"),
        F.round(F.lit(100.0) * safe_div(F.col("trades") - F.col("_m"), F.col("_m")), 1).alias("pct_vs_baseline"),
    )


def volume_anomaly(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Z-score and buyer-mix signals for each day of the last 60 days."""
    src = Sources(spark, root)
    return volume_anomaly_mart(src.nft_events, src.gift_collections, as_of)


def ratio_band_mart(events: DataFrame, collections: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 30, clean=False):
    daily = recent_daily(events, collections, as_of, days, clean)
    ma = rolling.trailing_mean("trades", "trade_date", 7)
    with_ma = daily.withColumn("trades_7d_ma", ma)
    alert = bucketize(
        [
            (F.col("trades") > C.PEAK_FACTOR * F.col("trades_7d_ma"), C.BAND_HIGH),
            (F.col("trades") < C.VALLEY_FACTOR * F.col("trades_7d_ma"), C.BAND_LOW),
        ],
        C.BAND_NORMAL,
    )
    return with_ma.select(
        "trade_date", "trades", "unique_buyers", "collections", "buyer_ratio", "trades_7d_ma",
        alert.alias("anomaly_alert"),
    )


def volume_ratio_band(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Older alert: days of the last 30 above 1.5x or below 0.5x their 7-row mean."""
    src = Sources(spark, root)
    return ratio_band_mart(src.nft_events, src.gift_collections, as_of)


def daily_sales_value_mart(
    events: DataFrame, collections: DataFrame, rates: DataFrame, start=C.DEFAULT_START, clean=False
) -> DataFrame:
    sales = scoped_sales(events, collections, start, clean)
    daily = sales.groupBy(day_of("block_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count("price_nano").alias("priced_sales"),
        F.sum(coin("price_nano")).alias("volume_coin"),
    )
    cny = rate_on_days(daily, rates, "CNY", "trade_date").withColumnRenamed("rate", "_cny")
    usd = rate_on_days(daily, rates, "USD", "trade_date").withColumnRenamed("rate", "_usd")
    joined = daily.join(cny, "trade_date", "left").join(usd, "trade_date", "left")
    return joined.select(
        "trade_date",
        "trade_count",
        "priced_sales",
        "volume_coin",
        (F.col("volume_coin") * F.col("_cny")).alias("volume_cny"),
        (F.col("volume_coin") * F.col("_usd")).alias("volume_usd"),
    )


def daily_sales_value(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Daily sale value in coins and in yuan and dollars at the day's exchange rate."""
    src = Sources(spark, root)
    return daily_sales_value_mart(src.nft_events, src.gift_collections, src.coin_rates, start_date)

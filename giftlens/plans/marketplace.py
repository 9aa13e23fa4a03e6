"""Marketplace marts: weekly share and trend, per-transaction labels, value,
price gaps between venues, and upkeep of the marketplace address table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import coin, count_if, day_of, pct, safe_div, ts_lit, week_start
from giftlens.operators import attribution as A
from giftlens.operators.asof import rate_on_days
from giftlens.operators.rolling import calendar_per_key
from giftlens.operators.scope import scoped_sales, until
from giftlens.sources.tables import Sources

TRADE_KEY = ["tx_hash", "block_time", "collection_address", "owner_address", "prev_owner"]


def distinct_trades(sales: DataFrame) -> DataFrame:
    """Trades as the dashboard counts them: distinct (tx, time, collection, buyer, seller).

    This projection of the event identity is itself de-duplicating, so callers
    feed it raw in-scope sales and skip the full-identity pass.
    """
    return sales.select(*TRADE_KEY).distinct()


def sale_txs(sales: DataFrame) -> DataFrame:
    return sales.select("tx_hash").distinct()


def weekly_share(df: DataFrame, count_col: str, share_col: str, partition: list[str]) -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return df.withColumn(share_col, pct(F.col(count_col), total))


# --- per-transaction labels -------------------------------------------------


def trade_labels_multi_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    txs = sale_txs(scoped_sales(events, collections, start, clean=True))
    return A.multi_label(messages, txs, addresses)


def trade_labels_multi(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Every marketplace label of each in-scope sale transaction, unknown included."""
    s = Sources(spark, root)
    return trade_labels_multi_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def trade_label_single_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    txs = sale_txs(scoped_sales(events, collections, start, clean=True))
    labels = A.single_label_by_address(messages, addresses)
    return txs.join(labels, "tx_hash", "left").select(
        "tx_hash",
        F.coalesce("marketplace", F.lit(C.OTHER)).alias("marketplace"),
        F.coalesce("label_count", F.lit(0)).cast("bigint").alias("label_count"),
    )


def trade_label_single(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """One marketplace per in-scope sale transaction: the greatest matching label, else Other."""
    s = Sources(spark, root)
    return trade_label_single_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def labelled_sales(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """In-scope sales since ``start`` with one marketplace per transaction."""
    sales = scoped_sales(events, collections, start, clean)
    return A.label_sales(sales, A.single_label_by_address(messages, addresses))


# --- weekly marketplace share (multi-label) -----------------------------------


def marketplace_share_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    trades = distinct_trades(scoped_sales(events, collections, start, clean=True))
    labels = A.multi_label(messages, trades.select("tx_hash").distinct(), addresses)
    pairs = trades.join(labels.select("tx_hash", "marketplace"), "tx_hash")
    weekly = pairs.groupBy(week_start("block_time").alias("week"), "marketplace").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.countDistinct("collection_address").alias("active_collections"),
        F.countDistinct("owner_address").alias("unique_buyers"),
    )
    return weekly_share(weekly, "trade_count", "pct_market_share", ["week"])


def marketplace_share(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime | None = None
) -> DataFrame:
    """Weekly trades per marketplace, a trade counted once for each marketplace its transaction touches."""
    s = Sources(spark, root)
    return marketplace_share_mart(until(s.nft_events, end_date), s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def unclassified_weekly_mart(events, collections, start=C.DEFAULT_START, clean=False):
    trades = distinct_trades(scoped_sales(events, collections, start, clean=True))
    return trades.groupBy(week_start("block_time").alias("week")).agg(
        F.lit(C.NOT_CLASSIFIED).alias("marketplace"),
        F.count(F.lit(1)).alias("trade_count"),
        F.countDistinct("collection_address").alias("active_collections"),
        F.countDistinct("owner_address").alias("unique_buyers"),
        F.lit(100.0).alias("pct_market_share"),
    )


def unclassified_weekly(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Fallback view without message matching: every trade 'Not Yet Classified', per week."""
    s = Sources(spark, root)
    return unclassified_weekly_mart(s.nft_events, s.gift_collections, start_date)


def weekly_total_trades_mart(events, collections, start=C.DEFAULT_START, clean=False):
    trades = distinct_trades(scoped_sales(events, collections, start, clean=True))
    return trades.groupBy(week_start("block_time").alias("week")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("collection_address").alias("collections"),
        F.countDistinct("owner_address").alias("buyers"),
        F.lit(100.0).alias("pct_share"),
        F.lit(None).cast("bigint").alias("wow_change"),
    )


def weekly_total_trades(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime | None = None
) -> DataFrame:
    """Older weekly totals without marketplaces (the week's share of itself is 100)."""
    s = Sources(spark, root)
    return weekly_total_trades_mart(until(s.nft_events, end_date), s.gift_collections, start_date)


def label_priority_share_mart(
    events, collections, messages, labels, start=C.DEFAULT_START, priority=C.LABEL_PRIORITY, clean=False
):
    trades = distinct_trades(scoped_sales(events, collections, start, clean=True))
    msgs = (
        messages.where(F.col("created_at") >= ts_lit(start))
        .select("msg_hash", "tx_hash", "source", "destination")
        .join(trades.select("tx_hash").distinct(), "tx_hash", "left_semi")
    )
    per_msg = A.priority_labels(msgs, labels, priority)
    # Each trade pairs with every message of its transaction: count the pairs per
    # (tx, label) instead of materialising them.
    per_tx = per_msg.groupBy("tx_hash", "marketplace").agg(F.count(F.lit(1)).alias("messages"))
    pairs = trades.join(per_tx, "tx_hash", "left").select(
        "block_time",
        "collection_address",
        "owner_address",
        F.coalesce("marketplace", F.lit(C.OTHER_UNKNOWN)).alias("marketplace"),
        F.coalesce("messages", F.lit(1)).alias("messages"),
    )
    return pairs.groupBy(week_start("block_time").alias("week"), "marketplace").agg(
        F.sum("messages").cast("bigint").alias("trade_count"),
        F.countDistinct("collection_address").alias("active_collections"),
        F.countDistinct("owner_address").alias("unique_buyers"),
    )


def label_priority_share(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Older view: messages labelled from curated address labels in fixed priority, trades per message."""
    s = Sources(spark, root)
    return label_priority_share_mart(s.nft_events, s.gift_collections, s.messages, s.address_labels, start_date)


# --- weekly trend (single label) ------------------------------------------------


def weekly_marketplace_trend_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    sales = labelled_sales(events, collections, messages, addresses, start, clean)
    weekly = sales.groupBy(week_start("block_time").alias("week"), "marketplace").agg(
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("collection_address").alias("collections"),
        F.countDistinct("owner_address").alias("buyers"),
    )
    prev = F.lag("trades").over(Window.partitionBy("marketplace").orderBy("week"))
    return weekly_share(weekly, "trades", "pct_share", ["week"]).select(
        "week",
        "marketplace",
        "trades",
        "collections",
        "buyers",
        "pct_share",
        (F.col("trades") - prev).alias("wow_change"),
        F.lit(None).cast("double").alias("volume_coin_estimate"),
        F.lit(None).cast("double").alias("volume_cny_estimate"),
    )


def weekly_marketplace_trend(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime | None = None
) -> DataFrame:
    """Weekly trades, collections and buyers per marketplace with share and change, one label per tx."""
    s = Sources(spark, root)
    return weekly_marketplace_trend_mart(
        until(s.nft_events, end_date), s.gift_collections, s.messages, s.marketplace_addresses, start_date
    )


def weekly_trend_calendar_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    sales = labelled_sales(events, collections, messages, addresses, start, clean)
    weekly = sales.groupBy(week_start("block_time").alias("week"), "marketplace").agg(
        F.count(F.lit(1)).alias("trades")
    )
    # Every marketplace seen, on every calendar week: bounded by the calendar
    # and the label list, never by the number of events.
    grid = calendar_per_key(weekly, "week", "marketplace", "7 days")
    dense = grid.join(weekly, ["week", "marketplace"], "left").fillna({"trades": 0})
    prev = F.lag("trades").over(Window.partitionBy("marketplace").orderBy("week"))
    return weekly_share(dense, "trades", "pct_share", ["week"]).select(
        "week", "marketplace", "trades", "pct_share", (F.col("trades") - prev).alias("wow_change")
    )


def weekly_marketplace_trend_calendar(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START
) -> DataFrame:
    """Weekly marketplace trend on a gap-free week calendar."""
    s = Sources(spark, root)
    return weekly_trend_calendar_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def share_by_collection_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    sales = labelled_sales(events, collections, messages, addresses, start, clean)
    weekly = sales.groupBy(week_start("block_time").alias("week"), "collection_address", "marketplace").agg(
        F.count(F.lit(1)).alias("trades"), F.countDistinct("owner_address").alias("buyers")
    )
    return weekly_share(weekly, "trades", "pct_of_collection_week", ["week", "collection_address"])


def marketplace_share_by_collection(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START
) -> DataFrame:
    """Weekly sales per collection and marketplace with the share of the collection's week."""
    s = Sources(spark, root)
    return share_by_collection_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def _weekly_label_counts(sales: DataFrame, with_collections: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("trades")]
    if with_collections:
        aggs.append(F.countDistinct("collection_address").alias("collections"))
    aggs.append(F.countDistinct("owner_address").alias("buyers"))
    return sales.groupBy(week_start("block_time").alias("week"), "marketplace").agg(*aggs)


def attribution_by_prefix_mart(
    events, collections, messages, addresses, start=C.DEFAULT_START, prefixes=None, clean=False
):
    if prefixes is None:
        table, lengths = A.prefix_map(addresses, 11), [11]
    else:
        spark = events.sparkSession
        table = spark.createDataFrame(list(prefixes), "label string, prefix string")
        lengths = sorted({len(p) for _, p in prefixes if p})
    sales = scoped_sales(events, collections, start, clean)
    labelled = A.label_sales(sales, A.single_label_by_prefix(messages, table, lengths))
    return _weekly_label_counts(labelled, False)


def attribution_by_prefix(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Weekly trades per marketplace recognised by an 11-character address prefix."""
    s = Sources(spark, root)
    return attribution_by_prefix_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


def attribution_by_code_hash_mart(events, collections, messages, addresses, start=C.DEFAULT_START, clean=False):
    sales = scoped_sales(events, collections, start, clean)
    labelled = A.label_sales(sales, A.single_label_by_code_hash(messages, addresses))
    return _weekly_label_counts(labelled, True)


def attribution_by_code_hash(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Weekly trades per marketplace recognised by the contract code hash of a message."""
    s = Sources(spark, root)
    return attribution_by_code_hash_mart(
        s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date
    )


# --- value and prices --------------------------------------------------------


def weekly_value_mart(events, collections, messages, addresses, rates, start=C.DEFAULT_START, clean=False):
    sales = labelled_sales(events, collections, messages, addresses, start, clean)
    daily = sales.groupBy(
        day_of("block_time").alias("day"), week_start("block_time").alias("week"), "marketplace"
    ).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("price_nano").alias("priced"),
        F.sum(coin("price_nano")).alias("volume_coin"),
    )
    cny = rate_on_days(daily, rates, "CNY", "day")
    valued = daily.join(cny, "day", "left")
    weekly = valued.groupBy("week", "marketplace").agg(
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("priced").cast("bigint").alias("priced"),
        F.sum("volume_coin").alias("volume_coin"),
        F.sum(F.col("volume_coin") * F.col("rate")).alias("volume_cny"),
    )
    return weekly.withColumn("avg_price_coin", safe_div(F.col("volume_coin"), F.col("priced")))


def weekly_marketplace_value(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Weekly sale value per marketplace in coins and in yuan at each sale day's rate."""
    s = Sources(spark, root)
    return weekly_value_mart(
        s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, s.coin_rates, start_date
    )


def price_gap_mart(
    events, collections, messages, addresses, start=C.DEFAULT_START, threshold: float = 0.10, clean=False
):
    sales = labelled_sales(events, collections, messages, addresses, start, clean).where(
        F.col("price_nano").isNotNull() & (F.col("marketplace") != C.OTHER)
    )
    floors = sales.groupBy("collection_address", day_of("block_time").alias("day"), "marketplace").agg(
        F.min(coin("price_nano")).alias("price")
    )
    a = floors.select("collection_address", "day", F.col("marketplace").alias("market_a"), F.col("price").alias("price_a"))
    b = floors.select("collection_address", "day", F.col("marketplace").alias("market_b"), F.col("price").alias("price_b"))
    # At most one row per marketplace on each side of a (collection, day), so the
    # pairs per key are bounded by the size of the marketplace list.
    pairs = a.join(b, ["collection_address", "day"]).where(F.col("market_a") < F.col("market_b"))
    # Against a price of zero the gap has no size (null), but is over any threshold.
    apart, low = F.abs(F.col("price_a") - F.col("price_b")), F.least("price_a", "price_b")
    gap = safe_div(apart, low)
    over = (gap > threshold) | ((low == 0) & (apart > 0))
    return pairs.where(over).select("collection_address", "day", "market_a", "market_b", "price_a", "price_b", gap.alias("gap"))


def cross_marketplace_price_gap(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Collection-days where one marketplace's lowest price differs from another's by more than 10%."""
    s = Sources(spark, root)
    return price_gap_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses, start_date)


# --- upkeep of the address table -----------------------------------------------


def scoped_trade_messages_frame(events, collections, messages, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """Messages of in-scope sale transactions, created no earlier than a day before ``start``."""
    txs = sale_txs(scoped_sales(events, collections, start, clean=True))
    lower = ts_lit(start) - F.expr("INTERVAL 1 DAY")
    cut = messages.where(F.col("created_at").isNull() | (F.col("created_at") >= lower)).join(
        txs, "tx_hash", "left_semi"
    )
    return cut.dropDuplicates(["msg_hash"]).select("msg_hash", "tx_hash", "source", "destination", "created_at", "code_hash")


def unknown_venue_mart(events, collections, messages, addresses, clean=False):
    # Only transaction and party sets are needed, so copies need no collapsing.
    sales = scoped_sales(events, collections, None, clean=True)
    txs = sale_txs(sales)
    attributed = A.single_label_by_address(messages, addresses).select("tx_hash")
    open_txs = txs.join(attributed, "tx_hash", "left_anti")
    parties = (
        sales.select("tx_hash", F.explode(F.array("owner_address", "prev_owner")).alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
    )
    received = (
        messages.where(F.col("destination").isNotNull())
        .select("tx_hash", "msg_hash", F.col("destination").alias("address"))
        .join(open_txs, "tx_hash", "left_semi")
        .join(parties, ["tx_hash", "address"], "left_anti")
    )
    return received.groupBy("address").agg(
        F.countDistinct("tx_hash").alias("txs"), F.countDistinct("msg_hash").alias("messages")
    )


def unknown_venue_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Addresses receiving messages in unattributed sale transactions (candidate venues)."""
    s = Sources(spark, root)
    return unknown_venue_mart(s.nft_events, s.gift_collections, s.messages, s.marketplace_addresses)


def map_check_mart(addresses: DataFrame, messages: DataFrame) -> DataFrame:
    known = addresses.where(F.col("address").isNotNull()).select("label", "address").distinct()
    claims = known.groupBy("address").agg(F.countDistinct("label").alias("_labels"))
    used = (
        A.message_sides(messages)
        .select("address")
        .join(known.select("address").distinct(), "address", "left_semi")
        .distinct()
        .withColumn("_used", F.lit(True))
    )
    per_addr = known.join(claims, "address").join(used, "address", "left")
    addr_stats = per_addr.groupBy("label").agg(
        F.countDistinct("address").alias("addresses"),
        count_if(F.col("_labels") > 1).alias("shared_addresses"),
        count_if(F.col("_used").isNull()).alias("unused_addresses"),
    )
    label_stats = addresses.groupBy("label").agg(
        F.countDistinct(F.lower("code_hash")).alias("code_hashes"),
        (count_if(F.col("address").isNull() & F.col("code_hash").isNull()) > 0).alias("placeholder"),
    )
    joined = label_stats.join(addr_stats, "label", "left")
    return joined.select(
        "label",
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        "code_hashes",
        "placeholder",
        F.coalesce("shared_addresses", F.lit(0)).cast("bigint").alias("shared_addresses"),
        F.coalesce("unused_addresses", F.lit(0)).cast("bigint").alias("unused_addresses"),
    )


def marketplace_map_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the marketplace address table: placeholders, shared and unused addresses."""
    s = Sources(spark, root)
    return map_check_mart(s.marketplace_addresses, s.messages)

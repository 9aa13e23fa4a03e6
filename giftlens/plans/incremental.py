"""Incremental maintenance of the clean event table and the marts built on it.

The raw feed is consumed in batches by ``ingested_at``. A run takes the rows
after the stored progress marker up to its cut-off, merges them into the clean
event table, refreshes the partial tables of the days it touched, and only
then appends its cut-off to the progress table. A run that stops midway is
simply run again with the same state folder: events already stored are never
rewritten, and every later step recomputes whole day partitions from them.

Layout below a state folder:
    events/            clean events, partitioned by batch cut-off and block_day
    quarantine/        invalid rows, partitioned by batch cut-off
    progress/          one row per finished run (cutoff)
    daily_counts/      per-day sale and mint counts (daily overview partial)
    daily_volume/      the daily overview, partitioned by trade_date
    wallet_days/       per (wallet, day) buy/sell counts, partitioned by day
    wallet_collections/ per (wallet, day, collection) purchases, partitioned by day
    leaderboard/       the wallet leaderboard after each run, partitioned by cutoff
    owners/            per (batch, token) latest owner and number of new events
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import date_lit, days_before, ts_lit
from giftlens.operators.scope import VALID_TYPES, distinct_events, in_scope, of_type
from giftlens.plans.collections import OWNER_CHANGES, owner_changes, owners_from_changes
from giftlens.plans.daily import daily_activity, overview_windows
from giftlens.plans.jobs import read_wallet_days
from giftlens.plans.wallets import leaderboard_from_totals, wallet_daily_activity_frame
from giftlens.session import new_run_dir
from giftlens.sources import ingest
from giftlens.sources.tables import Sources, read_or_none
from giftlens.sources.upsert import CHANGE, write_change


def last_cutoff(spark: SparkSession, state: str) -> dt.datetime | None:
    """The cut-off of the last finished run, or None before the first."""
    progress = read_or_none(spark, f"{state}/progress", "cutoff timestamp_ntz")
    if progress is None:
        return None
    return progress.agg(F.max("cutoff")).first()[0]


def mark_done(spark: SparkSession, state: str, cutoff: dt.datetime) -> None:
    row = spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz")
    row.write.mode("append").parquet(f"{state}/progress")


def batch_cutoffs(raw: DataFrame, batches: int) -> list[dt.datetime]:
    """Evenly spaced ingestion cut-offs covering the whole feed (the last is its maximum)."""
    lo, hi = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def merge_batch(
    spark: SparkSession, raw: DataFrame, state: str, cutoff: dt.datetime, types: tuple[str, ...] | None = VALID_TYPES
) -> list[dt.date]:
    """Add feed rows up to ``cutoff`` (after the progress marker) to ``state``/events.

    A batch writes folders of its own and never those of earlier batches, so a run that
    stops midway loses nothing, and a small batch writes little. Readers merge the
    batches (``clean_table``). Events of other ``types`` are quarantined (None: of no type).
    Returns the event days the batch touched. Does not advance the marker.
    """
    after = last_cutoff(spark, state)
    batch = raw.where(F.col("ingested_at") <= ts_lit(cutoff))
    if after is not None:
        batch = batch.where(F.col("ingested_at") > ts_lit(after))
    quarantined = ingest.quarantine_events(batch, types).withColumn("batch", F.lit(cutoff.isoformat()))
    quarantined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{state}/quarantine"
    )
    fresh = ingest.clean_events(batch, types)
    # The days of one batch are bounded by the calendar: a short list.
    days = [r[0] for r in fresh.select("block_day").distinct().collect()]
    (
        fresh.select(*ingest.CLEAN_EVENT_COLUMNS)
        .withColumn("batch", F.lit(cutoff.isoformat()))
        .hint("rebalance", "block_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", "block_day")
        .parquet(f"{state}/events")
    )
    return days


def clean_table(spark: SparkSession, state: str, days: list | None = None) -> DataFrame:
    """Clean events of all batches, each event once; only those of ``days`` if given."""
    rows = read_or_none(spark, f"{state}/events", ingest.CLEAN_EVENTS)
    if rows is None:
        rows = spark.createDataFrame([], ingest.CLEAN_EVENTS)
    if days is not None:
        rows = rows.where(F.col("block_day").isin(days))
    merged = distinct_events(rows).withColumn("block_day", F.to_date("block_time"))
    return merged.select(*ingest.CLEAN_EVENT_COLUMNS)


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Invalid rows of all finished batches, with their ``reason``.

    An attempt that stopped midway may start again with another cut-off, so its rows must not
    count twice.
    """
    schema = "tx_hash string, type string, block_time timestamp_ntz, collection_address string, nft_id string, reason string, ingested_at timestamp_ntz, batch string"
    rows = read_or_none(spark, f"{state}/quarantine", schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    done = spark.read.schema("cutoff timestamp_ntz").parquet(f"{state}/progress")
    return rows.join(done, F.col("batch").cast("timestamp_ntz") == F.col("cutoff"), "left_semi")


def run_batches(
    spark: SparkSession, source_root: str, state: str, batches: int, refresh, types: tuple[str, ...] | None = VALID_TYPES
) -> None:
    """Consume the feed in ``batches`` runs; ``refresh(days, cutoff)`` updates marts per run."""
    raw = Sources(spark, source_root).nft_events
    done = last_cutoff(spark, state)
    for cutoff in batch_cutoffs(raw, batches):
        if done is not None and cutoff <= done:
            continue
        days = merge_batch(spark, raw, state, cutoff, types)
        refresh(days, cutoff)
        mark_done(spark, state, cutoff)


def incremental_event_merge(spark: SparkSession, root: str, batches: int = 4, state: str | None = None) -> DataFrame:
    """Merge the event feed into the clean table batch by batch; returns the final table."""
    state = state or new_run_dir(spark, "incremental_event_merge")
    run_batches(spark, root, state, batches, lambda days, cutoff: None)
    return clean_table(spark, state)


# --- daily overview ------------------------------------------------------------


def refresh_daily_volume(spark, state: str, collections: DataFrame, days: list, start=C.DEFAULT_START) -> None:
    """Recompute the touched days' counts, then the overview rows whose windows see them."""
    if not days:
        return
    events = clean_table(spark, state, days)
    counts = daily_activity(events, collections, start, clean=True)
    touched = [d for d in days if d >= start.date()]
    if not touched:
        return
    counts_path = f"{state}/daily_counts"
    ingest.write_by_day(counts, counts_path, "trade_date")
    daily = spark.read.schema(
        "trade_count bigint, active_collections bigint, unique_buyers bigint, unique_sellers bigint, "
        "mint_count bigint, minting_collections bigint, trade_date date"
    ).parquet(counts_path)
    # One row per day: the windows over the whole partial table are cheap.
    overview = overview_windows(daily)
    pos = F.row_number().over(Window.orderBy("trade_date"))
    ranked = overview.withColumn("_pos", pos)
    first = min(touched)
    # Position of the last touched day, on every row (one row per day: a small window).
    last = F.max(F.when(F.col("trade_date").isin(touched), F.col("_pos"))).over(Window.partitionBy())
    changed = ranked.withColumn("_last", last).where(
        (F.col("trade_date") >= date_lit(first)) & (F.col("_pos") <= F.col("_last") + 29)
    ).drop("_pos", "_last")
    ingest.write_by_day(changed, f"{state}/daily_volume", "trade_date")


DAILY_COLUMNS = [
    "trade_date",
    "trade_count",
    "active_collections",
    "unique_buyers",
    "unique_sellers",
    "mint_count",
    "minting_collections",
    "trade_count_7d_ma",
    "trade_count_30d_ma",
    "trade_count_wow_change",
    "buyer_seller_ratio",
]


def daily_volume_incremental(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, batches: int = 4, state: str | None = None
) -> DataFrame:
    """Keep the daily overview current batch by batch; returns the table after the last run."""
    state = state or new_run_dir(spark, "daily_volume_incremental")
    collections = Sources(spark, root).gift_collections

    def refresh(days, cutoff):
        refresh_daily_volume(spark, state, collections, days, start_date)

    run_batches(spark, root, state, batches, refresh)
    return spark.read.parquet(f"{state}/daily_volume").select(*DAILY_COLUMNS)


# --- wallet leaderboard ----------------------------------------------------------------


def refresh_wallet_partials(spark, state: str, collections: DataFrame, days: list) -> None:
    if not days:
        return
    events = clean_table(spark, state, days)
    ingest.write_by_day(
        wallet_daily_activity_frame(events, collections, clean=True),
        f"{state}/wallet_days",
        "day",
    )
    sales = in_scope(of_type(events, "sale"), collections)
    pairs = sales.select(
        F.col("owner_address").alias("wallet"), F.to_date("block_time").alias("day"), "collection_address"
    ).distinct()
    ingest.write_by_day(pairs, f"{state}/wallet_collections", "day")


def leaderboard_from_partials(spark, state: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    days = read_wallet_days(spark, f"{state}/wallet_days")
    d7, d30 = days_before(as_of, 7).cast("date"), days_before(as_of, 30).cast("date")
    totals = days.groupBy("wallet").agg(
        F.sum("buys").cast("bigint").alias("total_buys"),
        F.sum("sells").cast("bigint").alias("total_sells"),
        F.sum(F.when(F.col("day") >= d7, F.col("buys")).otherwise(0)).cast("bigint").alias("buys_7d"),
        F.sum(F.when(F.col("day") >= d30, F.col("buys")).otherwise(0)).cast("bigint").alias("buys_30d"),
        F.sum(F.when(F.col("day") >= d30, F.col("sells")).otherwise(0)).cast("bigint").alias("sells_30d"),
        F.min("first_buy").alias("first_trade"),
        F.max("last_buy").alias("last_trade"),
    )
    pairs = spark.read.schema("wallet string, collection_address string, day date").parquet(
        f"{state}/wallet_collections"
    )
    colls = pairs.groupBy(F.col("wallet").alias("w")).agg(F.countDistinct("collection_address").alias("c"))
    joined = totals.join(colls, totals["wallet"].eqNullSafe(colls["w"]), "left").select(
        totals["*"], F.coalesce("c", F.lit(0)).cast("bigint").alias("collections_active")
    )
    return leaderboard_from_totals(joined, as_of)


LEADERBOARD_COLUMNS = [
    "wallet",
    "total_buys",
    "total_sells",
    "total_trades",
    "buys_7d",
    "buys_30d",
    "sells_30d",
    "collections_active",
    "buy_sell_ratio",
    "whale_tier",
    "status",
    "first_trade",
    "last_trade",
    "days_since_active",
]


def wallet_totals_incremental(
    spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF, batches: int = 4, state: str | None = None
) -> DataFrame:
    """Keep the wallet leaderboard current from per-day partials; returns it after the last run."""
    state = state or new_run_dir(spark, "wallet_totals_incremental")
    collections = Sources(spark, root).gift_collections

    def refresh(days, cutoff):
        refresh_wallet_partials(spark, state, collections, days)
        board = leaderboard_from_partials(spark, state, as_of).withColumn("cutoff", F.lit(cutoff.isoformat()))
        board.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cutoff").parquet(
            f"{state}/leaderboard"
        )

    run_batches(spark, root, state, batches, refresh)
    boards = spark.read.parquet(f"{state}/leaderboard")
    latest = boards.agg(F.max("cutoff")).first()[0]
    return boards.where(F.col("cutoff") == latest).select(*LEADERBOARD_COLUMNS)


# --- current token owners ----------------------------------------------------------


def append_owner_changes(spark, state: str, collections: DataFrame, days: list, cutoff: dt.datetime) -> None:
    """Store what the events that this batch brought first change about their tokens' owners."""
    events = clean_table(spark, state, days)
    after = last_cutoff(spark, state)
    if after is not None:
        events = events.where(F.col("ingested_at") > ts_lit(after))
    write_change(owner_changes(in_scope(events, collections)), f"{state}/owners", cutoff.isoformat())


def read_owners(spark: SparkSession, state: str) -> DataFrame:
    """Current owner of every token, merged from the changes of all finished batches.

    A batch that stopped midway may start again with another cut-off, so its first
    attempt must not count.
    """
    schema = f"{OWNER_CHANGES}, {CHANGE} string"
    changes = read_or_none(spark, f"{state}/owners", schema)
    if changes is None:
        return owners_from_changes(spark.createDataFrame([], schema))
    done = spark.read.schema("cutoff timestamp_ntz").parquet(f"{state}/progress")
    return owners_from_changes(changes.join(done, F.col(CHANGE).cast("timestamp_ntz") == F.col("cutoff"), "left_semi"))


def token_current_owner(spark: SparkSession, root: str, batches: int = 3, state: str | None = None) -> DataFrame:
    """Current owner of every in-scope token, upserted by token as event batches arrive."""
    state = state or new_run_dir(spark, "token_current_owner")
    collections = Sources(spark, root).gift_collections

    def refresh(days, cutoff):
        append_owner_changes(spark, state, collections, days, cutoff)

    run_batches(spark, root, state, batches, refresh, types=None)
    return read_owners(spark, state)

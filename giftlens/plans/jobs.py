"""Table-writing jobs over one data folder: clean feeds, the scoped event table,
the cut message table and the per-wallet-day partial table.

Each function takes the folder of raw tables and writes below a fresh run
folder under the cluster's shared folder (``spark.checkpoint.dir``), then
returns the written table as read back, so callers see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.operators.scope import in_scope
from giftlens.plans.marketplace import scoped_trade_messages_frame
from giftlens.plans.wallets import wallet_daily_activity_frame
from giftlens.session import new_run_dir
from giftlens.sources import ingest
from giftlens.sources.tables import Sources, table_path


def ingest_nft_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean, de-duplicated event table partitioned by block_day; invalid rows quarantined."""
    run = new_run_dir(spark, "ingest_nft_events")
    return ingest.ingest_nft_events(spark, table_path(root, "nft_events"), f"{run}/events", f"{run}/quarantine")


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Clean message table without copies, partitioned by created_day; keyless rows quarantined."""
    run = new_run_dir(spark, "ingest_messages")
    return ingest.ingest_messages(spark, table_path(root, "messages"), f"{run}/messages", f"{run}/quarantine")


def build_scoped_events(spark: SparkSession, clean_events: DataFrame, collections: DataFrame, path: str) -> DataFrame:
    """Write the in-scope slice of a clean event table, partitioned by block_day."""
    ingest.write_by_day(in_scope(clean_events, collections).select(*ingest.CLEAN_EVENT_COLUMNS), path, "block_day")
    return ingest.read_clean_events(spark, path)


def scoped_events(spark: SparkSession, root: str) -> DataFrame:
    """Shared in-scope event table every market mart can read: clean events of listed collections."""
    run = new_run_dir(spark, "scoped_events")
    s = Sources(spark, root)
    clean = ingest.clean_events(s.nft_events)
    return build_scoped_events(spark, clean, s.gift_collections, f"{run}/scoped_events")


def scoped_trade_messages(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Messages of in-scope sale transactions from a day before ``start_date``, partitioned by day."""
    run = new_run_dir(spark, "scoped_trade_messages")
    s = Sources(spark, root)
    cut = scoped_trade_messages_frame(s.nft_events, s.gift_collections, s.messages, start_date)
    path = f"{run}/trade_messages"
    ingest.write_by_day(cut.withColumn("created_day", F.to_date("created_at")), path, "created_day")
    return spark.read.parquet(path).select("msg_hash", "tx_hash", "source", "destination", "created_at", "code_hash")


def wallet_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and day buy/sell counts, written partitioned by day for cheap refreshes."""
    run = new_run_dir(spark, "wallet_daily_activity")
    s = Sources(spark, root)
    path = f"{run}/wallet_days"
    ingest.write_by_day(wallet_daily_activity_frame(s.nft_events, s.gift_collections), path, "day")
    return read_wallet_days(spark, path)


def read_wallet_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "wallet string, buys bigint, sells bigint, collections_bought bigint, "
        "first_buy timestamp_ntz, last_buy timestamp_ntz, day date"
    ).parquet(path).select("wallet", "day", "buys", "sells", "collections_bought", "first_buy", "last_buy")

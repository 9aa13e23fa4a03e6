"""Ingest jobs: raw feed files -> clean tables partitioned by day, bad rows quarantined.

Writes use dynamic partition overwrite, so a job touches only the day
partitions present in its output. Re-running a job (for instance after it
stopped midway) recomputes the same partitions and replaces them whole, which
makes every run idempotent: each event or message appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from giftlens.operators.scope import VALID_TYPES, distinct_events
from giftlens.sources.schemas import MESSAGES, NFT_EVENTS

CLEAN_EVENT_COLUMNS = [
    "tx_hash",
    "type",
    "block_time",
    "block_day",
    "collection_address",
    "nft_id",
    "owner_address",
    "prev_owner",
    "price_nano",
    "ingested_at",
]
CLEAN_EVENTS = StructType(
    [f for f in NFT_EVENTS.fields if f.name != "ingested_at"]
    + [NFT_EVENTS["ingested_at"], StructField("block_day", DateType(), True)]
)
CLEAN_MESSAGE_COLUMNS = ["msg_hash", "tx_hash", "source", "destination", "created_at", "created_day", "code_hash"]
CLEAN_MESSAGES = StructType(list(MESSAGES.fields) + [StructField("created_day", DateType(), True)])


def event_problem(types: tuple[str, ...] | None = VALID_TYPES) -> Column:
    """Why a raw event row is invalid, or null when it is valid; ``types`` None allows any type."""
    allowed = F.lit(True) if types is None else F.coalesce(F.col("type").isin(*types), F.lit(False))
    expr = F.when(~allowed, F.lit("invalid type"))
    for name in ("tx_hash", "block_time", "collection_address", "nft_id"):
        expr = expr.when(F.col(name).isNull(), F.lit(f"missing {name}"))
    return expr


def split_events(raw: DataFrame, types: tuple[str, ...] | None = VALID_TYPES) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``)."""
    tagged = raw.withColumn("reason", event_problem(types))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def clean_events(raw: DataFrame, types: tuple[str, ...] | None = VALID_TYPES) -> DataFrame:
    """Valid events, one row per event with its earliest ingestion, plus ``block_day``."""
    valid, _ = split_events(raw, types)
    return distinct_events(valid).withColumn("block_day", F.to_date("block_time")).select(*CLEAN_EVENT_COLUMNS)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NFT_EVENTS).parquet(path)


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_EVENTS).parquet(path).select(*CLEAN_EVENT_COLUMNS)


def write_by_day(df: DataFrame, path: str, day_col: str) -> None:
    """Replace the ``day_col`` partitions present in ``df`` under ``path``.

    The rebalance hint groups rows by day before writing, so a day gets few
    files; adaptive execution merges small days into one task and splits a
    day holding a large share of rows across several tasks.
    """
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def quarantine_events(raw: DataFrame, types: tuple[str, ...] | None = VALID_TYPES) -> DataFrame:
    _, bad = split_events(raw, types)
    return bad.withColumn("ingest_day", F.to_date("ingested_at"))


def ingest_nft_events(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load the raw event feed at ``source`` into the clean table at ``table``.

    Invalid rows (unknown type, missing key columns) go only to ``quarantine``
    with their reason, partitioned by ingestion day. Returns the clean table.
    """
    raw = read_raw_events(spark, source)
    write_by_day(quarantine_events(raw), quarantine, "ingest_day")
    write_by_day(clean_events(raw), table, "block_day")
    return read_clean_events(spark, table)


def split_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = F.when(F.col("msg_hash").isNull(), F.lit("missing msg_hash")).when(
        F.col("tx_hash").isNull(), F.lit("missing tx_hash")
    )
    tagged = raw.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def clean_messages(raw: DataFrame) -> DataFrame:
    """One row per msg_hash (copies are identical), plus ``created_day``."""
    valid, _ = split_messages(raw)
    return (
        valid.dropDuplicates(["msg_hash"])
        .withColumn("created_day", F.to_date("created_at"))
        .select(*CLEAN_MESSAGE_COLUMNS)
    )


def read_clean_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_MESSAGES).parquet(path).select(*CLEAN_MESSAGE_COLUMNS)


def ingest_messages(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load the raw message feed into a clean table partitioned by message day."""
    raw = spark.read.schema(MESSAGES).parquet(source)
    _, bad = split_messages(raw)
    write_by_day(bad.withColumn("created_day", F.to_date("created_at")), quarantine, "created_day")
    write_by_day(clean_messages(raw), table, "created_day")
    return read_clean_messages(spark, table)

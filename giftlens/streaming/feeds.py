"""Structured Streaming jobs over the token event feed.

Every job reads the feed as a file stream and keeps in-scope sales (a stream-static
semi join with the collection list). Each micro-batch is stored under its own batch id,
deliveries within the job's lateness limit apart from later ones, and the results of
the days it touches are computed anew from the stored sales. Re-deliveries are found
there, too, so neither the order of the files nor a watermark decides what counts: an
event counts once if any of its deliveries was on time. A micro-batch that runs again
after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from giftlens.functions.columns import count_if
from giftlens.operators.scope import distinct_events, in_scope, of_type
from giftlens.session import new_run_dir
from giftlens.sources import ingest
from giftlens.sources.schemas import EVENT_IDENTITY, NFT_EVENTS
from giftlens.sources.tables import Sources, read_or_none

STORED_SALES = StructType([*NFT_EVENTS.fields, StructField("day", DateType()), StructField("batch_id", LongType())])
ALERTS = (
    "wallet string, window_start timestamp_ntz, window_end timestamp_ntz, buys bigint, "
    "first_buy timestamp_ntz, last_buy timestamp_ntz, batch_id bigint"
)
# Rows per written file when a micro-batch is split by day.
ROWS_PER_FILE = 1_000_000


def event_stream(spark: SparkSession, path: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """The raw event feed at ``path`` (folder or glob) as a stream with the fixed schema."""
    reader = spark.readStream.schema(NFT_EVENTS)
    if base:
        reader = reader.option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str = "nft_events", max_files: int | None = None) -> DataFrame:
    """Stream over a table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return event_stream(spark, f"{root.rstrip('/')}/{name}.parquet*", root, max_files)


def delay_hours():
    return F.timestamp_diff("MICROSECOND", F.col("block_time"), F.col("ingested_at")).cast("double") / 3.6e9


def _append_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a micro-batch under its own ``batch_id`` partition (a re-run replaces it)."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def spread_by_day(rows: DataFrame, day_col: str, counts: dict, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition so each day is written by ceil(rows / rows_per_file) tasks.

    ``counts`` holds the rows of each day in ``rows``. A day holding most of a
    batch (the current day of a live feed) is split over several tasks, while a
    replay of many small days does not leave a file per day and task.
    """
    pieces = {day: max(1, -(-n // rows_per_file)) for day, n in counts.items()}
    if not pieces:
        return rows
    per_day = F.create_map(*[c for day, k in pieces.items() for c in (F.lit(day), F.lit(k))])
    salt = F.pmod(F.xxhash64(*rows.columns), F.element_at(per_day, F.col(day_col)))
    return rows.repartition(sum(pieces.values()), F.col(day_col), salt)


def store_sales(batch: DataFrame, batch_id: int, state: str, limit_hours: float) -> list[dt.date]:
    """Store a micro-batch of sales; returns the days on which it has sales delivered on time."""
    rows = distinct_events(batch.where("block_time is not null and ingested_at is not null"))
    # The micro-batch is used several times; a lost block is recomputed from its lineage.
    rows = rows.withColumn("day", F.to_date("block_time")).withColumn("late", delay_hours() > limit_hours).persist()
    try:
        # The days of one micro-batch are few (bounded by the calendar).
        counts = {(r["late"], r["day"]): r["n"] for r in rows.groupBy("late", "day").agg(F.count("*").alias("n")).collect()}
        for late, name in ((False, "sales"), (True, "late_deliveries")):
            days = {day: n for (flag, day), n in counts.items() if flag == late}
            part = rows.where(F.col("late") == late).drop("late")
            _append_batch(spread_by_day(part, "day", days), f"{state}/{name}", batch_id, "day")
    finally:
        rows.unpersist()
    return sorted(day for late, day in counts if not late)


def stored_sales(spark: SparkSession, state: str, days: list[dt.date]) -> DataFrame:
    """Sales of ``days`` delivered on time, each once, with the first ``batch_id`` that brought it.

    Only the folders of these days are listed, not the whole history.
    """
    folders = ",".join(day.isoformat() for day in days)
    rows = spark.read.schema(STORED_SALES).option("basePath", f"{state}/sales").parquet(f"{state}/sales/day={{{folders}}}")
    return rows.groupBy(*EVENT_IDENTITY).agg(F.min("batch_id").alias("batch_id"))


def late_sales(spark: SparkSession, state: str) -> DataFrame:
    """The side table of sales that no delivery brought on time, each once, with its first delivery."""
    late = read_or_none(spark, f"{state}/late_deliveries", STORED_SALES)
    if late is None:
        return spark.createDataFrame([], NFT_EVENTS)
    both = late.withColumn("on_time", F.lit(False))
    sales = read_or_none(spark, f"{state}/sales", STORED_SALES)
    if sales is not None:
        both = both.unionByName(sales.join(late.select("day").distinct(), "day", "left_semi").withColumn("on_time", F.lit(True)))
    events = both.groupBy(*EVENT_IDENTITY).agg(F.min("ingested_at").alias("ingested_at"), F.max("on_time").alias("on_time"))
    return events.where(~F.col("on_time")).select(*NFT_EVENTS.names)


def start_sales(
    stream: DataFrame,
    collections: DataFrame,
    state: str,
    limit_hours: float,
    refresh: Callable[[SparkSession, str, list[dt.date], int], None],
):
    """Start a stream that stores in-scope sales and calls ``refresh`` for the days of each micro-batch.

    Started again with the same ``state``, it goes on where it stopped.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        days = store_sales(batch, batch_id, state, limit_hours)
        if days:
            refresh(batch.sparkSession, state, days, batch_id)

    sales = in_scope(of_type(stream, "sale"), collections)
    return sales.writeStream.foreachBatch(run).option("checkpointLocation", f"{state}/_checkpoint").start()


def run_to_end(query) -> None:
    """Work off all that the stream's folder holds, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# --- whale alerts -----------------------------------------------------------------


def refresh_alerts(spark: SparkSession, state: str, days: list[dt.date], batch_id: int, alert_cut: int) -> None:
    """Append the windows that a micro-batch added purchases to and that hold ``alert_cut`` or more."""
    # Windows reach into the days before and after.
    around = sorted({day + dt.timedelta(days=shift) for day in days for shift in (-1, 0, 1)})
    purchases = stored_sales(spark, state, around).where(F.col("owner_address").isNotNull())
    buyers = purchases.where(F.col("batch_id") == batch_id).select("owner_address").distinct()
    windows = (
        purchases.join(buyers, "owner_address", "left_semi")
        .groupBy(F.window("block_time", "1 hour", "15 minutes").alias("w"), F.col("owner_address").alias("wallet"))
        .agg(
            F.count("*").alias("buys"),
            F.min("block_time").alias("first_buy"),
            F.max("block_time").alias("last_buy"),
            F.max("batch_id").alias("newest"),
        )
        .where((F.col("buys") >= alert_cut) & (F.col("newest") == batch_id))
    )
    alerts = windows.select(
        "wallet", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "buys", "first_buy", "last_buy"
    )
    _append_batch(alerts, f"{state}/alerts", batch_id)


def start_whale_alerts(stream: DataFrame, collections: DataFrame, state: str, late_limit_hours=6, alert_cut=10):
    def refresh(spark, state, days, batch_id):
        refresh_alerts(spark, state, days, batch_id, alert_cut)

    return start_sales(stream, collections, state, late_limit_hours, refresh)


def read_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Current alert rows: a window only gains purchases, so its latest row has the largest count."""
    rows = read_or_none(spark, f"{state}/alerts", ALERTS)
    if rows is None:
        rows = spark.createDataFrame([], ALERTS)
    return rows.groupBy("wallet", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.max("buys").alias("buys"),
        F.min("first_buy").alias("first_buy"),
        F.max("last_buy").alias("last_buy"),
    )


def whale_alert_stream(
    spark: SparkSession, root: str, late_limit_hours: float = 6, alert_cut: int = 10, state: str | None = None
) -> DataFrame:
    """Wallets with many purchases in a one-hour window (every 15 minutes), from the feed stream."""
    state = state or new_run_dir(spark, "whale_alert_stream")
    collections = Sources(spark, root).gift_collections
    run_to_end(start_whale_alerts(table_stream(spark, root), collections, state, late_limit_hours, alert_cut))
    return read_alerts(spark, state)


# --- daily sales ------------------------------------------------------------------


def refresh_daily_sales(spark: SparkSession, state: str, days: list[dt.date], batch_id: int) -> None:
    daily = (
        stored_sales(spark, state, days)
        .groupBy(F.to_date("block_time").alias("day"))
        .agg(
            F.count("*").alias("sales"),
            F.countDistinct("owner_address").alias("buyers"),
            F.countDistinct("collection_address").alias("collections"),
        )
    )
    ingest.write_by_day(daily, f"{state}/daily", "day")


def start_daily_sales(stream: DataFrame, collections: DataFrame, state: str, late_limit_hours=48):
    return start_sales(stream, collections, state, late_limit_hours, refresh_daily_sales)


def read_daily_sales(spark: SparkSession, state: str) -> DataFrame:
    schema = "day date, sales bigint, buyers bigint, collections bigint"
    rows = read_or_none(spark, f"{state}/daily", schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select("day", "sales", "buyers", "collections")


def stream_daily_sales(spark: SparkSession, root: str, late_limit_hours: float = 48, state: str | None = None) -> DataFrame:
    """Daily in-scope sales, buyers and collections kept current from the feed stream."""
    state = state or new_run_dir(spark, "stream_daily_sales")
    collections = Sources(spark, root).gift_collections
    run_to_end(start_daily_sales(table_stream(spark, root), collections, state, late_limit_hours))
    return read_daily_sales(spark, state)


# --- hourly buyers --------------------------------------------------------------------


def start_hourly_buyers(stream: DataFrame, collections: DataFrame, state: str, late_limit_hours=48, rsd=0.01):
    def refresh(spark, state, days, batch_id):
        hourly = (
            stored_sales(spark, state, days)
            .groupBy(F.date_trunc("hour", "block_time").cast("timestamp_ntz").alias("hour_start"))
            .agg(
                F.count("*").alias("sales"),
                F.approx_count_distinct("owner_address", rsd).alias("buyers_approx"),
                count_if(F.col("batch_id") == batch_id).alias("new"),
            )
        )
        _append_batch(hourly.where("new > 0").drop("new"), f"{state}/hourly", batch_id)

    return start_sales(stream, collections, state, late_limit_hours, refresh)


def read_hourly_buyers(spark: SparkSession, state: str) -> DataFrame:
    """The latest row of every hour."""
    schema = "hour_start timestamp_ntz, sales bigint, buyers_approx bigint, batch_id bigint"
    rows = read_or_none(spark, f"{state}/hourly", schema)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    latest = rows.groupBy("hour_start").agg(F.max_by(F.struct("sales", "buyers_approx"), "batch_id").alias("r"))
    return latest.select("hour_start", F.col("r.sales").alias("sales"), F.col("r.buyers_approx").alias("buyers_approx"))


def stream_hourly_buyers_approx(
    spark: SparkSession, root: str, late_limit_hours: float = 48, state: str | None = None
) -> DataFrame:
    """Sales and approximate distinct buyers per UTC hour from the feed stream."""
    state = state or new_run_dir(spark, "stream_hourly_buyers_approx")
    collections = Sources(spark, root).gift_collections
    run_to_end(start_hourly_buyers(table_stream(spark, root), collections, state, late_limit_hours))
    return read_hourly_buyers(spark, state)

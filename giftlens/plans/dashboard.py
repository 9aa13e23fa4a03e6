"""One run that refreshes the scoped event table and rebuilds the nine dashboard marts.

The feed is cleaned and scoped once into a day-partitioned table; every mart
then reads that table (``clean=True``: no further de-duplication, and day
filters prune partitions) instead of re-scanning and re-cleaning the raw feed.
The messages are cut once to the in-scope sale transactions, so the two
attribution marts join against a small slice of the message log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.plans import collections as co
from giftlens.plans import daily, funnel, heatmap, marketplace, wallets
from giftlens.plans.jobs import build_scoped_events
from giftlens.session import new_run_dir
from giftlens.sources import ingest
from giftlens.sources.tables import Sources


def build_marts(
    spark: SparkSession,
    events: DataFrame,
    collections: DataFrame,
    messages: DataFrame,
    addresses: DataFrame,
    out: str,
    start: dt.datetime = C.DEFAULT_START,
    as_of: dt.date = C.DEFAULT_AS_OF,
) -> dict[str, str]:
    """Write the nine marts from a clean scoped event table; returns their paths."""
    marts = {
        "daily_volume": daily.daily_volume_mart(events, collections, start, clean=True),
        "marketplace_share": marketplace.marketplace_share_mart(events, collections, messages, addresses, start, clean=True),
        "whale_leaderboard": wallets.whale_leaderboard_mart(events, collections, as_of, clean=True),
        "holder_concentration": wallets.holder_concentration_mart(events, collections, clean=True),
        "conversion_funnel": funnel.conversion_funnel_mart(events, collections, start),
        "weekly_marketplace_trend": marketplace.weekly_marketplace_trend_mart(
            events, collections, messages, addresses, start, clean=True
        ),
        "collection_heat": co.collection_heat_mart(events, collections, as_of, clean=True),
        "whale_heatmap": heatmap.whale_heatmap_mart(events, collections, as_of, clean=True),
        "volume_anomaly": daily.volume_anomaly_mart(events, collections, as_of, clean=True),
    }
    paths = {}
    for name, df in marts.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def refresh_dashboard(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, as_of: dt.date = C.DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the scoped tables and rebuild all nine marts; returns one row per written mart."""
    run = new_run_dir(spark, "refresh_dashboard")
    s = Sources(spark, root)
    scoped = build_scoped_events(spark, ingest.clean_events(s.nft_events), s.gift_collections, f"{run}/scoped_events")
    sale_txs = scoped.where(F.col("type") == "sale").select("tx_hash").distinct()
    cut = ingest.clean_messages(s.messages).join(sale_txs, "tx_hash", "left_semi")
    ingest.write_by_day(cut, f"{run}/trade_messages", "created_day")
    messages = ingest.read_clean_messages(spark, f"{run}/trade_messages")
    paths = build_marts(spark, scoped, s.gift_collections, messages, s.marketplace_addresses, f"{run}/marts", start_date, as_of)
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "mart string, path string, rows bigint")

"""Tables that jobs write beside their result: dashboard marts, rejected rows, state after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.plans import dashboard, metadata
from giftlens.plans import incremental as inc
from giftlens.plans.reference_sql import statement
from giftlens.sources import ingest
from giftlens.sources.schemas import MESSAGES, NFT_EVENTS
from giftlens.sources.tables import Sources
from tests.compare import assert_same

DAY = dt.datetime(2025, 9, 1)
# Made-up events without a type, a token or a time, and one valid event.
BROKEN = [
    ("t1", None, DAY, "c", "n", "A", None, None, DAY),
    ("t2", "burn", DAY, "c", "n", "A", None, None, DAY + dt.timedelta(days=1)),
    ("t3", "sale", DAY, "c", None, "A", None, 5, DAY + dt.timedelta(days=2)),
    ("t4", "sale", None, "c", "n", "A", None, 5, DAY + dt.timedelta(days=2)),
    ("t5", "sale", DAY, "c", "n", "A", None, 5, DAY + dt.timedelta(days=3)),
]


def test_invalid_rows_are_set_aside_with_their_reason(spark, tmp_path):
    spark.createDataFrame(BROKEN, NFT_EVENTS).write.parquet(f"{tmp_path}/raw")
    clean = ingest.ingest_nft_events(spark, f"{tmp_path}/raw", f"{tmp_path}/events", f"{tmp_path}/bad")
    assert [r.tx_hash for r in clean.collect()] == ["t5"]
    reasons = {r.tx_hash: r.reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()}
    assert reasons == {"t1": "invalid type", "t2": "invalid type", "t3": "missing nft_id", "t4": "missing block_time"}
    spark.createDataFrame([(None, "t", "a", "b", DAY, None), ("m", None, "a", "b", None, None), ("k", "t", "a", "b", DAY, None)], MESSAGES).write.parquet(f"{tmp_path}/log")
    kept = ingest.ingest_messages(spark, f"{tmp_path}/log", f"{tmp_path}/messages", f"{tmp_path}/rejected")
    assert [r.msg_hash for r in kept.collect()] == ["k"] and spark.read.parquet(f"{tmp_path}/rejected").count() == 2


def test_a_stopped_batch_sets_no_row_aside_twice(spark, tmp_path):
    raw = spark.createDataFrame(BROKEN, NFT_EVENTS)
    inc.merge_batch(spark, raw, str(tmp_path), DAY + dt.timedelta(days=1))  # never finished
    for days in (2, 3):
        inc.merge_batch(spark, raw, str(tmp_path), DAY + dt.timedelta(days=days))
        inc.mark_done(spark, str(tmp_path), DAY + dt.timedelta(days=days))
    assert sorted(r.tx_hash for r in inc.quarantined(spark, str(tmp_path)).collect()) == ["t1", "t2", "t3", "t4"]


def test_unreadable_metadata_is_listed(spark, odd, tmp_path):
    metadata.nft_traits(spark, odd, f"{tmp_path}/bad")
    latest = metadata.latest_metadata(Sources(spark, odd).nft_metadata)
    broken = latest.where(F.col("content_json").isNotNull() & F.try_parse_json("content_json").isNull())
    bad = spark.read.parquet(f"{tmp_path}/bad")
    assert {r.nft_id for r in broken.collect()} <= {r.nft_id for r in bad.collect()} and broken.count() > 0


def test_wallet_totals_resume_after_a_stop(spark, odd, tmp_path, monkeypatch):
    done, calls = inc.mark_done, []

    def stop_at_second(session, folder, cutoff):
        calls.append(cutoff)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        done(session, folder, cutoff)

    monkeypatch.setattr(inc, "mark_done", stop_at_second)
    with pytest.raises(RuntimeError):
        inc.wallet_totals_incremental(spark, odd, batches=3, state=str(tmp_path))
    monkeypatch.setattr(inc, "mark_done", done)
    resumed = inc.wallet_totals_incremental(spark, odd, batches=3, state=str(tmp_path))
    assert_same(resumed, odd, statement("whale_leaderboard"), key=["wallet"])

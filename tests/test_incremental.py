"""Incremental jobs equal full rebuilds, also after a run stopped midway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.operators.scope import clean_scoped
from giftlens.plans import incremental as inc
from giftlens.plans import metadata
from giftlens.plans.collections import owner_changes, owners_from_changes
from giftlens.plans.reference_sql import statement
from giftlens.session import new_run_dir
from giftlens.sources import ingest
from giftlens.sources.schemas import NFT_EVENTS, NFT_METADATA
from giftlens.sources.tables import Sources
from tests.compare import assert_same
from tests.conftest import data_root

EVENT_KEY = ["tx_hash", "type", "block_time", "collection_address", "nft_id", "owner_address", "prev_owner", "price_nano"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_merge_equals_rebuild(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same(inc.incremental_event_merge(spark, root, batches=3), root, statement("ingest_nft_events"), key=EVENT_KEY)


def test_daily_volume_incremental(spark):
    root = f"{data_root()}/sf0.01"
    assert_same(inc.daily_volume_incremental(spark, root, batches=3), root, statement("daily_volume"), key=["trade_date"])


def test_wallet_totals_incremental(spark):
    root = f"{data_root()}/odd"
    assert_same(inc.wallet_totals_incremental(spark, root, batches=3), root, statement("whale_leaderboard"), key=["wallet"])


def test_restart_after_stop_gives_same_table(spark):
    root = f"{data_root()}/odd"
    state = new_run_dir(spark, "restart_check")
    raw = Sources(spark, root).nft_events
    cutoffs = inc.batch_cutoffs(raw, 3)
    inc.merge_batch(spark, raw, state, cutoffs[0])
    inc.mark_done(spark, state, cutoffs[0])
    # Second run stops after merging but before recording progress: run it again.
    inc.merge_batch(spark, raw, state, cutoffs[1])
    inc.run_batches(spark, root, state, 3, lambda days, cutoff: None)
    got = inc.clean_table(spark, state)
    want = ingest.clean_events(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert inc.last_cutoff(spark, state) == cutoffs[-1]
    assert got.where(F.col("block_day").isNull()).count() == 0


def test_owners_after_every_batch_and_after_a_stop(spark, odd, tmp_path):
    state = str(tmp_path / "state")
    sources = Sources(spark, odd)
    raw, listed = sources.nft_events, sources.gift_collections
    for number, cutoff in enumerate(inc.batch_cutoffs(raw, 3)):
        if number == 1:  # an attempt with an earlier cut-off that never finished
            early = cutoff - dt.timedelta(days=9)
            inc.append_owner_changes(spark, state, listed, inc.merge_batch(spark, raw, state, early, None), early)
        days = inc.merge_batch(spark, raw, state, cutoff, None)
        inc.append_owner_changes(spark, state, listed, days, cutoff)
        inc.mark_done(spark, state, cutoff)
        so_far = clean_scoped(raw.where(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz")), listed)
        want = owners_from_changes(owner_changes(so_far.where("block_time is not null and nft_id is not null and tx_hash is not null")))
        assert want.count() > 0
        assert sorted(map(str, inc.read_owners(spark, state).collect())) == sorted(map(str, want.collect()))


def test_owners_count_events_of_any_type(spark, tmp_path):
    day = dt.datetime(2025, 9, 1)
    rows = [("t1", "mint", day, "c", "n", "A", None, None, day), ("t2", "burn", day + dt.timedelta(hours=1), "c", "n", "B", "A", None, day)]
    spark.createDataFrame(rows, NFT_EVENTS).write.parquet(str(tmp_path / "nft_events.parquet"))
    listed = spark.createDataFrame([("c", None, None)], "col_address string, name string, added_at timestamp_ntz")
    listed.write.parquet(str(tmp_path / "gift_collections.parquet"))
    (row,) = inc.token_current_owner(spark, str(tmp_path)).collect()
    assert (row.owner_address, row.events) == ("B", 2)


def test_metadata_batches_in_any_order_and_repeated(spark, tmp_path):
    path = str(tmp_path / "current")
    early = spark.createDataFrame([("n1", "c", 1, " One ", None, dt.datetime(2024, 1, 1))], NFT_METADATA)
    late = spark.createDataFrame([("n1", "c", 1, "one", "{bad", dt.datetime(2024, 2, 1))], NFT_METADATA)
    metadata.upsert_latest(path, late, "b")
    first = {f: f.stat().st_mtime_ns for f in (tmp_path / "current").rglob("*.parquet")}
    metadata.upsert_latest(path, early, "a")
    metadata.upsert_latest(path, early, "a")
    metadata.upsert_latest(path, early, "again")
    (row,) = metadata.read_latest(spark, path).collect()
    assert (row.name, row.content_json, row.versions) == ("one", "{bad", 2)
    # A batch writes nothing but its own folder.
    assert first.items() <= {f: f.stat().st_mtime_ns for f in (tmp_path / "current").rglob("*.parquet")}.items()


def test_a_stopped_run_resumes_without_losing_events(spark, sf001, tmp_path, monkeypatch):
    state, done = str(tmp_path / "state"), inc.mark_done
    calls = []

    def stop_at_second(session, folder, cutoff):
        calls.append(cutoff)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        done(session, folder, cutoff)

    monkeypatch.setattr(inc, "mark_done", stop_at_second)
    with pytest.raises(RuntimeError):
        inc.daily_volume_incremental(spark, sf001, batches=3, state=state)
    first = sorted(p for p in (tmp_path / "state/events").glob("batch=*"))[0]
    before = {p: p.stat().st_mtime_ns for p in first.rglob("*.parquet")}
    monkeypatch.setattr(inc, "mark_done", done)
    resumed = inc.daily_volume_incremental(spark, sf001, batches=3, state=state)
    whole = inc.daily_volume_incremental(spark, sf001, batches=1)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    assert before == {p: p.stat().st_mtime_ns for p in first.rglob("*.parquet")}

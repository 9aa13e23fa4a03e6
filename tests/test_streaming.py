"""Streaming jobs against independent batch statements of their final results."""

import pytest
from pyspark.sql import functions as F

from giftlens.functions.columns import ts_lit
from giftlens.operators.scope import distinct_events, in_scope, of_type
from giftlens.plans.incremental import batch_cutoffs
from giftlens.plans.reference_sql import statement
from giftlens.sources.tables import Sources
from giftlens.streaming import feeds
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_daily_sales(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same(feeds.stream_daily_sales(spark, root), root, statement("stream_daily_sales"), key=["day"])


def test_whale_alert_stream(spark):
    root = f"{data_root()}/sf0.01"
    got = feeds.whale_alert_stream(spark, root, alert_cut=2)
    assert got.count() > 0
    assert_same(got, root, statement("whale_alert_stream").replace(">= 10", ">= 2"), key=["wallet", "window_start"])


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 0, 3, 1)])
def test_streams_over_several_files_with_a_stop_between(spark, tmp_path, order):
    """Neither the order of files nor a restart changes what counts and what is late."""
    root = f"{data_root()}/sf0.01"
    events, listed = Sources(spark, root).nft_events, Sources(spark, root).gift_collections
    cuts = [None, *batch_cutoffs(events, 4)]
    feed, daily, alerts = (str(tmp_path / name) for name in ("feed", "daily", "alerts"))
    for place, number in enumerate(order):
        part = events.where(F.col("ingested_at") <= ts_lit(cuts[number + 1]))
        if number:
            part = part.where(F.col("ingested_at") > ts_lit(cuts[number]))
        part.coalesce(1).write.mode("append").parquet(feed)
        if place in (1, 3):  # stopped after two files, started again for the others
            stream = feeds.event_stream(spark, feed, max_files=1)
            feeds.run_to_end(feeds.start_daily_sales(stream, listed, daily))
            feeds.run_to_end(feeds.start_whale_alerts(stream, listed, alerts, alert_cut=2))
    assert_same(feeds.read_daily_sales(spark, daily), root, statement("stream_daily_sales"), key=["day"])
    wanted = statement("whale_alert_stream").replace(">= 10", ">= 2")
    assert_same(feeds.read_alerts(spark, alerts), root, wanted, key=["wallet", "window_start"])
    first = distinct_events(in_scope(of_type(events, "sale"), listed))
    late = first.where(feeds.delay_hours() > 48).select(*events.columns)
    assert late.count() > 0
    assert sorted(map(str, feeds.late_sales(spark, daily).collect())) == sorted(map(str, late.collect()))


def test_hourly_buyers_within_bound(spark):
    root = f"{data_root()}/sf0.01"
    got = feeds.stream_hourly_buyers_approx(spark, root).toPandas()
    exact = duck(
        root,
        """
        WITH ev AS (
            SELECT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano,
                   min(ingested_at) AS first_in
            FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
            GROUP BY ALL)
        SELECT date_trunc('hour', block_time) AS hour_start, count(*) AS sales, count(DISTINCT owner_address) AS buyers
        FROM ev WHERE epoch_us(first_in) - epoch_us(block_time) <= 172800000000 GROUP BY 1
        """,
    )
    merged = got.merge(exact, on="hour_start", how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["sales_x"] == merged["sales_y"]).all()
    for approx, true in zip(merged["buyers_approx"], merged["buyers"]):
        assert abs(approx - true) <= (1 if true < 20 else 0.05 * true)


def test_spread_by_day_splits_hot_day_and_keeps_rows(spark):
    import datetime as dt

    hot, cold = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    rows = [(hot, i) for i in range(900)] + [(cold, i) for i in range(10)] + [(cold, 3)]
    df = spark.createDataFrame(rows, "day date, v int")
    spread = feeds.spread_by_day(df, "day", {hot: 900, cold: 11}, rows_per_file=100)
    assert spread.rdd.getNumPartitions() == 9 + 1
    assert sorted(spread.collect()) == sorted(df.collect())
    per_part = spread.withColumn("p", F.spark_partition_id()).groupBy("p", "day").count().collect()
    # The hot day lands in several tasks, none holding all of it.
    hot_parts = [r["count"] for r in per_part if r["day"] == hot]
    assert len(hot_parts) > 1 and max(hot_parts) < 900

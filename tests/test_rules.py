"""Semantic rules on small hand-built rows (addresses and hashes are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.plans import collections as co
from giftlens.plans import daily, funnel, wallets
from giftlens.sources.schemas import GIFT_COLLECTIONS, MARKETPLACE_ADDRESSES, MESSAGES, NFT_EVENTS

T0 = dt.datetime(2025, 9, 1, 12, 0)


def events(spark, rows):
    full = [
        (r.get("tx", "t"), r.get("type", "sale"), r.get("at", T0), r.get("col", "C1"), r.get("nft", "N1"),
         r.get("buyer"), r.get("seller"), r.get("price"), r.get("in", T0))
        for r in rows
    ]
    return spark.createDataFrame(full, NFT_EVENTS)


def collections(spark, *addresses):
    return spark.createDataFrame([(a, None, T0) for a in addresses], GIFT_COLLECTIONS)


def test_scope_is_exact_and_list_repeats_do_not_multiply(spark):
    ev = events(spark, [{"col": "C1", "buyer": "w"}, {"col": "C2", "buyer": "w", "tx": "u"}])
    gc = collections(spark, "C1", "C1", "C2 ")
    out = daily.daily_volume_mart(ev, gc, dt.datetime(2025, 8, 1)).collect()
    assert [r.trade_count for r in out] == [1]


def test_redelivered_event_counts_once(spark):
    ev = events(spark, [{"buyer": "w"}, {"buyer": "w", "in": T0 + dt.timedelta(days=3)}])
    out = daily.daily_volume_mart(ev, collections(spark, "C1"), dt.datetime(2025, 8, 1)).collect()
    assert out[0].trade_count == 1


def test_null_buyer_is_one_wallet_and_never_a_seller(spark):
    rows = [{"tx": f"b{i}", "buyer": None, "seller": "s"} for i in range(3)]
    rows += [{"tx": "x", "buyer": "s", "seller": None}]
    net = {r.wallet: r.net_holdings for r in wallets.net_holdings_frame(events(spark, rows), collections(spark, "C1")).collect()}
    assert net == {None: 3}


@pytest.mark.parametrize("buys, tier", [(9, None), (10, "散户"), (29, "散户"), (30, "中型交易者"), (99, "中型交易者"), (100, "大鲸鱼"), (500, "超级鲸鱼")])
def test_wallet_tiers(spark, buys, tier):
    rows = [{"tx": f"t{i}", "nft": f"n{i}", "buyer": "w", "seller": "s"} for i in range(buys)]
    board = wallets.whale_leaderboard_mart(events(spark, rows), collections(spark, "C1"), dt.date(2025, 9, 5)).collect()
    got = {r.wallet: r.whale_tier for r in board}
    assert got.get("w") == tier


@pytest.mark.parametrize("n, level", [(0, None), (1, C.HEAT_ANY), (19, C.HEAT_ANY), (20, "🟡 温和"), (100, "🔶 热门"), (500, "🔥 极热")])
def test_heat_levels(spark, n, level):
    rows = [{"tx": f"t{i}", "nft": f"n{i}", "buyer": f"b{i}", "at": dt.datetime(2025, 12, 30)} for i in range(n)]
    rows.append({"tx": "old", "nft": "old", "buyer": "z", "at": dt.datetime(2025, 11, 1)})
    heat = {r.collection_address: r.heat_level for r in co.collection_heat_mart(events(spark, rows), collections(spark, "C1")).collect()}
    assert heat["C1"] == (level or C.HEAT_NONE)


def test_funnel_counts_sale_before_mint(spark):
    rows = [
        {"type": "mint", "tx": "m", "nft": "A", "at": dt.datetime(2025, 9, 10)},
        {"type": "sale", "tx": "s", "nft": "A", "at": dt.datetime(2025, 9, 9), "buyer": "b"},
        {"type": "mint", "tx": "m2", "nft": "B", "at": dt.datetime(2025, 9, 10)},
        {"type": "sale", "tx": "s2", "nft": "B", "at": dt.datetime(2025, 10, 10), "buyer": "b"},
    ]
    (row,) = funnel.conversion_funnel_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert (row.total_minted, row.ever_traded, row.traded_within_7d, row.traded_within_30d) == (2, 2, 1, 2)
    (strict,) = funnel.funnel_by_token_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert (strict.ever_traded, strict.traded_within_7d) == (1, 0)


def test_concentration_on_empty_input_has_four_rows(spark):
    ev = events(spark, [{"col": "elsewhere", "buyer": "w"}])
    rows = {r.segment: r for r in wallets.holder_concentration_mart(ev, collections(spark, "C1")).collect()}
    assert set(rows) == {"Top 10", "Top 50", "Top 100", "All Wallets"}
    assert rows["Top 10"].holdings is None and rows["Top 10"].wallet_count == 0
    assert rows["All Wallets"].pct_of_total == 100.0


def test_gini_matches_pairwise_definition(spark):
    nets = [1, 1, 2, 5, 9]
    rows = []
    for w, n in enumerate(nets):
        rows += [{"tx": f"{w}-{i}", "nft": f"{w}-{i}", "buyer": f"w{w}"} for i in range(n)]
    (g,) = wallets.holder_gini_mart(events(spark, rows), collections(spark, "C1")).collect()
    pairs = sum(abs(a - b) for a in nets for b in nets)
    assert g.gini == pytest.approx(pairs / (2 * len(nets) * sum(nets)))


def test_unique_txs_estimate_is_close(spark):
    rows = [{"tx": f"t{i // 2}", "nft": f"n{i}", "buyer": "b"} for i in range(400)]
    (row,) = daily.daily_unique_txs_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert row.trade_count == 400
    assert abs(row.unique_txs - 200) <= 10


def test_exact_quantiles_match_nearest_rank_on_hot_group(spark):
    import math
    import random

    rng = random.Random(7)
    # One hot group holding most rows, small groups, repeated values and a group of one.
    rows = [("hot", rng.randint(1, 400)) for _ in range(3000)]
    rows += [(f"g{i}", rng.choice([5, 5, 9, 1, 150])) for i in range(40) for _ in range(i % 7 + 1)]
    rows += [("single", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(8)
    qs = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q100": 1.0}
    got = {r["g"]: r for r in co.exact_quantiles(df, ["g"], "v", qs).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, vs in by_group.items():
        vs.sort()
        for name, q in qs.items():
            assert got[g][name] == vs[max(1, math.ceil(q * len(vs))) - 1], (g, name)


def test_price_bands_ignore_unpriced_and_repeated_sales(spark):
    rows = [
        {"tx": "a", "price": 10, "buyer": "W1"},
        {"tx": "a", "price": 10, "buyer": "W1"},  # exact copy counts once
        {"tx": "b", "price": 20, "buyer": "W2"},
        {"tx": "c", "price": 30, "buyer": "W3"},
        {"tx": "d", "price": 4000, "buyer": "W4"},
        {"tx": "e", "price": None, "buyer": "W5"},
        {"tx": "f", "price": 1, "buyer": "W6", "col": "OUT"},
    ]
    out = co.price_bands_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert len(out) == 1
    r = out[0]
    assert r["priced_sales"] == 4
    assert (r["floor_coin"], r["p25_coin"], r["median_coin"], r["p75_coin"], r["max_coin"]) == tuple(
        x / 1e9 for x in (10, 10, 20, 30, 4000)
    )


def test_cohort_retention_weeks(spark):
    mon = dt.datetime(2025, 9, 1, 10, 0)  # a Monday
    week = dt.timedelta(days=7)
    rows = [
        # W1: first buy, again in the same week (does not count), then in week +1.
        {"tx": "a1", "buyer": "W1", "at": mon},
        {"tx": "a2", "buyer": "W1", "at": mon + dt.timedelta(days=3)},
        {"tx": "a3", "buyer": "W1", "at": mon + week},
        # W2: first buy, then only in week +4 (inside the horizon).
        {"tx": "b1", "buyer": "W2", "at": mon + dt.timedelta(days=6, hours=13)},
        {"tx": "b2", "buyer": "W2", "at": mon + 4 * week},
        # W3: first buy, then in week +5 (outside the horizon); the repeated row counts once.
        {"tx": "c1", "buyer": "W3", "at": mon},
        {"tx": "c1", "buyer": "W3", "at": mon},
        {"tx": "c2", "buyer": "W3", "at": mon + 5 * week},
        # Unknown buyer and an out-of-scope collection are left out.
        {"tx": "d1", "buyer": None, "at": mon},
        {"tx": "e1", "buyer": "W4", "at": mon, "col": "OUT"},
    ]
    out = {
        r["cohort_week"]: r
        for r in wallets.cohort_retention_mart(events(spark, rows), collections(spark, "C1"), dt.date(2025, 10, 6)).collect()
    }
    assert set(out) == {dt.date(2025, 9, 1)}
    r = out[dt.date(2025, 9, 1)]
    assert (r["new_buyers"], r["returned_next_week"], r["returned_within_horizon"]) == (3, 1, 2)
    assert r["retention_within_horizon_pct"] == 66.67
    assert r["horizon_complete"] is True


def test_previous_row_matches_sorted_lag_when_a_key_spans_partitions(spark):
    import random

    from giftlens.operators.ordered import with_previous

    rng = random.Random(11)
    # One key with most rows, many small keys, a key of one row and null order values.
    rows = [("hot", rng.randint(0, 10_000), i) for i in range(2000)]
    rows += [(f"k{i}", rng.choice([None, 1, 2, 3]), i) for i in range(300)]
    rows += [("alone", 5, 0)]
    df = spark.createDataFrame(rows, "k string, t int, u int")
    # Keep every range partition separate so the hot key really spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_previous(df, "k", ["t", "u"], []).withColumn("_pid", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r["_pid"] for r in out if r["k"] == "hot"}) > 1
    expected = {}
    by_key = {}
    for k, t, u in rows:
        by_key.setdefault(k, []).append((t, u))
    for k, vals in by_key.items():
        # Ascending with nulls first, as Spark orders.
        vals.sort(key=lambda v: (v[0] is not None, v[0] if v[0] is not None else 0, v[1]))
        for before, row in zip([None, *vals], vals):
            expected[(k, *row)] = before
    got = {(r["k"], r["t"], r["u"]): (None if r["prev_u"] is None else (r["prev_t"], r["prev_u"])) for r in out}
    assert got == expected


def test_resale_pairs_consecutive_sales_of_a_token(spark):
    t = [T0 + dt.timedelta(hours=h) for h in (0, 10, 30)]
    rows = [
        {"tx": "s1", "nft": "N1", "at": t[0], "buyer": "A", "seller": "M", "price": 100},
        {"tx": "s2", "nft": "N1", "at": t[1], "buyer": "B", "seller": "A", "price": 150},
        {"tx": "s2", "nft": "N1", "at": t[1], "buyer": "B", "seller": "A", "price": 150},  # exact copy
        {"tx": "s3", "nft": "N1", "at": t[2], "buyer": "C", "seller": "Z", "price": None},
        {"tx": "s4", "nft": "N2", "at": t[0], "buyer": "D", "seller": "E", "price": 7},
    ]
    from giftlens.plans import resales

    out = sorted(resales.resale_returns_mart(events(spark, rows), collections(spark, "C1")).collect(), key=lambda r: r["sale_time"])
    assert [(r["tx_hash"], r["prev_tx_hash"]) for r in out] == [("s2", "s1"), ("s3", "s2")]
    assert out[0]["hold_hours"] == 10.0 and out[0]["price_change_pct"] == 50.0 and out[0]["seller_is_prev_buyer"]
    assert out[1]["price_change_pct"] is None and not out[1]["seller_is_prev_buyer"]


def test_resale_summary_medians_and_quick_flips(spark):
    from giftlens.plans import resales

    mon = dt.datetime(2025, 9, 1, 0, 0)  # a Monday
    rows = [
        {"tx": "a0", "nft": "N1", "at": mon - dt.timedelta(days=3), "buyer": "A", "price": 100},
        {"tx": "a1", "nft": "N1", "at": mon + dt.timedelta(hours=2), "buyer": "B", "seller": "A", "price": 200},
        {"tx": "a2", "nft": "N1", "at": mon + dt.timedelta(hours=12), "buyer": "C", "seller": "B", "price": 100},
        {"tx": "b0", "nft": "N2", "at": mon, "buyer": "D", "price": 50},
        {"tx": "b1", "nft": "N2", "at": mon + dt.timedelta(days=2), "buyer": "E", "seller": "D", "price": None},
    ]
    out = resales.resale_summary_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert len(out) == 1
    r = out[0]
    assert r["week"] == dt.date(2025, 9, 1)
    # Holds: 74 h, 10 h, 48 h -> lower median 48; price changes: +100 %, -50 % -> lower median -50.
    assert (r["resales"], r["quick_flips"], r["median_hold_hours"]) == (3, 1, 48.0)
    assert (r["priced_resales"], r["median_price_change_pct"], r["gain_share_pct"]) == (2, -50.0, 50.0)


def test_materialize_stores_rows_and_cuts_lineage(spark):
    from giftlens.session import materialize

    df = spark.range(50).withColumn("sq", F.col("id") * F.col("id"))
    stored = materialize(df.where(F.col("id") % 7 == 0))
    assert sorted(r["sq"] for r in stored.collect()) == [i * i for i in range(0, 50, 7)]
    assert "Range" not in stored._jdf.queryExecution().optimizedPlan().toString()

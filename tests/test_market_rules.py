"""Market jobs that follow wallets, tokens and coins over time, on small built rows and against plain Python.

Addresses, prices and traits are made up for the tests.
"""

import datetime as dt
import json
import math
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftlens.operators import links as L
from giftlens.operators.lookback import latest_before
from giftlens.plans import monthly_close as mc
from giftlens.plans import daily, dormant_wallets, lookalikes, marketplace, price_estimates, price_index, rarity, settlements, signal_backtest, wallet_groups, wallet_profit, wash_trades
from giftlens.sources.schemas import ADDRESS_LABELS, COIN_RATES, COIN_TRANSFERS, FEE_ACCOUNTS, MARKETPLACE_ADDRESSES, NFT_METADATA
from giftlens.sources.tables import Sources
from tests.test_rules import T0, collections, events

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def plain_groups(pairs):
    smallest = {}

    def root(x):
        while smallest.setdefault(x, x) != x:
            x = smallest[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            smallest[high] = low
    return {x: root(x) for x in smallest}


def test_groups_of_chains_stars_and_random_links(spark, monkeypatch):
    monkeypatch.setattr(L, "PIECES", 4)
    random = np.random.default_rng(1)
    pairs = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)] + [("hub", f"s{i}") for i in range(300)] + [("a", "a"), (None, "b"), ("x", "y"), ("y", "x")]
    pairs += [(f"r{a}", f"r{b}") for a, b in random.integers(0, 200, (120, 2)).tolist()]
    got = L.connected_groups(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.node: r.group for r in got} == plain_groups(pairs) and len(got) == len(plain_groups(pairs))
    assert L.connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_wallets_linked_by_transfers_and_not_through_services(spark):
    rows = [
        {"type": "transfer", "nft": "n1", "seller": "b", "buyer": "a"},
        {"type": "transfer", "nft": "n2", "seller": "b", "buyer": "c"},
        {"type": "transfer", "nft": "n3", "seller": "d", "buyer": "shop"},
        {"type": "transfer", "nft": "n4", "seller": "e", "buyer": "exchange"},
        {"type": "transfer", "nft": "n5", "seller": "f", "buyer": "whale"},
        {"type": "transfer", "nft": "n6", "seller": "a", "buyer": "g", "col": "unlisted"},
        {"type": "sale", "nft": "n7", "seller": "c", "buyer": "f"},
        {"type": "mint", "nft": "n8", "buyer": "b"},
    ]
    shops = spark.createDataFrame([("Shop", "shop", None), ("Later", None, None)], MARKETPLACE_ADDRESSES)
    labels = spark.createDataFrame([("exchange", "exchange", "x"), ("whale", "community", "whale")], ADDRESS_LABELS)
    got = wallet_groups.wallet_groups_mart(events(spark, rows), collections(spark, "C1"), shops, labels).collect()
    assert {tuple(r) for r in got} == {("a", "a", 3, 1, 3), ("b", "a", 3, 1, 3), ("c", "a", 3, 1, 3), ("f", "f", 2, 1, 2), ("whale", "f", 2, 1, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_on_whole_tables(spark, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    s = Sources(spark, root)
    listed = {r.col_address for r in s.gift_collections.collect()}
    services = {r.address for r in s.marketplace_addresses.collect()} | {r.address for r in s.address_labels.collect() if r.label_type != "community"}
    moved = [r for r in s.nft_events.where("type = 'transfer'").collect() if r.collection_address in listed]
    expected = plain_groups((r.prev_owner, r.owner_address) for r in moved if not {r.prev_owner, r.owner_address} & services)
    assert {r.wallet: r.group_id for r in wallet_groups.linked_wallet_groups(spark, root).collect()} == expected and expected


def test_latest_earlier_event_across_many_partitions(spark):
    random = np.random.default_rng(2)
    told = [(k, int(t), int(v)) for k, t, v in zip("ab" * 200 + "c" * 5, random.integers(0, 300, 405), random.integers(0, 9, 405))] + [("a", 5, None), (None, 1, 4)]
    asked = [(k, int(t), i) for i, (k, t) in enumerate(zip("aaab" * 100 + "cd" * 3, random.integers(0, 320, 406)))] + [(None, 2, -1)]

    def plain(key, at):
        found = [(t, v if v is not None else -1) for k, t, v in told if k == key and t < at]
        return None if not found else (max(found)[0], None if max(found)[1] < 0 else max(found)[1])

    questions, answers = spark.createDataFrame(asked, "k string, at int, id int"), spark.createDataFrame(told, "k string, at int, v int")
    got = {r.id: r.found and tuple(r.found) for r in latest_before(questions, answers, ["k"], "at", F.col("v")).collect()}
    assert got == {i: plain(k, at) for k, at, i in asked}


def test_profit_takes_the_latest_purchase_before_the_sale(spark):
    rows = [
        {"tx": "1", "at": T0, "buyer": "w", "seller": "x", "price": 10},
        {"tx": "2", "at": T0 + HOUR, "buyer": "w", "seller": "x", "price": 30},
        {"tx": "3", "at": T0 + HOUR, "buyer": "y", "seller": "w", "price": 50},  # the purchase of the same hour doesn't count
        {"tx": "4", "at": T0 + 2 * HOUR, "buyer": "y", "seller": "w", "price": 25},
        {"tx": "5", "at": T0 + 3 * HOUR, "buyer": None, "seller": "y", "price": None},
    ]
    rates = spark.createDataFrame([(dt.date(2025, 9, 1), "CNY", 20.0), (dt.date(2025, 9, 9), "CNY", 99.0)], COIN_RATES)
    got = wallet_profit.wallet_profit_mart(events(spark, rows), collections(spark, "C1"), rates, dt.date(2025, 9, 5)).collect()
    profit = {r.wallet: (r.spent_nano, r.received_nano, r.resales, r.realised_nano, r.tokens_held) for r in got}
    assert profit == {"w": (40, 75, 2, 35, 0), "x": (0, 40, 0, 0, 0), "y": (75, 0, 0, 0, 0)}


def test_a_month_keeps_its_figures_at_close_and_is_replaced_alone(spark, tmp_path):
    def at(*day):
        return dt.datetime(2025, *day)

    rows = [
        {"tx": "1", "at": at(8, 31, 23), "in": at(9, 1, 23), "buyer": "a", "price": 2 * 10**9},
        {"tx": "2", "at": at(8, 31, 23), "in": at(9, 2), "buyer": "b", "price": 3 * 10**9},  # delivered as the month closed
        {"tx": "3", "at": at(9, 1), "in": at(9, 3), "buyer": None, "price": None},
    ]

    def figures(own, start, end):
        return mc.monthly_figures(events(spark, own), collections(spark, "C1"), start, end)

    august, september = dt.date(2025, 8, 1), dt.date(2025, 9, 1)
    path = str(tmp_path)
    mc.store_months(spark, figures(rows, at(8, 1), at(10, 1)), path, mc.whole_months(at(8, 1), at(10, 1)))
    stored = {r.month: tuple(r)[2:] for r in mc.read_months(spark, path).collect()}
    assert stored == {august: (2, 2, 5.0, 1, 1, 2.0), september: (1, 0, 0.0, 1, 0, 0.0)}
    late = rows + [{"tx": "4", "at": at(8, 5), "in": at(9, 20), "buyer": "c", "price": 10**9}, {"tx": "5", "at": at(9, 2), "in": at(9, 20), "buyer": "c"}]
    assert mc.whole_months(at(8, 1), at(9, 30)) == [august]
    mc.store_months(spark, figures(late, at(8, 1), at(9, 30)), path, mc.whole_months(at(8, 1), at(9, 30)))
    stored[august] = (3, 3, 6.0, 1, 1, 2.0)
    assert {r.month: tuple(r)[2:] for r in mc.read_months(spark, path).collect()} == stored
    mc.store_months(spark, figures([], at(9, 1), at(10, 1)), path, [september])
    assert [r.month for r in mc.read_months(spark, path).collect()] == [august]


def test_the_index_ignores_the_mix_and_the_unit_of_prices(spark):
    def sale(week, col, price, n):
        return [{"tx": f"{week}{col}{i}", "at": T0 + 7 * week * DAY, "col": col, "buyer": "b", "price": price} for i in range(n)]

    rows = sale(0, "C1", 100, 9) + sale(0, "C2", 9000, 1) + sale(1, "C1", 110, 1) + sale(1, "C2", 9900, 9) + sale(3, "C1", 500, 1)
    for factor in (1, 7):
        own = [r | {"price": r["price"] * factor} for r in rows]
        got = price_index.price_index_mart(events(spark, own), collections(spark, "C1", "C2")).orderBy("week").collect()
        assert [(r.sales, r.linked) for r in got] == [(10, 0), (10, 2), (0, 0), (1, 0)]
        assert [r.index_level for r in got] == pytest.approx([100, 110, 110, 110])
        assert got[1].change_ratio == pytest.approx(1.1) and got[3].change_ratio is None


def test_round_trips_on_a_token_that_goes_to_and_fro(spark):
    week = 7 * DAY
    rows = [{"tx": f"{i:03}", "at": T0 + i * HOUR, "seller": "ab"[i % 2], "buyer": "ba"[i % 2], "price": 10**9} for i in range(100)]
    rows += [
        {"tx": "x1", "nft": "N2", "at": T0, "seller": "a", "buyer": "b"},
        {"tx": "x2", "nft": "N2", "at": T0 + HOUR, "seller": "b", "buyer": "c"},
        {"tx": "x3", "nft": "N2", "at": T0 + week, "seller": "b", "buyer": "a"},
        {"tx": "y1", "nft": "N3", "at": T0, "seller": "a", "buyer": "b"},
        {"tx": "y2", "nft": "N3", "at": T0 + week + dt.timedelta(microseconds=1), "seller": "b", "buyer": "a"},
        {"tx": "z", "nft": "N4", "seller": "a", "buyer": "a"},
    ]
    suspects = wash_trades.suspects_mart(events(spark, rows), collections(spark, "C1"))
    got = {r.tx_hash: (r.opens, r.closes) for r in suspects.collect()}
    assert got == {f"{i:03}": (i < 99, i > 0) for i in range(100)} | {"x1": (True, False), "x3": (False, True)}
    assert sum(r.suspect_coin for r in wash_trades.suspect_days(suspects).collect()) == 100
    assert {tuple(r) for r in wash_trades.suspect_wallets(suspects).collect()} == {("a", 51, 51), ("b", 51, 51)}


def test_coins_go_to_the_first_class_that_fits(spark):
    sales = events(spark, [{"tx": "t", "nft": "1", "seller": "s", "price": 60}, {"tx": "t", "nft": "2", "seller": "m", "price": 40}, {"tx": "u", "seller": "s", "price": None}])
    moves = [(1, "t", "fees", 5), (1, "t", "fees", 5), (2, "t", "artist", 10), (3, "t", "s", 80), (4, "t", "m", 2), (5, "t", None, 9), (6, "u", "z", 1), (7, "other", "s", 7)]
    transfers = spark.createDataFrame([(i, tx, "b", to, v, T0) for i, tx, to, v in moves], COIN_TRANSFERS)
    accounts = spark.createDataFrame([("fees", "marketplace", "M"), ("m", "marketplace", "M"), ("artist", "royalty", "A")], FEE_ACCOUNTS)
    got = settlements.settled(sales, settlements.classed_transfers(sales, transfers, accounts)).drop("sold_at").collect()
    assert {tuple(r) for r in got} == {("t", 2, 100, 5, 7, 10, 80, 3), ("u", 1, None, 1, 0, 0, 0, None)}


def test_estimates_learn_what_a_trait_is_worth_and_see_no_later_price(spark):
    random = np.random.default_rng(4)
    as_of = dt.date(2025, 12, 1)
    rows, snapshots = [], []
    for i in range(300):
        gold = i % 5 == 0
        traits = {"attributes": [{"trait_type": "Model", "value": "gold" if gold else f"plain{i % 3}"}]}
        snapshots.append((f"n{i}", "C1", i, "x", json.dumps(traits), T0))
        for k in range(4):
            price = int(10**9 * (4 if gold else 1) * math.exp(random.normal(0, 0.1)))
            rows.append({"tx": f"{i}-{k}", "nft": f"n{i}", "buyer": "b", "seller": "s", "at": T0 + (25 * k + i % 14) * DAY, "price": price})
    metadata = spark.createDataFrame(snapshots, NFT_METADATA)

    def estimates(own, listed=("C1",)):
        found = price_estimates.price_estimates_mart(events(spark, own), collections(spark, *listed), metadata, as_of).collect()
        return {r.tx_hash: (r.price_nano, r.baseline_nano, r.estimate_nano) for r in found}

    got = estimates(rows)
    cutoff = dt.datetime(2025, 11, 1)
    assert set(got) == {r["tx"] for r in rows if r["at"] >= cutoff}
    assert {b for _, b, _ in got.values()} == {median_low(r["price"] for r in rows if r["at"] < cutoff)}
    gold = [(p, b, e) for tx, (p, b, e) in got.items() if int(tx.split("-")[0]) % 5 == 0]
    assert np.median([abs(math.log(e / p)) for p, _, e in gold]) < 0.5 * np.median([abs(math.log(b / p)) for p, b, _ in gold])
    changed = estimates([r | {"price": 5 * r["price"]} if r["at"] >= cutoff else r for r in rows])
    assert {tx: v[2] for tx, v in changed.items()} == pytest.approx({tx: v[2] for tx, v in got.items()})
    assert estimates([r for r in rows if r["at"] >= cutoff]) == {}


def test_a_return_counts_the_week_that_follows(spark):
    month = 30 * DAY
    rows = [{"tx": f"{i:03}", "nft": f"{i}", "at": T0 - (i + 1) * HOUR, "buyer": "w", "seller": "x"} for i in range(30)]
    rows += [
        {"tx": "a", "at": T0 + month, "buyer": "w", "seller": "w"},  # a month after its last trade and one hour more
        {"tx": "b", "at": T0 + month + 7 * DAY - dt.timedelta(microseconds=1), "buyer": "y", "seller": "w"},
        {"tx": "c", "at": T0 + month + 7 * DAY, "buyer": "w", "seller": None},
        {"tx": "d", "at": T0 + month - HOUR, "buyer": "x", "seller": None},  # exactly a month after, so no return
    ]
    got = dormant_wallets.dormant_returns_mart(events(spark, rows), collections(spark, "C1")).collect()
    assert [tuple(r) for r in got] == [("w", T0 + month, T0 - HOUR, 30, "中型交易者", 1, 2)]


def test_rarer_traits_rank_higher_and_ties_share_a_rank(spark):
    def token(i, col, **traits):
        return (f"{col}{i}", col, i, "x", json.dumps({"attributes": [{"trait_type": k, "value": v} for k, v in traits.items()]}), T0)

    rows = [token(i, "C", Model="plain", Symbol="star") for i in range(3)] + [token(3, "C", Model="gold"), token(4, "C", Model=None), token(0, "D", Model="gold")]
    got = {r.nft_id: (r.traits, r.rarity_score, r.rarity_rank, r.top_pct) for r in rarity.rarity_mart(spark.createDataFrame(rows, NFT_METADATA)).collect()}
    tied = (2, pytest.approx(4 / 3 + 1, abs=1e-6), 2, 50.0)
    assert got == {"C3": (1, 4.0, 1, 25.0), "C0": tied, "C1": tied, "C2": tied, "D0": (1, 1.0, 1, 100.0)}


def test_names_match_whatever_their_case_spacing_and_number(spark):
    names = [" TOY\u2003Cat #12", "toy cat", "Toy Cat #1 #2", "#7", None, "Tóy Cat"]
    rows = [(f"n{i}", "fake", i, name, None, T0) for i, name in enumerate(names)] + [("n9", "C1", 9, "Toy Cat", None, T0)]
    listed = collections(spark, "C1", "C1 ", "C2").withColumn("name", F.when(F.col("col_address") == "C2", "#1").otherwise("Toy Cat"))
    sales = events(spark, [{"col": "fake", "nft": "n0"}, {"col": "fake", "nft": "n0"}, {"col": "fake", "nft": "n2"}])
    got = lookalikes.lookalikes_mart(spark.createDataFrame(rows, NFT_METADATA), listed, sales).collect()
    assert [tuple(r) for r in got] == [("fake", "toycat", 2, 1, 1)]


def test_prices_before_and_after_a_signal(spark):
    """Prices double from the tenth day on; only days with a full week after them count."""
    start = dt.datetime(2025, 9, 1)
    rows = [
        {"tx": f"{day}-{i}", "at": start + day * DAY, "col": f"C{i}", "buyer": f"b{i % 2}", "price": (2 if day >= 9 else 1) * (i + 1)}
        for day in range(20)
        for i in range(3)
    ]
    got = signal_backtest.signal_backtest_mart(events(spark, rows), collections(spark, "C0", "C1", "C2"), start).collect()
    moves = [
        median_low([2 if d >= 9 else 1 for d in range(day + 1, day + 8)]) / median_low([2 if d >= 9 else 1 for d in range(max(0, day - 6), day + 1)])
        for day in range(13)
    ]
    assert sum(r.days for r in got) == 13 and sum(r.days * r.mean_ratio for r in got) == pytest.approx(sum(moves))
    assert sum(r.up_days for r in got) == sum(m > 1 for m in moves) > 0 and sum(r.down_days for r in got) == 0


def test_series_end_before_their_end_date(spark, sf001):
    end = dt.datetime(2025, 10, 6)
    whole = {r.trade_date: r for r in daily.daily_volume(spark, sf001).collect()}
    part = {r.trade_date: r for r in daily.daily_volume(spark, sf001, end_date=end).collect()}
    assert part and part == {day: r for day, r in whole.items() if day < type(day)(2025, 10, 6)} and len(part) < len(whole)
    weeks = {(r.week, r.marketplace): r.trade_count for r in marketplace.marketplace_share(spark, sf001).collect()}
    ended = {(r.week, r.marketplace): r.trade_count for r in marketplace.marketplace_share(spark, sf001, end_date=end).collect()}
    last = max(week for week, _ in ended)
    assert ended == {k: n for k, n in weeks.items() if k[0] <= last} and len(ended) < len(weeks)

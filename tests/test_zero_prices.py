"""Sales at a price of zero don't stop the price marts."""

import datetime as dt

from giftlens.plans import collections, marketplace
from giftlens.sources import schemas


def test_zero_prices_have_a_stated_result(spark):
    day = dt.datetime(2025, 9, 1, 12)
    prices = [(0, 0, "a"), (0, 10**9, "b"), (1, 10**9, "a"), (1, 10**9, "b")]
    events = spark.createDataFrame(
        [(f"t{n}", "sale", day + dt.timedelta(days=d), "c", f"n{n}", "w", "v", p, day) for n, (d, p, _) in enumerate(prices)],
        schemas.NFT_EVENTS,
    )
    listed = spark.createDataFrame([("c", "C", day)], schemas.GIFT_COLLECTIONS)
    messages = spark.createDataFrame([(f"m{n}", f"t{n}", "w", m, day, None) for n, (_, _, m) in enumerate(prices)], schemas.MESSAGES)
    addresses = spark.createDataFrame([("A", "a", None), ("B", "b", None)], schemas.MARKETPLACE_ADDRESSES)
    (gap,) = marketplace.price_gap_mart(events, listed, messages, addresses).collect()
    assert (gap.market_a, gap.market_b, gap.price_a, gap.price_b, gap.gap) == ("A", "B", 0.0, 1.0, None)
    floors = collections.daily_floor_mart(events, listed).orderBy("day").collect()
    assert [(r.floor_coin, r.floor_change_pct) for r in floors] == [(0.0, None), (1.0, None)]

"""Wallet marts: leaderboards, net holdings, concentration, whales, tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize, count_if, date_lit, day_of, days_before, pct, safe_div, week_start
from giftlens.operators import holdings as H
from giftlens.operators.scope import scoped_sales
from giftlens.sources.tables import Sources

SEGMENT_CUTS = [10, 50, 100]


# --- leaderboards ------------------------------------------------------------------


def wallet_totals(sales: DataFrame, as_of) -> DataFrame:
    """All-time per-wallet buy/sell counts, recent counts, collections and buy times."""
    rows = H.buy_sell_rows(sales, "collection_address", "block_time")
    buy, sell = F.col("is_buy"), ~F.col("is_buy")
    recent7 = F.col("block_time") >= days_before(as_of, 7)
    recent30 = F.col("block_time") >= days_before(as_of, 30)
    return rows.groupBy("wallet").agg(
        count_if(buy).alias("total_buys"),
        count_if(sell).alias("total_sells"),
        count_if(buy & recent7).alias("buys_7d"),
        count_if(buy & recent30).alias("buys_30d"),
        count_if(sell & recent30).alias("sells_30d"),
        F.countDistinct(F.when(buy, F.col("collection_address"))).alias("collections_active"),
        F.min(F.when(buy, F.col("block_time"))).alias("first_trade"),
        F.max(F.when(buy, F.col("block_time"))).alias("last_trade"),
    )


def tier(buys: str, tiers, default: str):
    return bucketize([(F.col(buys) >= cut, label) for cut, label in tiers], default)


def leaderboard_from_totals(totals: DataFrame, as_of, min_buys: int = 10, top: int = 200) -> DataFrame:
    """Top wallets by total trades among those with at least ``min_buys`` buys."""
    eligible = totals.where(F.col("total_buys") >= min_buys).withColumn(
        "total_trades", F.col("total_buys") + F.col("total_sells")
    )
    ranked = eligible.orderBy(F.desc("total_trades"), F.asc_nulls_last("wallet")).limit(top)
    return ranked.select(
        "wallet",
        "total_buys",
        "total_sells",
        "total_trades",
        "buys_7d",
        "buys_30d",
        "sells_30d",
        "collections_active",
        F.round(safe_div(F.col("total_buys"), F.col("total_sells")), 2).alias("buy_sell_ratio"),
        tier("total_buys", C.WALLET_TIERS, C.WALLET_TIER_DEFAULT).alias("whale_tier"),
        F.when(F.col("buys_30d") + F.col("sells_30d") > 0, F.lit(C.STATUS_ACTIVE))
        .otherwise(F.lit(C.STATUS_DORMANT))
        .alias("status"),
        "first_trade",
        "last_trade",
        F.datediff(date_lit(as_of), F.to_date("last_trade")).cast("int").alias("days_since_active"),
    )


def whale_leaderboard_mart(events, collections, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, None, clean)
    return leaderboard_from_totals(wallet_totals(sales, as_of), as_of)


def whale_leaderboard(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Top 200 wallets with at least 10 buys, by total trades, with tier and activity status."""
    s = Sources(spark, root)
    return whale_leaderboard_mart(s.nft_events, s.gift_collections, as_of)


def leaderboard_by_buys_mart(events, collections, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, None, clean)
    totals = wallet_totals(sales, as_of).where(F.col("total_buys") >= 10)
    ranked = totals.orderBy(F.desc("total_buys"), F.asc_nulls_last("wallet")).limit(200)
    return ranked.select(
        "wallet",
        "total_buys",
        "total_sells",
        "buys_7d",
        "buys_30d",
        "sells_30d",
        "collections_active",
        tier("total_buys", C.WALLET_TIERS_EMOJI, C.WALLET_TIER_EMOJI_DEFAULT).alias("whale_tier"),
        "first_trade",
        "last_trade",
        F.when(F.col("buys_30d") > 0, F.lit(C.STATUS_ACTIVE)).otherwise(F.lit(C.STATUS_DORMANT)).alias("status"),
    )


def leaderboard_by_buys(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Older leaderboard: top 200 wallets by buys with emoji tiers and buy-only status."""
    s = Sources(spark, root)
    return leaderboard_by_buys_mart(s.nft_events, s.gift_collections, as_of)


def address_tags(labels: DataFrame) -> DataFrame:
    """(address, tags): sorted distinct non-marketplace namespaces joined with ','."""
    return (
        labels.where(F.col("label_type") != "marketplace")
        .groupBy("address")
        .agg(F.array_join(F.array_sort(F.collect_set("namespace")), ",").alias("tags"))
    )


def tagged_leaderboard_mart(events, collections, labels, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    board = whale_leaderboard_mart(events, collections, as_of, clean).select("wallet", "total_trades", "whale_tier")
    tags = address_tags(labels).withColumnRenamed("address", "wallet")
    return board.join(tags, "wallet", "left")


def tagged_leaderboard(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Whale leaderboard with the community and curated tags of each wallet."""
    s = Sources(spark, root)
    return tagged_leaderboard_mart(s.nft_events, s.gift_collections, s.address_labels, as_of)


def wallet_daily_activity_frame(events, collections, clean=False) -> DataFrame:
    """Per (wallet, day): buys, sells, distinct collections bought, first and last buy time."""
    sales = scoped_sales(events, collections, None, clean)
    rows = H.buy_sell_rows(sales, "collection_address", "block_time")
    buy = F.col("is_buy")
    return rows.groupBy("wallet", day_of("block_time").alias("day")).agg(
        count_if(buy).alias("buys"),
        count_if(~buy).alias("sells"),
        F.countDistinct(F.when(buy, F.col("collection_address"))).alias("collections_bought"),
        F.min(F.when(buy, F.col("block_time"))).alias("first_buy"),
        F.max(F.when(buy, F.col("block_time"))).alias("last_buy"),
    )


# --- holdings and concentration -----------------------------------------------------


def net_holdings_frame(events, collections, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, None, clean)
    return H.net_positions(sales).where(F.col("net_holdings") > 0)


def wallet_net_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Net position of each wallet from sales alone (buys minus sells), positive ones only."""
    s = Sources(spark, root)
    return net_holdings_frame(s.nft_events, s.gift_collections).select("wallet", "buys", "sells", "net_holdings")


def segments_from_histogram(hist: DataFrame, names: dict, all_name: str, digits: int | None = 2) -> DataFrame:
    """Four rows (Top 10 / 50 / 100 / All) of holdings, wallet counts and share of all holdings."""
    spark = hist.sparkSession
    totals = H.top_n_totals(hist, SEGMENT_CUTS)
    rows = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(names[n]).alias("segment"),
                        F.col(f"top{n}_holdings").alias("holdings"),
                        F.col(f"top{n}_wallets").alias("wallet_count"),
                    )
                    for n in SEGMENT_CUTS
                ],
                F.struct(F.lit(all_name).alias("segment"), F.col("holdings"), F.col("wallets").alias("wallet_count")),
            )
        ).alias("s"),
        F.col("holdings").alias("_total"),
    ).select("s.*", "_total")
    order = [(names[n],) for n in SEGMENT_CUTS] + [(all_name,)]
    base = spark.createDataFrame(order, "segment string")
    joined = base.join(rows, "segment", "left")
    share = pct(F.col("holdings"), F.col("_total"), digits)
    return joined.select(
        "segment",
        F.col("holdings").cast("bigint").alias("holdings"),
        F.coalesce("wallet_count", F.lit(0)).cast("bigint").alias("wallet_count"),
        F.when(F.col("segment") == all_name, F.lit(100.0)).otherwise(share).alias("pct_of_total"),
    )


def holder_concentration_mart(events, collections, clean=False) -> DataFrame:
    positions = net_holdings_frame(events, collections, clean)
    hist = H.value_histogram(positions, "net_holdings")
    names = {n: f"Top {n}" for n in SEGMENT_CUTS}
    return segments_from_histogram(hist, names, "All Wallets")


def holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of net holdings held by the top 10, 50 and 100 wallets and by all wallets."""
    s = Sources(spark, root)
    return holder_concentration_mart(s.nft_events, s.gift_collections)


def concentration_by_value_mart(events, collections, clean=False) -> DataFrame:
    spark = events.sparkSession
    positions = net_holdings_frame(events, collections, clean)
    hist = H.value_histogram(positions, "net_holdings")
    # The N-th largest value: the smallest value reached by the first N wallets.
    before = F.coalesce(
        F.sum("wallets").over(Window.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranked = hist.withColumn("_before", before)
    # Each cut's threshold as a column on every histogram row (a window over the
    # small histogram, so no join is needed).
    whole = Window.partitionBy()
    per_cut = ranked.select(
        "value",
        "wallets",
        *[
            F.min(F.when(F.col("_before") < F.lit(n), F.col("value"))).over(whole).alias(f"v{n}")
            for n in SEGMENT_CUTS
        ],
    ).agg(
        *[
            agg
            for n in SEGMENT_CUTS
            for agg in (
                F.sum(F.when(F.col("value") >= F.col(f"v{n}"), F.col("value") * F.col("wallets"))).alias(f"h{n}"),
                F.sum(F.when(F.col("value") >= F.col(f"v{n}"), F.col("wallets"))).alias(f"w{n}"),
            )
        ],
        F.sum(F.col("value") * F.col("wallets")).alias("h_all"),
        F.sum("wallets").alias("w_all"),
    )
    names = [(f"Top {n} wallets", f"h{n}", f"w{n}") for n in SEGMENT_CUTS] + [("All wallets", "h_all", "w_all")]
    rows = per_cut.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("segment"), F.col(h).alias("h"), F.col(w).alias("w")) for s, h, w in names])
        ).alias("s"),
        F.col("h_all").alias("_total"),
    ).select("s.*", "_total")
    base = spark.createDataFrame([(s,) for s, _, _ in names], "segment string")
    joined = base.join(rows, "segment", "left")
    return joined.select(
        "segment",
        F.col("h").cast("bigint").alias("holdings_in_segment"),
        F.coalesce("w", F.lit(0)).cast("bigint").alias("wallet_count"),
        F.when(F.col("segment") == "All wallets", F.lit(100.0))
        .otherwise(pct(F.col("h"), F.col("_total"), None))
        .alias("pct_of_total"),
    )


def holder_concentration_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Older concentration view: a segment takes every wallet whose holding is among the top N values."""
    s = Sources(spark, root)
    return concentration_by_value_mart(s.nft_events, s.gift_collections)


def holder_gini_mart(events, collections, clean=False) -> DataFrame:
    positions = net_holdings_frame(events, collections, clean)
    return H.gini_from_histogram(H.value_histogram(positions, "net_holdings"))


def holder_gini(spark: SparkSession, root: str) -> DataFrame:
    """Gini coefficient of positive net holdings across wallets."""
    s = Sources(spark, root)
    return holder_gini_mart(s.nft_events, s.gift_collections)


def concentration_risk_mart(events, collections, clean=False) -> DataFrame:
    seg = holder_concentration_mart(events, collections, clean)
    wide = seg.agg(
        F.max(F.when(F.col("segment") == "Top 10", F.col("pct_of_total"))).alias("top10_pct"),
        F.max(F.when(F.col("segment") == "Top 100", F.col("pct_of_total"))).alias("top100_pct"),
    )
    risk = (
        F.when(F.col("top10_pct").isNull() | F.col("top100_pct").isNull(), F.lit(None).cast("string"))
        .when(F.col("top10_pct") > 50, F.lit("high"))
        .when(F.col("top100_pct") < 20, F.lit("healthy"))
        .otherwise(F.lit("moderate"))
    )
    return wide.withColumn("risk_level", risk)


def concentration_risk(spark: SparkSession, root: str) -> DataFrame:
    """One-line concentration reading: top-10 and top-100 shares with a risk label."""
    s = Sources(spark, root)
    return concentration_risk_mart(s.nft_events, s.gift_collections)


def collection_concentration_mart(events, collections, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, None, clean)
    positions = H.net_positions(sales, ["collection_address"]).where(F.col("net_holdings") > 0)
    hist = H.value_histogram(positions, "net_holdings", ["collection_address"])
    totals = H.top_n_totals(hist, [10], ["collection_address"])
    return totals.select(
        "collection_address",
        F.col("wallets").alias("holders"),
        "holdings",
        F.col("top10_holdings"),
        pct(F.col("top10_holdings"), F.col("holdings")).alias("top10_pct"),
    )


def collection_holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: holders, holdings and the share held by its top 10 wallets."""
    s = Sources(spark, root)
    return collection_concentration_mart(s.nft_events, s.gift_collections)


# --- whales ------------------------------------------------------------------------


def whale_wallets_frame(events, collections, as_of=C.DEFAULT_AS_OF, whale_cut: int = C.WHALE_CUT, clean=False):
    sales = scoped_sales(events, collections, None, clean).where(
        (F.col("block_time") >= days_before(as_of, C.WHALE_LOOKBACK_DAYS)) & F.col("owner_address").isNotNull()
    )
    counts = sales.groupBy(F.col("owner_address").alias("wallet")).agg(
        F.count(F.lit(1)).alias("buys_90d"),
        count_if(F.col("block_time") >= days_before(as_of, C.HEATMAP_DAYS)).alias("buys_60d"),
    )
    return counts.where(F.col("buys_90d") >= whale_cut)


def whale_wallets(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Buyers with at least 100 in-scope purchases in the 90 days before ``as_of``."""
    s = Sources(spark, root)
    return whale_wallets_frame(s.nft_events, s.gift_collections, as_of)


# --- first-buyer retention -------------------------------------------------------------


def cohort_retention_mart(events, collections, as_of=C.DEFAULT_AS_OF, horizon_weeks: int = 4, clean=False):
    """Weekly cohorts of first-time buyers and how many buy again in the next weeks.

    A wallet's cohort is the week (Monday) of its first in-scope purchase.
    It counts as returned after one week when it buys in the following week,
    and within the horizon when it buys in any of the ``horizon_weeks``
    following weeks; further buys in the cohort week itself do not count.
    Purchases with no known buyer cannot be followed and are left out.
    """
    sales = scoped_sales(events, collections, None, clean).where(F.col("owner_address").isNotNull())
    # One row per (wallet, week): a wallet has at most one row per calendar week,
    # so no group below is larger than the number of weeks in the feed.
    weeks = sales.select(F.col("owner_address").alias("wallet"), week_start("block_time").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("wallet"))
    gap = F.datediff(F.col("week"), F.col("cohort_week"))
    per_wallet = (
        weeks.withColumn("cohort_week", first)
        .groupBy("wallet", "cohort_week")
        .agg(
            F.max(gap == 7).alias("_next"),
            F.max((gap > 0) & (gap <= 7 * horizon_weeks)).alias("_within"),
        )
    )
    cohorts = per_wallet.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("new_buyers"),
        count_if(F.col("_next")).alias("returned_next_week"),
        count_if(F.col("_within")).alias("returned_within_horizon"),
    )
    # The horizon is fully observed once its last week has ended before as_of.
    horizon_end = F.date_add(F.col("cohort_week"), 7 * (horizon_weeks + 1))
    return cohorts.select(
        "cohort_week",
        "new_buyers",
        "returned_next_week",
        "returned_within_horizon",
        pct(F.col("returned_next_week"), F.col("new_buyers")).alias("retention_next_week_pct"),
        pct(F.col("returned_within_horizon"), F.col("new_buyers")).alias("retention_within_horizon_pct"),
        (horizon_end <= date_lit(as_of)).alias("horizon_complete"),
    )


def wallet_cohort_retention(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Share of each week's first-time buyers who buy again within four weeks."""
    s = Sources(spark, root)
    return cohort_retention_mart(s.nft_events, s.gift_collections, as_of)

"""Resale returns: what a token's holder paid, how long they held it, what it sold for.

Every in-scope sale of a token that has an earlier sale is paired with that
previous sale (the latest one before it). The pairing is a skew-safe ordered
lag (``giftlens.operators.ordered``), so a token that changes hands very often
is still spread over several tasks. The weekly summary per collection takes its
medians from the exact quantile operator, which spreads a hot collection-week
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.columns import coin, count_if, pct, week_start
from giftlens.operators.ordered import with_previous
from giftlens.operators.scope import scoped_sales
from giftlens.plans.collections import exact_quantiles
from giftlens.session import materialize
from giftlens.sources.tables import Sources

# Total order of one token's sales: time first, then the remaining identity
# columns so that sales in the same block are ordered the same way on every run.
SALE_ORDER = ["block_time", "tx_hash", "owner_address", "prev_owner", "price_nano"]


def resale_returns_mart(events, collections, clean=False) -> DataFrame:
    sales = scoped_sales(events, collections, None, clean).select("collection_address", "nft_id", *SALE_ORDER)
    paired = with_previous(sales, "nft_id", SALE_ORDER, [])
    resales = paired.where(F.col("prev_block_time").isNotNull())
    held = F.timestamp_diff("MICROSECOND", F.col("prev_block_time"), F.col("block_time")).cast("double") / 3.6e9
    return resales.select(
        "collection_address",
        "nft_id",
        "tx_hash",
        F.col("block_time").alias("sale_time"),
        F.col("prev_owner").alias("seller"),
        F.col("owner_address").alias("buyer"),
        coin("price_nano").alias("price_coin"),
        F.col("prev_tx_hash").alias("prev_tx_hash"),
        F.col("prev_block_time").alias("prev_sale_time"),
        coin("prev_price_nano").alias("prev_price_coin"),
        F.round(held, 4).alias("hold_hours"),
        pct(F.col("price_nano") - F.col("prev_price_nano"), F.col("prev_price_nano")).alias("price_change_pct"),
        # The seller should be whoever bought at the previous sale, unless the
        # token moved in between (a transfer) or the feed missed an event.
        F.col("prev_owner").eqNullSafe(F.col("prev_owner_address")).alias("seller_is_prev_buyer"),
    )


def token_resale_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each resale of an in-scope token with its previous sale, holding time and price change."""
    s = Sources(spark, root)
    return resale_returns_mart(s.nft_events, s.gift_collections)


def resale_summary_mart(events, collections, quick_hours: float = 24.0, clean=False) -> DataFrame:
    """Per collection and week of resale: how many, exact median hold and return, quick flips, profit share."""
    by = ["collection_address", "week"]
    # Used three times below: pair the sales once rather than re-running the pairing.
    resales = materialize(
        resale_returns_mart(events, collections, clean).select(
            "collection_address", week_start("sale_time").alias("week"), "hold_hours", "price_change_pct"
        )
    )
    per = resales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("resales"),
        count_if(F.col("hold_hours") < quick_hours).alias("quick_flips"),
        F.count("price_change_pct").alias("priced_resales"),
        count_if(F.col("price_change_pct") > 0).alias("_gains"),
    )
    hold = exact_quantiles(resales, by, "hold_hours", {"median_hold_hours": 0.5})
    change = exact_quantiles(
        resales.where(F.col("price_change_pct").isNotNull()), by, "price_change_pct", {"median_price_change_pct": 0.5}
    )
    return (
        per.join(hold, by, "left")
        .join(change, by, "left")
        .select(
            *by,
            "resales",
            "quick_flips",
            "median_hold_hours",
            "priced_resales",
            "median_price_change_pct",
            pct(F.col("_gains"), F.col("priced_resales")).alias("gain_share_pct"),
        )
    )


def collection_resale_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly flipping summary per collection, from each resale and its previous sale."""
    s = Sources(spark, root)
    return resale_summary_mart(s.nft_events, s.gift_collections)

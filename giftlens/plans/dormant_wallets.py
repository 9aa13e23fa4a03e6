"""Wallets that trade again after a long pause, and what they do then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize
from giftlens.operators.holdings import buy_sell_rows
from giftlens.operators.lookback import latest_before
from giftlens.operators.ordered import with_previous
from giftlens.operators.running import running_totals
from giftlens.operators.scope import scoped_sales
from giftlens.session import materialize
from giftlens.sources.tables import Sources

IDLE_DAYS = 30
FOLLOWED = "interval 168 hours"


def dormant_returns_mart(events, collections, idle_days: int = IDLE_DAYS, clean=False) -> DataFrame:
    """One row per return: a wallet's trade more than ``idle_days`` after its trade before.

    Buys and sells of the week after are the difference of two running totals, one at
    the return and one a week later, so that no window has to hold a busy wallet's week.
    """
    sides = buy_sell_rows(scoped_sales(events, collections, None, clean), "block_time").where("wallet is not null and block_time is not null")
    bought = F.when(F.col("is_buy"), 1).otherwise(0)
    trades = sides.groupBy("wallet", F.col("block_time").alias("at")).agg(F.sum(bought).alias("buys"), F.sum(1 - bought).alias("sells"))
    totals = materialize(running_totals(trades, ["wallet"], "at", ["buys", "sells"]))
    idle = F.col("at") > F.col("prev_at") + F.expr(f"interval {24 * idle_days} hours")
    returns = with_previous(totals, "wallet", ["at"], []).where(idle).withColumnRenamed("at", "returned_at")
    reached = F.struct((F.col("buys_before") + F.col("buys")).alias("buys"), (F.col("sells_before") + F.col("sells")).alias("sells"))
    later = latest_before(returns.withColumn("at", F.col("returned_at") + F.expr(FOLLOWED)), totals, ["wallet"], "at", reached)
    return later.select(
        "wallet",
        "returned_at",
        F.col("prev_at").alias("last_active"),
        "buys_before",
        bucketize([(F.col("buys_before") >= cut, label) for cut, label in C.WALLET_TIERS], C.WALLET_TIER_DEFAULT).alias("whale_tier"),
        (F.col("found.value.buys") - F.col("buys_before")).alias("buys_7d"),
        (F.col("found.value.sells") - F.col("sells_before")).alias("sells_7d"),
    )


def dormant_wallet_returns(spark: SparkSession, root: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Dormant wallets waking up: when, after which pause, of which tier, and whether they then buy or sell."""
    s = Sources(spark, root)
    return dormant_returns_mart(s.nft_events, s.gift_collections, idle_days)

"""Where the coins of a sale went: marketplace fee, creator's royalty and the seller's proceeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import coin, day_of, pct, ts_lit, week_start
from giftlens.operators.asof import rate_on_days
from giftlens.operators.scope import scoped_sales
from giftlens.session import materialize
from giftlens.sources.tables import Sources


def classed_transfers(sales: DataFrame, transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """(tx_hash, value_nano, class, owner) of every transfer of the transactions in ``sales``, copies once.

    The destination decides the class: a marketplace's fee account, else a royalty account, else
    a seller of the transaction, else null.
    """
    own = transfers.join(sales.select("tx_hash"), "tx_hash", "left_semi").dropDuplicates(["transfer_id"])
    # "marketplace" sorts before "royalty": an address on both lists counts as the former.
    fees = accounts.where("kind in ('marketplace', 'royalty')").groupBy(F.col("address").alias("destination"))
    fees = fees.agg(F.min(F.struct("kind", "owner")).alias("account"))
    sellers = sales.where("prev_owner is not null").select("tx_hash", F.col("prev_owner").alias("destination")).distinct().withColumn("sold", F.lit(True))
    found = own.join(fees, "destination", "left").join(sellers, ["tx_hash", "destination"], "left")
    kind = F.coalesce(F.col("account.kind"), F.when(F.col("sold"), F.lit("seller")))
    return found.select("tx_hash", "value_nano", kind.alias("class"), "account.owner")


def settled(sales: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per transaction of ``sales`` with the sums of its classed ``transfers`` and what they leave of the price."""
    price = F.when(F.count("price_nano") == F.count("*"), F.sum("price_nano"))
    recorded = sales.groupBy("tx_hash").agg(F.count("*").alias("sales"), price.alias("price_nano"), F.min("block_time").alias("sold_at"))
    names = {"marketplace": "fee_nano", "royalty": "royalty_nano", "seller": "seller_nano"}
    sums = transfers.groupBy("tx_hash").agg(
        F.count("*").alias("transfers"), *[F.sum(F.when(F.col("class") == kind, F.col("value_nano"))).alias(name) for kind, name in names.items()]
    )
    values = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ["transfers", *names.values()]]
    rows = recorded.join(sums, "tx_hash", "left").select("tx_hash", "sales", "price_nano", "sold_at", *values)
    gap = F.col("price_nano") - F.col("fee_nano") - F.col("royalty_nano") - F.col("seller_nano")
    return rows.withColumn("gap_nano", F.when(F.col("transfers") > 0, gap))


def sale_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Fee, royalty and proceeds of every sale transaction, reconciled with its recorded price."""
    s = Sources(spark, root)
    sales = scoped_sales(s.nft_events, s.gift_collections)
    return settled(sales, classed_transfers(sales, s.coin_transfers, s.fee_accounts)).drop("sold_at")


def fee_revenue_mart(events, collections, transfers, accounts, rates, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """Fees per week and marketplace in coins and yuan, with the royalties and prices of the transactions that paid them."""
    sales = scoped_sales(events, collections, None, clean)
    classed = materialize(classed_transfers(sales, transfers, accounts))
    txs = settled(sales, classed).where(F.col("sold_at") >= ts_lit(start)).select("tx_hash", "price_nano", "royalty_nano", "sold_at")
    # One row per transaction and marketplace, so that its price and royalty count once for each.
    fees = classed.where("class = 'marketplace' and owner is not null").groupBy("tx_hash", "owner").agg(F.sum("value_nano").alias("fee"))
    paid = materialize(fees.join(txs, "tx_hash").withColumn("day", day_of("sold_at")))
    in_yuan = coin("fee") * F.col("rate")
    priced = F.col("price_nano").isNotNull()
    return (
        paid.join(rate_on_days(paid, rates, "CNY"), "day", "left")
        .groupBy(week_start("sold_at").alias("week"), F.col("owner").alias("marketplace"))
        .agg(
            F.count("*").alias("sale_txs"),
            coin(F.sum("fee")).alias("fee_coin"),
            F.coalesce(F.sum(in_yuan), F.lit(0.0)).alias("fee_cny"),
            coin(F.sum("royalty_nano")).alias("royalty_coin"),
            pct(F.sum(F.when(priced, F.col("fee"))), F.sum("price_nano"), None).alias("fee_pct"),
        )
    )


def marketplace_fee_revenue(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Weekly fee revenue of each marketplace, its effective rate and the royalties paid beside it."""
    s = Sources(spark, root)
    return fee_revenue_mart(s.nft_events, s.gift_collections, s.coin_transfers, s.fee_accounts, s.coin_rates, start_date)

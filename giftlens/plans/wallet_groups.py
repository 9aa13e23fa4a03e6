"""Wallets that pass tokens to each other without a sale, taken as one holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.operators.links import connected_groups, join_in_pieces
from giftlens.operators.scope import clean_scoped, of_type
from giftlens.plans.collections import owner_changes, owners_from_changes
from giftlens.session import materialize
from giftlens.sources.tables import Sources


def transfer_links(events, marketplaces, labels) -> DataFrame:
    """(a, b) for wallets between which a token moved without a sale.

    Contracts of marketplaces and every labelled address that isn't a community member serve many
    strangers, so they link nobody.
    """
    services = marketplaces.select("address").union(labels.where("label_type <> 'community' or label_type is null").select("address"))
    services = services.where("address is not null").distinct()
    moved = of_type(events, "transfer").select(F.col("prev_owner").alias("a"), F.col("owner_address").alias("b")).where("a <> b").distinct()
    return moved.join(services, F.col("a") == F.col("address"), "left_anti").join(services, F.col("b") == F.col("address"), "left_anti")


def wallet_groups_mart(events, collections, marketplaces, labels, clean=False) -> DataFrame:
    scoped = clean_scoped(events, collections, clean)
    groups = materialize(connected_groups(transfer_links(scoped, marketplaces, labels)))
    owners = owners_from_changes(owner_changes(scoped)).groupBy(F.col("owner_address").alias("node")).agg(F.count("*").alias("tokens"))
    held = groups.join(owners, "node", "left").select("node", "group", F.coalesce("tokens", F.lit(0)).alias("wallet_tokens"))
    totals = held.groupBy("group").agg(F.count("*").alias("group_wallets"), F.sum("wallet_tokens").alias("group_tokens"))
    return join_in_pieces(held, totals, ["group"], ["node"]).select(
        F.col("node").alias("wallet"), F.col("group").alias("group_id"), "group_wallets", "wallet_tokens", "group_tokens"
    )


def linked_wallet_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of wallets linked by token transfers, with the tokens each wallet and group owns now."""
    s = Sources(spark, root)
    return wallet_groups_mart(s.nft_events, s.gift_collections, s.marketplace_addresses, s.address_labels)

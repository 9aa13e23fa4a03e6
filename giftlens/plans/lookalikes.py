"""Unlisted collections whose tokens carry the name of a listed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.operators.scope import distinct_events, of_type, unlisted
from giftlens.session import materialize
from giftlens.sources.tables import Sources


def name_key(name: Column) -> Column:
    """A name without white space, token number and upper case, so that "Toy  Cat #12" meets "toycat"."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)\s+", ""), r"#[0-9]+\z", ""))


def lookalikes_mart(snapshots, collections, events) -> DataFrame:
    """Tokens and sales per unlisted collection and name that it shares with listed collections."""
    listed = collections.select(name_key(F.col("name")).alias("name_key"), F.trim(F.regexp_replace("col_address", r"(?U)^\s+|\s+$", "")).alias("address"))
    names = listed.where("name_key <> ''").groupBy("name_key").agg(F.countDistinct("address").alias("listed_collections"))
    outside = unlisted(snapshots, collections).select("collection_address", "nft_id", name_key(F.col("name")).alias("name_key"))
    tokens = materialize(outside.join(names.select("name_key"), "name_key", "left_semi").where("collection_address is not null and nft_id is not null").distinct())
    token = ["collection_address", "nft_id"]
    sold = distinct_events(of_type(events, "sale").join(tokens, token, "left_semi")).groupBy(*token).agg(F.count("*").alias("sales"))
    per = tokens.join(sold, token, "left").groupBy("collection_address", "name_key")
    found = per.agg(F.count("*").alias("tokens"), F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"))
    return found.join(names, "name_key").select("collection_address", "name_key", "tokens", "listed_collections", "sales")


def lookalike_collections(spark: SparkSession, root: str) -> DataFrame:
    """Possible imitations, or collections that the community list misses."""
    s = Sources(spark, root)
    return lookalikes_mart(s.nft_metadata, s.gift_collections, s.nft_events)

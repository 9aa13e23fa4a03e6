"""How rare each token is among those of its collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.operators.links import join_in_pieces
from giftlens.operators.running import running_totals
from giftlens.plans.metadata import latest_metadata, parse_traits
from giftlens.session import materialize
from giftlens.sources.tables import Sources


def rarity_mart(snapshots) -> DataFrame:
    """Traits, score and rank of every token with a trait.

    A trait adds the inverse of its share among the tokens of its collection that have a trait of
    its type. Tokens are ranked by counting those of each distinct score, so a collection
    of any size is spread over many tasks.
    """
    traits = materialize(parse_traits(latest_metadata(snapshots))[0].where("value is not null").select("collection_address", "nft_id", "trait_type", "value"))
    kind = ["collection_address", "trait_type"]
    having = traits.groupBy(*kind, "value").agg(F.countDistinct("nft_id").alias("having"))
    every = traits.groupBy(*kind).agg(F.countDistinct("nft_id").alias("every"))
    weights = having.join(every, kind).select(*kind, "value", (F.col("every") / F.col("having")).alias("weight"))
    token = ["collection_address", "nft_id"]
    scored = materialize(
        join_in_pieces(traits, weights, [*kind, "value"], ["nft_id"])
        .groupBy(*token)
        .agg(F.count("*").alias("traits"), F.round(F.sum("weight"), 6).alias("rarity_score"))
    )
    score = ["collection_address", "rarity_score"]
    counted = scored.groupBy(*score).agg(F.count("*").alias("tokens")).withColumn("falling", -F.col("rarity_score"))
    above = running_totals(counted, ["collection_address"], "falling", ["tokens"])
    size = scored.groupBy("collection_address").agg(F.count("*").alias("size"))
    ranks = above.join(size, "collection_address").select(*score, (F.col("tokens_before") + 1).alias("rarity_rank"), "size")
    return join_in_pieces(scored, ranks, score, ["nft_id"]).select(
        *token, "traits", "rarity_score", "rarity_rank", (F.lit(100.0) * F.col("rarity_rank") / F.col("size")).alias("top_pct")
    )


def token_rarity(spark: SparkSession, root: str) -> DataFrame:
    """Rarity score and rank of every token within its collection, from current traits."""
    return rarity_mart(Sources(spark, root).nft_metadata)

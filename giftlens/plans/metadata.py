"""Token metadata: current snapshot per token, parsed traits, trait statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import coin, days_before, ts_lit
from giftlens.operators.scope import scoped_sales
from giftlens.session import new_run_dir
from giftlens.sources.schemas import SCHEMAS
from giftlens.sources.tables import Sources, read_or_none
from giftlens.sources.upsert import write_change

ATTRIBUTES_SCHEMA = "struct<attributes: array<struct<trait_type: string, value: string, rarity_per_mille: bigint>>>"
SNAPSHOT_COLUMNS = ["nft_id", "collection_address", "item_index", "name", "content_json", "updated_at"]


def latest_metadata(snapshots: DataFrame) -> DataFrame:
    """One row per token: its newest snapshot, plus how many distinct snapshots it has."""
    newest = F.max(F.struct("updated_at", *[c for c in SNAPSHOT_COLUMNS if c not in ("nft_id", "updated_at")]))
    per = snapshots.groupBy("nft_id").agg(
        newest.alias("_s"), F.countDistinct("updated_at").alias("versions")
    )
    return per.select("nft_id", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]], "versions")


def nft_latest_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Current metadata row per token, upserted batch by batch, newest snapshot winning."""
    path = f"{new_run_dir(spark, 'nft_latest_metadata')}/current"
    return maintain_latest(spark, Sources(spark, root).nft_metadata, path)


def upsert_latest(path: str, snapshots: DataFrame, change: str) -> None:
    """Add the batch ``change`` of snapshots, in any order of time, to the table at ``path``."""
    write_change(snapshots.select(*SNAPSHOT_COLUMNS), path, change)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Current row of every token in the table at ``path``; a snapshot stored twice is one version."""
    stored = read_or_none(spark, path, SCHEMAS["nft_metadata"])
    return latest_metadata(spark.createDataFrame([], SCHEMAS["nft_metadata"]) if stored is None else stored)


def maintain_latest(spark: SparkSession, snapshots: DataFrame, path: str, batches: int = 3) -> DataFrame:
    """Feed ``snapshots`` in ``batches`` runs ordered by ``updated_at`` into the table at ``path``."""
    lo, hi = snapshots.agg(F.min("updated_at"), F.max("updated_at")).first()
    if lo is not None:
        step = (hi - lo) / batches
        previous = None
        for cut in [*(lo + step * (i + 1) for i in range(batches - 1)), hi]:
            part = snapshots.where(F.col("updated_at") <= ts_lit(cut))
            if previous is not None:
                part = part.where(F.col("updated_at") > ts_lit(previous))
            upsert_latest(path, part, cut.isoformat())
            previous = cut
    return read_latest(spark, path)


def parse_traits(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(traits, bad_documents) from current metadata rows.

    A document is bad when content_json is present but not a JSON object;
    null documents and documents without attributes simply yield no traits.
    """
    valid = F.json_object_keys("content_json").isNotNull()
    parsed = latest.where(F.col("content_json").isNotNull()).withColumn("_valid", valid)
    bad = parsed.where(~F.col("_valid")).select("nft_id", "collection_address", "updated_at")
    doc = F.from_json("content_json", ATTRIBUTES_SCHEMA)
    traits = (
        parsed.where(F.col("_valid"))
        .select("nft_id", "collection_address", F.explode(doc.getField("attributes")).alias("a"))
        .select(
            "nft_id",
            "collection_address",
            F.col("a.trait_type").alias("trait_type"),
            F.col("a.value").alias("value"),
            F.col("a.rarity_per_mille").alias("rarity_per_mille"),
        )
        .where(F.col("trait_type").isNotNull())
    )
    return traits, bad


def nft_traits(spark: SparkSession, root: str, bad_documents_path: str | None = None) -> DataFrame:
    """Traits of each token's current metadata; unparseable documents go to a side table."""
    traits, bad = parse_traits(latest_metadata(Sources(spark, root).nft_metadata))
    bad.write.mode("errorifexists").parquet(bad_documents_path or new_run_dir(spark, "bad_metadata"))
    return traits


def trait_distribution_frame(traits: DataFrame) -> DataFrame:
    per_value = traits.groupBy("collection_address", "trait_type", "value").agg(
        F.countDistinct("nft_id").alias("tokens")
    )
    per_type = traits.groupBy("collection_address", "trait_type").agg(F.countDistinct("nft_id").alias("_base"))
    joined = per_value.join(per_type, ["collection_address", "trait_type"])
    return joined.select(
        "collection_address",
        "trait_type",
        "value",
        "tokens",
        F.round(F.lit(100.0) * (F.col("tokens") / F.col("_base")), 2).alias("pct_of_collection"),
    )


def trait_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How common each trait value is within each collection."""
    traits, _ = parse_traits(latest_metadata(Sources(spark, root).nft_metadata))
    return trait_distribution_frame(traits)


def trait_floor_mart(events, collections, snapshots, as_of=C.DEFAULT_AS_OF, days: int = 30, clean=False):
    recent = F.col("price_nano").isNotNull() & (F.col("block_time") >= days_before(as_of, days))
    sales = scoped_sales(events, collections, None, clean).where(recent)
    # Only the metadata of tokens sold lately is ranked and parsed.
    sold = events.where((F.col("type") == "sale") & recent).select("nft_id")
    traits, _ = parse_traits(latest_metadata(snapshots.join(sold, "nft_id", "left_semi")))
    joined = sales.select("nft_id", "collection_address", "price_nano").join(
        traits.select("nft_id", "trait_type", "value"), "nft_id"
    )
    return joined.groupBy("collection_address", "trait_type", "value").agg(
        coin(F.min("price_nano")).alias("floor_coin"),
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("nft_id").alias("tokens"),
    )


def trait_floor_price(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Floor price per collection and trait value over the last 30 days of priced sales."""
    s = Sources(spark, root)
    return trait_floor_mart(s.nft_events, s.gift_collections, s.nft_metadata, as_of)

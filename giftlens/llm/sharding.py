"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize

ROW_BYTES = 16


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of ``key``.

    From shard b a key jumps to floor((b + 1) / u), u being its random number for b, until
    that lies beyond the last shard. The path doesn't depend on ``shards``, so that one more
    shard takes its part of the rows and moves no other row. A null key is a key as well.
    """

    def jump(b: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, b), 33) + 1) / F.lit(2.0**31)
        return F.least(F.floor((b + 1) / u), F.lit(shards).cast("long"))

    zero = F.lit(0).cast("long")
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.struct(zero.alias("at"), jump(zero).alias("next")),
        lambda state, _: F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), jump(state["next"]).alias("next"))
        ),
    )
    return path["at"].cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place in it for every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, size (UTF-8 bytes of the text and ``ROW_BYTES``; a null text has none),
    text_crc32, law ("key": doc_id and the number of shards decide), shard, slot (from 0
    without gaps in each shard) and grown_shard (with one more shard). Rows with the same or
    no doc_id share a shard. An empty table gives an empty result.

    Slots are numbered within blocks of the rows that one task read, then moved by the
    rows of the blocks before, so no task orders a whole shard.
    """
    bytes_ = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = F.col("doc_id")
    rows = materialize(
        docs.select(
            key,
            (F.octet_length(bytes_) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(bytes_).alias("text_crc32"),
            F.lit("key").alias("law"),
            jump_shard(key, shards).alias("shard"),
            jump_shard(key, shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("block"),
        )
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` below the new folder ``path`` with one subfolder shard=N for each shard."""
    docs.withColumn("shard", jump_shard(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)

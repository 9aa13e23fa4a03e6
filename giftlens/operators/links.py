"""Groups of nodes that links join, and joins that survive a hot key.

Links of a market are as uneven as its wallets: one distributor may have passed tokens to a
third of all wallets. Wherever a value of such a node is brought back to its links, the
links are first split into pieces by their other end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.session import materialize

PIECES = 256


def join_in_pieces(rows: DataFrame, values: DataFrame, keys: list[str], spread: list[str], how: str = "inner", pieces: int = PIECES) -> DataFrame:
    """``rows`` joined with ``values`` (one row per ``keys``), with the rows of a key in up to ``pieces`` tasks.

    ``spread`` names columns that differ among the rows of a key. A value is copied only to the
    pieces that its key has, so rare keys cost no more than in a plain join. Null keys join nothing.
    """
    split = rows.withColumn("_piece", F.pmod(F.xxhash64(*spread), F.lit(pieces)))
    copies = split.select(*keys, "_piece").distinct().join(values, keys)
    return split.join(copies, [*keys, "_piece"], how).drop("_piece")


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``least``, the smallest v of their u."""
    return join_in_pieces(links, links.groupBy("u").agg(F.min("v").alias("least")), ["u"], ["v"])


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); group is the smallest node it can reach.

    Two steps alternate until no link changes: each node ties its larger neighbours, then its
    smaller ones, to the smallest node among them and itself. Links with a null end or with the
    same node on both ends are ignored, and neither copies nor direction matter. The number of
    links never grows, and rounds grow with the logarithm of the longest chain.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links, before = materialize(ends.distinct()), None
    while True:
        both = links.union(links.select("v", "u"))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        smaller = _with_least(larger)
        links = materialize(
            smaller.select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v")).distinct()
        )
        # Two sums of independent hashes stand for the set of links.
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("group")).union(roots.select("node", "node"))

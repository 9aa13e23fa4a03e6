"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that it belongs to it.

The rows of each group (such as a source) form a tree with up to 16 nodes below each node, and
the roots of the groups form one more tree. A row's place in its group, written in base 16, is
its way down the tree. Nodes are gathered in blocks of 16^3; within a block the digits are
grouped away one after another, so that each node ends up as a struct that holds its children.
Exploding the structs again gives every row its siblings without joining rows: only blocks are
joined, with the digests above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize

BITS = 4  # of a digit: 16 nodes in a run
DIGITS = 3  # levels of a block
HEX_DIGITS = 64  # of a digest
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<before: string, after: string>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields' lengths and values, in lower-case hex. A null differs from every value."""

    def told_apart(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(told_apart, fields)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """Root that follows from a row's digest and its proof."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place in their tree (from 0, in ``order``) and the tree's number of levels.

    Sorted ranges of rows number the nodes, so that no task sorts a whole tree.
    """
    rows = nodes.withColumn("_read", F.monotonically_increasing_id())  # spreads equal rows, too
    keys = ["tree", *order, "_read"]
    rows = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    tree = Window.partitionBy("tree")
    runs = rows.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_start"), F.count("*").alias("_count"))
    before = F.sum("_count").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("_count").over(tree)
    runs = runs.select(
        "tree",
        "_part",
        (F.col("_start") - F.coalesce(before, F.lit(0))).alias("_shift"),
        F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0).alias("levels"),
    )
    return (
        rows.withColumn("_part", part)
        .join(runs, ["tree", "_part"])
        .select("tree", "levels", (F.col("_row") - F.col("_shift")).alias("place"), "digest", "inner")
    )


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` nested in one row for each block, with the block's digest."""
    digits = [f"digit{i}" for i in reversed(range(DIGITS))]
    rows = nodes.select(
        "tree",
        "levels",
        F.shiftright("place", BITS * DIGITS).alias("place"),
        *[F.shiftright("place", BITS * i).bitwiseAND(F.lit(2**BITS - 1)).alias(f"digit{i}") for i in reversed(range(DIGITS))],
        "digest",
        "inner",
    ).repartition("tree", "place")
    for i in range(DIGITS):
        child = F.struct(F.col(digits.pop()).alias("digit"), "digest", "inner")
        run = F.array_join("inner.digest", "")
        rows = (
            rows.groupBy("tree", "levels", "place", *digits)
            .agg(F.sort_array(F.collect_list(child)).alias("inner"))
            # Above the root of a small tree, its only node passes through.
            .withColumn("digest", F.when(F.col("levels") > level + i, F.sha2(run, 256)).otherwise(run))
        )
    return rows


def _nodes(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes nested in ``blocks``, each with the path of its block continued down to it."""
    rows = blocks
    for i in reversed(range(DIGITS)):
        at = F.col("at") * HEX_DIGITS
        own = F.struct(F.substr("run", F.lit(1), at).alias("before"), F.substr("run", at + HEX_DIGITS + 1).alias("after"))
        rows = rows.select(
            "tree", "levels", "place", "path", "top", "root", F.array_join("inner.digest", "").alias("run"), F.posexplode("inner").alias("at", "node")
        ).select(
            "tree",
            "levels",
            (F.shiftleft("place", BITS) + F.col("at")).alias("place"),
            F.when(F.col("levels") > level + i, F.concat(F.array(own), "path")).otherwise(F.col("path")).alias("path"),
            "top",
            "root",
            "node.digest",
            "node.inner",
        )
    return rows


def _proved(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, levels, place, digest, inner) with path, top (their tree's root) and root.

    ``crown`` gives the one remaining row of each tree its path, top and root.
    """
    stored = []
    while True:
        stored.append(materialize(_blocks(nodes, DIGITS * len(stored))))
        if not stored[-1].agg(F.max("place")).first()[0]:
            break
        nodes = stored[-1].select("tree", "levels", "place", "digest", F.lit(None).cast("int").alias("inner"))
    rows = crown(stored.pop())
    while True:
        rows = _nodes(rows, DIGITS * len(stored))
        if not stored:
            return rows
        rows = stored.pop().drop("digest").join(rows.select("tree", "place", "path", "top", "root"), ["tree", "place"])


def _single_tree(tops: DataFrame) -> DataFrame:
    return tops.withColumns({"path": F.array().cast(PATH), "top": F.col("digest"), "root": F.col("digest")})


def _tree_of_groups(tops: DataFrame) -> DataFrame:
    """The roots of all groups, with the path to the root of the tree that they form."""
    groups = tops.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("inner"), F.col("tree").alias("group"))
    above = _proved(_placed(groups, ["group"]), _single_tree)
    return tops.join(above.select(F.col("inner.group").alias("tree"), "path", F.col("digest").alias("top"), "root"), "tree")


def build_manifest(
    rows: DataFrame, fields: list[str] = DOCUMENT_FIELDS, group: str = "source", key: str = "doc_id", carry: dict[str, Column] | None = None
) -> DataFrame:
    """Digest and proof of every row of ``rows``.

    Returns ``key``, ``carry`` (further values by name), leaf (digest of ``fields``), subroot
    (of the row's ``group``), root (of all rows; the same on each) and path: for each level,
    the digests before and after the row's own node. ``fold`` leads from leaf and path to root.

    Rows stand in the order of ``key`` within their group and groups in that of their names,
    nulls first; rows with equal keys are ordered by digest. Repeated rows are leaves of their own. Null and
    empty values differ. Columns beyond those named change nothing. An empty table has no root and gives no rows.
    """
    values = F.struct(F.col(key).alias("key"), *[value.alias(name) for name, value in (carry or {}).items()])
    # A name that is never null and sorts as the group does.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row_digest([F.col(f) for f in fields]).alias("digest"), values.alias("inner"), F.col(key).alias("key"))
    proved = _proved(_placed(leaves, ["key", "digest"]), _tree_of_groups)
    return proved.select(
        F.col("inner.key").alias(key),
        *[F.col("inner")[name].alias(name) for name in carry or {}],
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        "path",
    )

"""Groups of documents whose sets of word shingles are nearly the same.

Every document keeps the smallest hashes of its shingles (a bottom-k sketch from one
hash function). Documents that retain a common hash stand in one inverted list; the
lists propose pairs, the sketch of a pair's union estimates their similarity, and the
full shingle sets confirm it. Lists too long for that are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.llm.common import words_of
from giftlens.llm.components import connected_components
from giftlens.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# Hashes kept per document. Two documents at the threshold share 24 of 32 on average;
# that they share fewer than SHARED has a probability of about one in a million.
SKETCH = 32
SHARED = 12
# A pair's estimate strays from the truth by 0.08 (one standard deviation) at most;
# pairs are passed over five deviations below the threshold.
ESTIMATE_MARGIN = 0.4
# Lists of up to SHORT_LIST members propose their pairs; longer ones are compared in
# blocks of two chunks, with shared shingles counted BLOCK_COLUMNS at a time.
SHORT_LIST = 32
CHUNK = 1024
BLOCK_COLUMNS = 4096

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))
_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64
)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; fewer words make one shingle."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    total = hashes[:count] * _ODD[0]
    for i in range(1, SHINGLE_WORDS):
        total += hashes[i : i + count] * _ODD[i]
    total ^= total >> _MIX[2]
    total *= _MIX[0]
    total ^= total >> _MIX[2]
    total *= _MIX[1]
    total ^= total >> _MIX[2]
    return np.unique(total)


def jaccard_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union for two sorted sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketch(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_hashes(t) for t in texts]
    return pd.DataFrame({"n_shingles": [len(s) for s in sets], "sketch": [s[:SKETCH].view(np.int64) for s in sets]})


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, node) rows of the retained hashes that can bring similar documents together.

    Of two similar documents' hashes at least ``SHARED`` are common to both, so some
    common one is among the rarest of either when that many less one are left out.
    Leaving out the most frequent ones takes apart the long lists that a passage found
    in many documents would make, without losing a pair.
    """
    size = F.size("sketch")
    whole = math.floor(SIMILARITY * SKETCH)  # such a document's partners have all their hashes in the sketch
    needed = F.when(size <= whole, F.ceil(size * SIMILARITY)).otherwise(F.lit(SHARED))
    values = classes.select("node", (size - needed + 1).alias("keep"), size.alias("size"), F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1")
    ranked = Window.partitionBy("node").orderBy("often", "value")
    return (
        values.join(often, "value")
        .withColumn("rank", F.row_number().over(ranked))
        .withColumn("single", F.col("size") - F.count("*").over(Window.partitionBy("node")))
        .where("single + rank <= keep")
        .select("value", "node")
    )


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets reach the threshold."""
    sketches = classes.select("node", "sketch")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, F.greatest(F.size("sketch_a"), F.size("sketch_b")))
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    likely = (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(F.size(both) >= (SIMILARITY - ESTIMATE_MARGIN) * F.size(union))
        .select("a", "b")
    )
    percent = round(100 * SIMILARITY)

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, kept = None, None
        for rows in batches:
            hit = []
            for a, b in zip(rows.text_a, rows.text_b):
                if a != last:
                    last, kept = a, shingle_hashes(a)
                hit.append(jaccard_reaches(kept, shingle_hashes(b), percent))
            yield rows.loc[hit, ["a", "b"]]

    return (
        likely.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(confirmed, "a long, b long")
    )


def _pairs(lists: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs (a, b) of the members of short lists, each pair once."""
    short = lists.join(sizes.where(F.col("size") <= SHORT_LIST).select("value"), "value")
    return (
        short.select("value", F.col("node").alias("a"))
        .join(short.select("value", F.col("node").alias("b")), "value")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )


def block_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest position that similar sets of a block tie each of its sets to.

    Products of incidence matrices count the common shingles of all pairs at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(often > 1) - 1
    common = often[column] > 1
    owner, column = owner[common], rank[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        low, high = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        part = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        nearest = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (nearest == label).all():
            return label
        label = nearest


def _long_list_links(lists: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the similar members of long lists.

    A list's members are dealt into chunks and every two chunks meet in one block, so no
    task holds more than two chunks. A block returns at most one link for each member.
    """
    percent = round(100 * SIMILARITY)
    long = lists.join(sizes.where(F.col("size") > SHORT_LIST), "value").withColumn(
        "chunks", F.ceil(F.col("size") / CHUNK).cast("int")
    )
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    placed = long.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    blocks = placed.where("own <> other or chunks = 1").select(
        "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node"
    )

    def tied(rows: pd.DataFrame) -> pd.DataFrame:
        label = block_links([shingle_hashes(t) for t in rows.text], percent)
        found = label != np.arange(len(rows))
        nodes = rows.node.to_numpy()
        return pd.DataFrame({"a": nodes[found], "b": nodes[label[found]]})

    return blocks.join(texts, "node").groupBy("value", "i", "j").applyInPandas(tied, "a long, b long").distinct()


def _groups(classes: DataFrame, texts_of) -> DataFrame:
    """Components (node, component) of similar classes of equal texts."""
    lists = materialize(_inverted_lists(classes))
    sizes = lists.groupBy("value").agg(F.count("*").alias("size"))
    texts = materialize(texts_of(lists.select("node").distinct()))
    found = _similar(_pairs(lists, sizes), classes, texts)
    return connected_components(found.union(_long_list_links(lists, sizes, texts)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach from
    the document, itself included) and kept (whether it is that smallest one). A null or
    empty text has no shingles and no links. Rows with the same doc_id are one document to
    the links. A row without a doc_id joins the group of its text's copies, or stays alone
    with a null component_id and is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = F.pandas_udf(_sketch, "n_shingles long, sketch array<long>")("text")
    signed = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("x"), F.crc32(F.encode("text", "UTF-8")).alias("c"), made.alias("s")).select(
            "doc_id", "x", "c", "s.n_shingles", "s.sketch"
        )
    )
    linked = signed.where("n_shingles > 0")
    copies = materialize(linked.groupBy("x", "c").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))
    classes = copies.where("node is not null").dropDuplicates(["node"]).select("node", "sketch")

    def texts_of(nodes: DataFrame) -> DataFrame:
        return docs.withColumnRenamed("doc_id", "node").join(nodes, "node").dropDuplicates(["node"])

    named = (
        copies.select("x", "c", "node")
        .join(_groups(classes, texts_of), "node", "left")
        .select("x", "c", F.coalesce("component", "node").alias("group"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (
        signed.drop("sketch")
        .join(named, ["x", "c"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id, and all columns.

    Of rows with the same doc_id one stays; rows without a doc_id all stay.
    """
    kept = near_duplicate_groups(docs).where("kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    named = docs.join(kept, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null"))

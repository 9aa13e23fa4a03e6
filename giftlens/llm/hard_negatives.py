"""Hard negatives for contrastive training: rows of other labels that are nearly as close as the positives.

Blocks of anchors meet blocks of all rows in matrix products, each of which passes on only what
can still be among an anchor's first. These scores are shuffled by anchor and sorted by
falling score and id within the partitions. One pass over the sorted rows then
opens a window of scores at each positive and hands out the negatives that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of its positive's score.
LOW, HIGH = 30, 90
STEPS = 256  # per unit of a component
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 512
_EXACT = 2.0**53
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _usable(rows: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows with an id, a label and finite components; these become whole numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"),
    )


def _in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of about ``size`` rows, each one row with a list ``name``."""
    blocks = max(1, -(-rows.count() // size))
    # The row number spreads repeated rows over the blocks.
    block = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks))
    return rows.withColumn("block", block).groupBy("block").agg(F.collect_list(F.struct(*rows.columns)).alias(name)).drop("block")


def _matrix(vectors: list) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width)
    if largest < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores at the places ``among``; the earlier place wins a tie."""
    if len(among) > count:
        own = scores[among]
        least = np.partition(own, -count)[-count]
        above = among[own > least]
        among = np.concatenate([above, among[own == least][: count - len(above)]])
    return among


def _block(entries: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block by rising id, repeated rows once."""
    rows = {(e["id"], e["label"], tuple(e["vector"])): None for e in entries}
    rows = sorted(rows, key=lambda row: row[0])
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64), _matrix([r[2] for r in rows])


def _scored(rows: DataFrame, anchors: DataFrame, positives: bool) -> DataFrame:
    """Scores (anchor, anchor_id, score, id) that can be among the first of an anchor.

    With ``positives``, those of its label; else those of other labels inside the windows
    of the anchor's positives, whose scores the anchors then carry.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for entries, block_anchors in zip(batch["rows"], batch["anchors"]):
                ids, labels, vectors = _block(list(entries))
                own = list(block_anchors)
                found = []
                for anchor, scores in zip(own, _products(_matrix([a["vector"] for a in own]), vectors)):
                    same = labels == anchor["label"]
                    if positives:
                        taken = _first(scores, np.flatnonzero(same & (ids != anchor["id"])), POSITIVES)
                    else:
                        places = [
                            _first(scores, np.flatnonzero(~same & (100 * scores >= LOW * top) & (100 * scores <= HIGH * top)), NEGATIVES)
                            for top in set(anchor["tops"])
                            if top >= 0
                        ]
                        taken = np.unique(np.concatenate([np.zeros(0, np.int64), *places]))
                    found.append((np.full(len(taken), anchor["anchor"]), np.full(len(taken), anchor["id"]), scores[taken], ids[taken]))
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pd.DataFrame(dict(zip(["anchor", "anchor_id", "score", "id"], columns)))

    # Every query row meets every row, block by block; the smaller side is broadcast only while it is small.
    return rows.crossJoin(anchors).mapInPandas(score, "anchor long, anchor_id long, score long, id long")


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Negatives of each positive, from scores sorted by anchor, falling score, positives first and id."""
    anchor, last, windows = None, None, []
    for batch in batches:
        found = []
        for row in zip(batch["anchor"], batch["score"], batch["negative"], batch["id"], batch["anchor_id"]):
            if row[0] != anchor:
                anchor, windows = row[0], []
            if row == last:  # a repeated row that stood in another block
                continue
            last = row
            _, score, negative, number, anchor_id = row
            if not negative:
                windows.append([number, score, 0])
                continue
            for window in windows:
                positive, top, taken = window
                if taken < NEGATIVES and LOW * top <= 100 * score <= HIGH * top:
                    window[2] += 1
                    found.append((anchor_id, positive, taken + 1, number, top, score))
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest fitting rows of other labels.

    ``rows`` has vec_id, embedding and label; other columns change nothing. A score is the inner
    product of two vectors in steps of 1/256. The ``POSITIVES`` highest-scoring other ids of
    an anchor's label are its positives, and the first ``NEGATIVES`` rows of other labels with
    ``LOW`` to ``HIGH`` percent of a positive's score are its negatives; the smaller
    id comes first among equal scores. ``is_anchor`` is a condition on vec_id.

    Rows without an id, a label or a vector of finite numbers take no part. Repeated rows count
    once. Rows that share an id but not their values stand for themselves. A shorter
    vector is as one that ends in zeros. Anchors without positives or negatives give no rows.
    """
    usable = _usable(rows)
    blocks = materialize(_in_blocks(usable, BLOCK_ROWS, "rows"))
    anchors = materialize(
        _usable(rows.where(is_anchor)).dropDuplicates().withColumn("anchor", F.monotonically_increasing_id())
    )
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _scored(blocks, _in_blocks(anchors, BLOCK_ANCHORS, "anchors"), True).distinct()
    near = materialize(near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES).drop("place"))
    tops = near.groupBy("anchor").agg(F.collect_list("score").alias("tops"))
    negatives = _scored(blocks, _in_blocks(anchors.join(tops, "anchor"), BLOCK_ANCHORS, "anchors"), False)
    scores = near.withColumn("negative", F.lit(False)).unionByName(negatives.withColumn("negative", F.lit(True)))
    ordered = scores.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return ordered.mapInPandas(_windows, MINED)

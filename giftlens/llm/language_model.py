"""Log-probability of texts under a probabilistic suffix tree over words.

A text is read as its words and an end mark. Contexts of up to ``DEPTH`` words grow a word at
a time: a run of words can only repeat if both runs that are one word shorter do, so each pass
over the corpus counts few runs. A context stays in the tree if what follows it differs
enough from what follows its longest retained suffix. Followers seen once say little about a
context, so their share goes to that suffix, down to the frequencies of single words.

A word's probability is the one after the shorter context, corrected by a factor for each
context that stayed. A text's score is thus a sum of weights of the runs found in it. The
weights grow with the corpus: frequent runs' go to every task, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.common import words_of
from giftlens.session import materialize

DEPTH = 3
# Nats by which knowing a context must improve the prediction of what follows it.
LEAST_GAIN = 4.0
# Occurrences that a context's suffix counts for beside its own.
PRIOR_WEIGHT = 16.0
# Runs of words whose weights go to every task; the others are joined.
FREQUENT = 500_000
# Runs that a task gathers before it sends their counts.
GATHERED = 2_000_000
# Size of the bitmaps that tell which runs can't be known. More runs than bits only let more pass.
BITMAP_BITS = 26

_END = xxhash.xxh3_64_intdigest(b"\n")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], np.uint64)


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ids of runs of words from those of the runs without their last and their first word."""
    ids = first * _ODD[0] + last * _ODD[1]
    ids ^= ids >> np.uint64(32)
    ids *= _ODD[2]
    return ids ^ (ids >> np.uint64(29))


def word_ids(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and ends of ``texts`` in a row, and the number of the text of each."""
    words = [words_of(text) for text in texts]
    sizes = [len(own) + 1 for own in words]
    ids = np.fromiter((i for own in words for i in (*map(xxhash.xxh3_64_intdigest, own), _END)), np.uint64, sum(sizes))
    return ids, np.repeat(np.arange(len(texts)), sizes)


def runs(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the runs of 1 to ``DEPTH`` + 1 words that start at each place, and which of them lie within one text."""
    inner, whole = ids != _END, np.ones(len(ids), bool)
    for length in range(1, DEPTH + 2):
        yield ids, whole
        ids = joined(ids[:-1], ids[1:])
        whole = whole[1:] & inner[: len(ids)]


class Bitmap:
    """Tells for most ids that are not among those it was made from that they aren't."""

    def __init__(self, ids: DataFrame):
        slot = F.shiftrightunsigned("id", 64 - BITMAP_BITS)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - BITMAP_BITS}) & 63 as int))")
        rows = ids.select(F.shiftright(slot, 6).alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
        self.bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        slot = ids >> np.uint64(64 - BITMAP_BITS)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query when it ends, not whenever the driver collects garbage.

    The passes over a corpus would otherwise pile up theirs. All results must be stored.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _signed(ids: np.ndarray) -> pa.Array:
    return pa.array(ids.view(np.int64))


def _word_counts(docs: DataFrame) -> DataFrame:
    """(id, count) of every word and of the end of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = np.unique(word_ids(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(ids), pa.array(times)], ["id", "count"])

    return docs.select("text").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _repeated_runs(docs: DataFrame, length: int, shorter: DataFrame) -> DataFrame:
    """(id, context, suffix, count) of the runs of ``length`` words found twice or more.

    ``context`` and ``suffix`` are the run without its last and its first word; ``shorter``
    holds all runs of one word less that repeat.
    """
    known = docs.sparkSession.sparkContext.broadcast(Bitmap(shorter.where("count > 1").select("id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            context, suffix = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            held.clear()
            _, first, times = np.unique(joined(context, suffix), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([_signed(context[first]), _signed(suffix[first]), pa.array(times)], ["context", "suffix", "count"])

        for batch in batches:
            levels = list(runs(word_ids(batch.column(0).to_pylist())[0]))
            ids, whole = levels[length - 2][0], levels[length - 1][1]
            found = known.value.may_have(ids)
            found = found[:-1] & found[1:] & whole
            held.append((ids[:-1][found], ids[1:][found]))
            if sum(len(h[0]) for h in held) > GATHERED:
                yield out()
        if held:
            yield out()

    counted = docs.select("text").mapInArrow(count, "context long, suffix long, count long")
    # The tasks have merged what they can; a second merge before the shuffle would only cost time.
    repeated = counted.repartition("context", "suffix").groupBy("context", "suffix").agg(F.sum("count").alias("count")).where("count > 1")
    own_id = F.pandas_udf(lambda a, b: pd.Series(joined(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)).view(np.int64)), "long")
    return repeated.select(own_id("context", "suffix").alias("id"), "context", "suffix", "count")


def _grown(found: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs ``found`` with the chance of their last word, and the contexts among ``shorter`` that stay.

    Chances are those after the longest context that stays. A context's ``rest`` is the share that
    its suffix has in the prediction.
    """
    found = found.join(shorter.select(F.col("id").alias("suffix"), F.col("chance").alias("before")), "suffix")
    seen = found.groupBy("context").agg(
        F.sum("count").alias("often"), F.sum("before").alias("expected"), F.sum(F.col("count") * F.log(F.col("count") / F.col("before"))).alias("gain")
    )
    seen = seen.join(shorter.select(F.col("id").alias("context"), F.col("count").alias("total")), "context")
    # The likelihood ratio of the repeated followers, with all others as one.
    once = F.col("total") - F.col("often")
    others = F.when(once > 0, once * F.log(once / F.greatest(1 - F.col("expected"), F.lit(1e-9)))).otherwise(0.0)
    contexts = materialize(
        seen.where(F.col("gain") + others - F.col("total") * F.log("total") >= LEAST_GAIN).select(
            "context", "total", ((once + PRIOR_WEIGHT) / (F.col("total") + PRIOR_WEIGHT)).alias("rest")
        )
    )
    chance = F.coalesce(F.col("count") / (F.col("total") + PRIOR_WEIGHT) + F.col("rest") * F.col("before"), "before")
    weight = F.coalesce(F.log10(chance / (F.col("rest") * F.col("before"))), F.lit(0.0))
    return found.join(contexts, "context", "left").select("id", "count", chance.alias("chance"), weight.alias("weight")), contexts


def _weights(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """(id, count, base, weight) of the runs that matter to a score, the number of tokens and that of distinct ones.

    ``base`` is log10(count + 1) of single words and 0 for longer runs.
    """
    words = materialize(_word_counts(docs))
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shorter = words.select("id", "count", ((F.col("count") + 1) / F.lit(float(tokens + distinct + 1))).alias("chance"))
    parts = [words.select("id", "count", F.log10(F.col("count") + 1).alias("base"), F.lit(0.0).alias("weight"))]
    for length in range(2, DEPTH + 2):
        found, contexts = _grown(materialize(_repeated_runs(docs, length, shorter)), shorter)
        shorter = materialize(found)
        parts.append(shorter.where("weight <> 0").select("id", "count", F.lit(0.0).alias("base"), "weight"))
        parts.append(contexts.select(F.col("context").alias("id"), F.col("total").alias("count"), F.lit(0.0).alias("base"), F.log10("rest").alias("weight")))
    sums = [F.max("count").alias("count"), F.sum("base").alias("base"), F.sum("weight").alias("weight")]
    return materialize(reduce(DataFrame.union, parts).groupBy("id").agg(*sums)), tokens, distinct


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 7 == 2, F.lit(False))


def _least_frequent(weights: DataFrame) -> int:
    """Count from which on at most ``FREQUENT`` runs are that frequent."""
    steps = weights.groupBy(F.floor(F.log2(F.greatest("count", F.lit(1)))).alias("step")).agg(F.count("*").alias("runs")).orderBy(F.desc("step"))
    taken = 0
    for row in steps.collect():  # at most 63 rows
        taken += row.runs
        if taken > FREQUENT:
            return 2 ** (row.step + 1)
    return 0


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (add-one word frequencies) and score (the model's), both log10
    probabilities of the whole text. A null text is an empty one, which has only its end;
    repeated rows each get their scores and count each time in training.
    """
    with shuffles_removed(docs.sparkSession):
        weights, tokens, distinct = _weights(docs.where(~held_out(F.col("doc_id"))))
    least = _least_frequent(weights)
    frequent = weights.where(F.col("count") >= least).toArrow()
    ids = frequent["id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    rare = weights.where(F.col("count") < least)
    # One more row stands for all runs that aren't there.
    table = [np.append(column[order], last) for column, last in ((ids, np.uint64(2**64 - 1)), (frequent["base"].to_numpy(), 0), (frequent["weight"].to_numpy(), 0))]
    shared = docs.sparkSession.sparkContext.broadcast((*table, Bitmap(rare.select("id"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bases, values, others = shared.value
        for batch in batches:
            ids, owner = word_ids(batch.column(2).to_pylist())
            count = batch.num_rows
            seen, base, weight, left = np.zeros(count), np.zeros(count), np.zeros(count), []
            for found, whole in runs(ids):
                found, text = found[whole], owner[: len(found)][whole]
                each, where = np.unique(found, return_inverse=True)
                place = np.searchsorted(known, each)
                missing = known[place] != each
                place[missing] = len(known) - 1
                base += np.bincount(text, bases[place][where], count)
                seen += np.bincount(text, (bases[place] > 0)[where], count)
                weight += np.bincount(text, values[place][where], count)
                rest = (missing & others.may_have(each))[where]
                left.append((text[rest], found[rest]))
            text, found = (np.concatenate(part) for part in zip(*left))
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=count))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), _signed(found[np.argsort(text, kind="stable")]))
            sizes = np.bincount(owner, minlength=count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(weight), lists],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "weight", "rare"],
            )

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base double, weight double, rare array<long>",
    )
    if least:
        scored = _with_rare_runs(scored, rare)
    base_score = F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("weight")).alias("score"),
    )


def _with_rare_runs(scored: DataFrame, rare: DataFrame) -> DataFrame:
    """``scored`` with the weights added of the runs that were not among the frequent ones."""
    rows = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    each = rows.select("row", F.explode("rare").alias("id")).join(rare.select("id", "base", "weight"), "id")
    more = each.groupBy("row").agg(F.count_if(F.col("base") > 0).alias("seen"), F.sum("base").alias("more_base"), F.sum("weight").alias("more"))
    zero = F.lit(0.0)
    return rows.join(more, "row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("seen", F.lit(0)),
            "base": F.col("base") + F.coalesce("more_base", zero),
            "weight": F.col("weight") + F.coalesce("more", zero),
        }
    )

"""Passages of benchmark items in training documents.

Windows of consecutive benchmark words are broadcast as a hash table keyed by each
window's longest word. A scan of the documents looks up every word there and compares the
words around a hit with the whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.llm.common import lower_ascii
from giftlens.session import materialize

WINDOW_WORDS = 10
# Windows broadcast at once (about 100 MB); more of them take further scans.
BROADCAST_WINDOWS = 500_000
# Everything in ASCII but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of ``text`` in lower case, without ASCII punctuation; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(item_id, window_id, window, anchor, before) for every window of every item."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), length).alias("window")
    )
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("i"), w.alias("word"))))
    return windows.select("item_id", F.xxhash64("window").alias("window_id"), "window", longest.alias("a")).select(
        "item_id", "window_id", "window", F.col("a.word").alias("anchor"), (-F.col("a.i")).alias("before")
    )


def _text_key() -> list[Column]:
    """Two hashes that stand for a text; equal texts are looked at once."""
    return [F.xxhash64("text").alias("x"), F.crc32(F.encode("text", "UTF-8")).alias("c")]


def passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(x, c, start, end, window_id, item_id) for every benchmark window found in a distinct text."""
    windows = materialize(_windows(benchmark, length))
    distinct = windows.drop("item_id").dropDuplicates(["window_id", "window"])
    blocks = -(-distinct.count() // BROADCAST_WINDOWS)
    words = docs.where("text is not null").select(*_text_key(), normalised_words(F.col("text")).alias("words"))
    each = words.select("x", "c", "words", F.posexplode("words").alias("position", "word"))
    first = F.col("position") - F.col("before")
    same = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = None
    for block in range(blocks):
        part = F.broadcast(distinct.where(F.pmod("window_id", F.lit(blocks)) == block))
        hits = each.join(part, (F.col("word") == F.col("anchor")) & (first >= 0) & same).select(
            "x", "c", first.alias("start"), (first + F.size("window")).alias("end"), "window_id"
        )
        found = hits if found is None else found.union(hits)
    if found is None:
        found = words.where("false").selectExpr("x", "c", "0 as start", "0 as end", "0L as window_id")
    return materialize(found.distinct()).join(windows.select("window_id", "item_id").distinct(), "window_id")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document of ``docs`` (doc_id, text, any other columns) is benchmark text.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window of ``benchmark``
    (item_id, text)), n_items, items_sha256 and contaminated. Items without words have no
    windows, those shorter than ``length`` have one. A null text has no words. Repeated rows
    each get their result; an empty benchmark marks nothing.
    """
    found = passages(docs, benchmark, length)
    earlier = Window.partitionBy("x", "c").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hit = found.select("x", "c", "start", "end").distinct().withColumn("covered", covered).groupBy("x", "c").agg(F.sum("covered").alias("n_hit"))
    items = found.groupBy("x", "c").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    # Stored first, so that the join can broadcast them or split a text that many documents share.
    marked = materialize(hit.join(items, ["x", "c"]))
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", *_text_key(), F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
        .join(marked, ["x", "c"], "left")
        .withColumn("items", F.coalesce("items", none))
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, with all its columns."""
    x, c = _text_key()
    texts = passages(docs, benchmark, length).select(F.col("x").alias("_x"), F.col("c").alias("_c")).distinct()
    return docs.join(texts, (x == F.col("_x")) & (c == F.col("_c")), "left_anti")

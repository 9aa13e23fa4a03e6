"""Lines that repeat, word for word or with a few edits, anywhere in a corpus.

Two lines within n edits have at least one of n + 1 segments in common. Every line is split
into that many segments, hashed with its length, and looks for the segments of lines of
similar length at the few places where they can stand. A banded bit-parallel edit distance
verifies the pairs so found. Copies are found by hash, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.near_duplicates import SIMILARITY, SKETCH, shingle_hashes
from giftlens.operators.links import join_in_pieces
from giftlens.session import materialize

EDITS = 2
# Lines from this length on may differ by EDITS edits, and those from half of it on by one
# edit. Segments of still shorter lines would be found in too many others.
LONG = 40
# Shorter lines, such as headings and one-word answers, may repeat in so many documents.
SHORT_LINE_DOCUMENTS = 6
# Lines whose segments a task remembers, to send those of frequent lines once.
REMEMBERED = 200_000
PAIR_BITS_CHANGED = 4 * EDITS
# Of the similarity that two sketches show.
ESTIMATE_DEVIATION = 0.08
_POWERS = 1 << np.arange(40, dtype=np.int64)


def within(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and substitutions turn ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    m, n = len(a), len(b)
    if m - n > limit:
        return False
    masks: dict[str, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    full = (1 << 2 * limit + 1) - 1
    # Bit i of a column j is row j - limit + i of the matrix.
    plus, minus, score = full >> limit << limit, 0, limit
    for j in range(1, n + 1):
        mask = masks.get(b[j - 1], 0)
        equal = (mask >> j - limit - 1 if j > limit else mask << limit + 1 - j) & full
        zero = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        up = (minus | ~(zero | plus)) & full
        down = zero & plus
        last = m - j + limit
        if last >= 2 * limit:
            score += not zero >> 2 * limit & 1
            if score - (limit - (m - n)) > limit:
                return False
        else:
            score += (up >> last & 1) - (down >> last & 1)
        plus = (down | ~(zero >> 1 | up)) & full
        minus = zero >> 1 & up
    return score <= limit


def same_ends_removed(a: str, b: str) -> tuple[str, str]:
    """``a`` and ``b`` without the beginning and the end they share."""
    for _ in range(2):
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        a, b = a[low:][::-1], b[low:][::-1]
    return a, b


def allowed_edits(length: int) -> int:
    """Edits between a line of ``length`` characters and a similar one that is no longer."""
    return EDITS if length >= LONG else int(length >= LONG // 2)


def _segments(length: int, count: int) -> list[tuple[int, int]]:
    """Start and length of ``count`` segments of a line; their lengths differ by one at most."""
    short, more = divmod(length, count)
    found, start = [], 0
    for i in range(count):
        size = short + (i >= count - more)
        found.append((start, size))
        start += size
    return found


@lru_cache(4096)
def _places(length: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, end, seed) of a line's own segments, and of the places where those of other lines can stand.

    Places are in bytes of UTF-32; the seed tells segments of other lengths or numbers apart.
    """

    def seed(other: int, edits: int, i: int) -> int:
        return (other * (EDITS + 1) + edits) * (EDITS + 1) + i

    own, sought, edits = [], [], allowed_edits(length)
    # Longer lines may look for more segments than lines of this length do.
    for count in {allowed_edits(n) for n in range(length, length + EDITS + 1) if n - length <= allowed_edits(n)} - {0}:
        own += [(4 * start, 4 * (start + size), seed(length, count, i)) for i, (start, size) in enumerate(_segments(length, count + 1))]
    for other in range(length - edits, length + 1) if edits else ():
        shift = length - other
        for i, (start, size) in enumerate(_segments(other, edits + 1)):
            first = max(0, start - i, start + shift - (edits - i))
            last = min(length - size, start + i, start + shift + (edits - i))
            for place in range(first, last + 1):
                if shift or place != start:
                    sought.append((4 * place, 4 * (place + size), seed(other, edits, i)))
    return own, sought


def segment_keys(line: bytes) -> tuple[list[int], list[int]]:
    """Keys of the own segments of a line in UTF-32, and keys at which it looks for those of other lines."""
    own, sought = _places(len(line) // 4)
    key = xxhash.xxh3_64_intdigest
    return [key(line[start:end], seed) for start, end, seed in own], [key(line[start:end], seed) for start, end, seed in sought]


def worded_lines(text: str | None) -> Iterator[tuple[int, int, bytes]]:
    """(number, id, UTF-32 bytes) of every line of ``text`` with a word.

    An id is 40 bits of letter pairs and 24 of a hash. A pair bit tells whether the letter
    pairs that fall on it occur an odd number of times. One edit changes four bits at most,
    so lines whose ids differ in more than ``PAIR_BITS_CHANGED`` of them are not within
    ``EDITS`` edits. Lines too short for edits have few pairs; their ids are hashes alone.
    """
    raw = (text or "").encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, np.uint32)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.insert(ends[:-1] + 1, 0, 0)
    words = np.append(0, np.cumsum((codes != 32) & ((codes < 9) | (codes > 13))))
    numbers = np.flatnonzero(words[ends] > words[starts])
    if not len(numbers):
        return
    starts, ends = starts[numbers], ends[numbers]
    pairs = codes * np.uint32(0x9E3779B1)
    pairs[:-1] += codes[1:] * np.uint32(0x85EBCA77)
    pairs >>= 16
    pairs *= 40
    pairs >>= 16
    # The last pair of a line is the one before its end; the parts between lines are passed over.
    odd = np.bitwise_xor.reduceat(_POWERS.take(pairs), np.column_stack([starts, ends - 1]).ravel())[::2] << 24
    for number, pair_bits, start, end in zip(numbers.tolist(), odd.tolist(), (4 * starts).tolist(), (4 * ends).tolist()):
        line = raw[start:end]
        value = xxhash.xxh3_64_intdigest(line)
        yield number, pair_bits | value & 0xFFFFFF if end - start >= 2 * LONG else value >> 1, line


def _occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, line, proof, short, again) of every line with a word; ``line`` is its id.

    ``again`` tells whether the same line stands before it in its text. Ids of lines from one
    template have few bits to differ in, so ``proof``, a second hash, tells apart those that coincide.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, value, proof, short, again = [], [], [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                met = set()
                for n, line, raw in worded_lines(text):
                    row.append(i)
                    number.append(n)
                    value.append(line)
                    proof.append(xxhash.xxh3_64_intdigest(raw, 1))
                    short.append(len(raw) < 4 * LONG)
                    again.append(line in met)
                    met.add(line)
            rows = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(number, pa.int32()),
                    pa.array(value, pa.int64()),
                    pa.array(np.array(proof, np.uint64).view(np.int64)),
                    pa.array(short, pa.bool_()),
                    pa.array(again, pa.bool_()),
                ],
                ["doc_id", "text_hash", "line_no", "line", "proof", "short", "again"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(lines, "doc_id long, text_hash long, line_no int, line long, proof long, short boolean, again boolean")


def _keys(docs: DataFrame) -> DataFrame:
    """(key, line, own) for the segments of every distinct line and the places it looks at."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, lines, counts = [], [], []
            for text in batch.column(0).to_pylist():
                for _, value, line in worded_lines(text):
                    if value in seen:
                        continue
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(value)
                    own, sought = segment_keys(line)
                    found += own + sought
                    lines.append(value)
                    counts += [len(own), len(sought)]
            each = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(found, np.uint64).view(np.int64)),
                    pa.array(np.repeat(np.array(lines, np.int64), each.sum(1))),
                    pa.array(np.repeat(np.tile(np.array([1, 0], np.int8), len(each)), each.ravel())),
                ],
                ["key", "line", "own"],
            )

    return docs.select("text").mapInArrow(keys, "key long, line long, own tinyint")


def similar_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different lines within the edits allowed for the longer one, each pair once."""
    keys = _keys(docs).repartition("key").dropDuplicates(["key", "line", "own"])
    one, two = keys.alias("one"), keys.alias("two")
    # Both sides read the same shuffled keys; the condition names both, so that neither is filtered apart.
    changed = F.bit_count(F.shiftrightunsigned(F.col("one.line").bitwiseXOR(F.col("two.line")), 24))
    pairs = materialize(
        one.join(two, F.col("one.key") == F.col("two.key"))
        .where("one.line < two.line and one.own + two.own > 0")
        .where(changed <= PAIR_BITS_CHANGED)
        .select(F.col("one.line").alias("a"), F.col("two.line").alias("b"))
        .distinct()
    )
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    places = wanted.join(firsts, "line").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(F.col("first.line_no").alias("line_no"), "line")).alias("places")
    )

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = {}
            for text, own in zip(rows.text, rows.places):
                lines = (text or "").split("\n")
                for number, value in ((place["line_no"], place["line"]) for place in own):
                    # Other texts may have the same doc_id.
                    if number < len(lines) and [value] == [v for _, v, _ in worded_lines(lines[number])]:
                        found[value] = lines[number]
            yield pd.DataFrame({"line": pd.Series(found.keys(), dtype="int64"), "text": pd.Series(found.values(), dtype="object")})

    known = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id").select("text", "places").mapInPandas(texts, "line long, text string")
    ).dropDuplicates(["line"])

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            hit = [within(*same_ends_removed(a, b), allowed_edits(max(len(a), len(b)))) for a, b in zip(rows.text_a, rows.text_b)]
            yield rows.loc[np.array(hit, bool), ["a", "b"]]

    return (
        pairs.join(known.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
        .join(known.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(close, "a long, b long")
    )


def line_classes(docs: DataFrame) -> DataFrame:
    """Copies and near copies of every line of ``docs`` (doc_id, text, any other columns).

    Lines end at \\n; those without a word are left out, and so are null and
    empty texts. Returns doc_id, text_hash, line_no (from 0), first_doc_id and first_line_no (the
    first place of the same line), n_copies, n_links (other lines within ``allowed_edits``),
    n_texts (texts with the same line), short (under ``LONG`` characters), origin_doc_id (where the
    same or a similar line stands first) and kept: a line stays at its first place unless a
    similar line stands before it. "First" is by doc_id and line number; rows with the same
    doc_id and text keep the same lines. A line whose id another line has by chance is kept.
    """
    found = materialize(_occurrences(docs))
    firsts = materialize(
        found.groupBy("line").agg(
            F.min(F.struct("doc_id", "line_no", "proof")).alias("first"),
            F.count("*").alias("n_copies"),
            F.count_if(~F.col("again")).alias("n_texts"),
            F.first("short").alias("short"),
        )
    )
    links = materialize(similar_lines(docs, firsts))
    both = links.union(links.select("b", "a"))
    near = (
        both.join(firsts.select(F.col("line").alias("b"), F.col("first").alias("other")), "b")
        .groupBy(F.col("a").alias("line"))
        .agg(F.count("*").alias("n_links"), F.min("other").alias("earliest"))
    )
    lines = firsts.join(near, "line", "left").select(
        "line",
        "first",
        "n_copies",
        "n_texts",
        "short",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("earliest") < F.col("first"), F.lit(False)).alias("follows"),
        F.least("earliest", "first")["doc_id"].alias("origin_doc_id"),
    )
    own = F.struct("doc_id", "line_no", "proof")
    another = F.col("proof") != F.col("first.proof")
    return found.drop("short", "again").join(lines, "line").select(
        "doc_id",
        "text_hash",
        "line_no",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        "n_copies",
        "n_links",
        "n_texts",
        "short",
        "origin_doc_id",
        (own.eqNullSafe(F.col("first")) & ~F.col("follows") | another).alias("kept"),
    )


def near_copies(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those ``pairs`` (doc_id, text_hash, origin_doc_id) of documents that seem to be near copies of each other.

    Sketches of their shingles estimate the similarity; pairs up to one standard
    deviation under the threshold of near-duplicates count as well.
    """
    sketch = F.pandas_udf(lambda texts: pd.Series([shingle_hashes(t)[:SKETCH].view(np.int64) for t in texts], dtype="object"), "array<long>")
    sketches = materialize(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), sketch("text").alias("own")))
    origins = sketches.select(F.col("doc_id").alias("origin_doc_id"), F.col("own").alias("other")).dropDuplicates(["origin_doc_id"])
    # A widespread passage has one origin and a great many documents.
    both = join_in_pieces(pairs, origins, ["origin_doc_id"], ["doc_id"]).join(sketches.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"])
    union = F.slice(F.array_sort(F.array_union("own", "other")), 1, F.greatest(F.size("own"), F.size("other")))
    shared = F.array_intersect(F.array_intersect("own", "other"), union)
    return both.where(F.size(shared) >= (SIMILARITY - ESTIMATE_DEVIATION) * F.size(union)).select(*pairs.columns)


def drop_repeated_lines(docs: DataFrame, spare_copies: bool = False) -> DataFrame:
    """``docs`` with each repeated line left in its first place only, and all its columns.

    Short lines, such as headings, go only if more than ``SHORT_LINE_DOCUMENTS`` texts have them.
    Documents that lose their last word go; those without repeated lines stay as they are, null and
    empty texts among them. n_chars, if there is such a column, follows the text.

    With ``spare_copies``, a near copy of a document keeps the lines that it shares with that
    document. Cut down to its few own lines it would no longer resemble it, and a later
    removal of near-duplicates would leave these scraps in place.
    """
    gone = line_classes(docs).where(~F.col("kept") & (~F.col("short") | (F.col("n_texts") > SHORT_LINE_DOCUMENTS)))
    if spare_copies:
        gone = materialize(gone.select("doc_id", "text_hash", "line_no", "origin_doc_id"))
        pair = ["doc_id", "text_hash", "origin_doc_id"]
        gone = gone.join(near_copies(docs, gone.where("origin_doc_id <> doc_id").select(*pair).distinct()), pair, "left_anti")
    gone = gone.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("line_no").alias("_gone"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    changed = docs.join(gone, same, "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return changed.where(F.col("_gone").isNull() | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).select(*docs.columns)

"""Manifests, hard negatives and learned text quality, against plain Python and on odd rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftlens.llm import hard_negatives, manifest, text_quality
from tests.llm.conftest import PROSE


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """Root of a list of digests, and each one's path to it."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
        for k, i in enumerate(at):
            paths[k].append(("".join(runs[i // 16][: i % 16]), "".join(runs[i // 16][i % 16 + 1 :])))
            at[k] = i // 16
        digests = [sha("".join(run)) for run in runs]
    return digests[0], paths


def plain_manifest(rows):
    groups = {}
    for doc_id, text, source in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))
        groups.setdefault((source is not None, (source or "").encode()), []).append((doc_id is not None, doc_id or 0, leaf))
    groups = [sorted(groups[name]) for name in sorted(groups)]
    trees = [tree([leaf for _, _, leaf in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(doc_id if known else None), leaf, subroot, root, path + top)
        for group, (subroot, paths), top in zip(groups, trees, tops)
        for (known, doc_id, leaf), path in zip(group, paths)
    )


@pytest.mark.parametrize("digits", [1, 3])
def test_manifest_equals_plain_trees(spark, monkeypatch, digits):
    """Blocks of one level need several rounds where blocks of three need one."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    rows = [(i, f"text {i}", "big") for i in range(300)] + [(i, "é" * i, f"s{i}") for i in range(17)]
    rows += [(1, None, None), (1, "", None), (1, "", ""), (None, "x", "ü"), (None, None, "ü"), (5, "again", "Z"), (5, "again", "Z"), (6, "w " * 100_000, "Z")]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, source string, digest string, place int")
    built = manifest.build_manifest(table, ["doc_id", "source", "text"])
    folded = built.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in folded)
    assert got == plain_manifest(rows)
    assert all(r.folded == r.root for r in folded)
    assert manifest.build_manifest(table.limit(0), ["text"]).count() == 0


def test_a_changed_row_no_longer_leads_to_the_root(docs):
    rows = docs([(i, f"Text {i}") for i in range(40)])
    seen = manifest.row_digest([F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))])
    built = manifest.build_manifest(rows, ["text"], group="lang", carry={"seen": seen})
    broken = built.where(manifest.fold(F.col("seen"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [7]


def plain_negatives(rows):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    rows = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows})
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows)
        for positive in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -positive[0] <= 100 * -s[0] <= 90 * -positive[0]][:10]
            found += [(anchor, positive[1], k, s[1], -positive[0], -s[0]) for k, s in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(i, i % 4, [float(x) for x in random.normal(size=6)]) for i in range(400)]
    rows += [(1000 + i, i % 2, [0.5] * 6) for i in range(150)]  # one very common vector
    rows += [(2000 + i, i % 3, [0.0] * 6) for i in range(30)]  # scores of zero, as positives and as negatives
    rows += rows[:50] + [(3000, None, [1.0] * 6), (3001, 1, None), (3010, 1, [None] * 6), (3011, 1, [float("nan")] * 6), (3012, 1, [float("inf")] * 6)]
    rows += [(None, 1, [1.0] * 6), (3020, 9, [1.0] * 6), (3030, 2, [3e6] * 6)]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "vec_id long, label int, embedding array<double>, id string, score int")
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_quality_is_learned_without_bad_examples(docs, spark, odd_rows):
    words = PROSE.split()

    def text(i):
        own = " ".join(words[(i * k) % 31] + "s" * (k % 2) for k in range(3, 40))
        return own.upper() + "!! | ## " * 9 if i % 4 == 0 else own

    rows = [(i, text(i)) for i in range(100, 900)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100, 900)] + [(None, None), (4, 9)], "doc_id long, quality int")
    got = text_quality.quality_scores(docs(rows + odd_rows), labels.where("quality > 0")).collect()
    assert len(got) == len(rows + odd_rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    judged = [r.predicted == int(r.doc_id % 4 > 0) for r in got if r.held_out and r.doc_id and r.doc_id >= 100]
    assert len(judged) > 100 and np.mean(judged) >= 0.95
    assert {r.score for r in text_quality.quality_scores(docs(odd_rows), labels.limit(0)).collect()} == {0.5}
    assert text_quality.quality_scores(docs([]), labels).count() == 0


def test_prior_is_near_the_true_share_of_good_texts():
    random = np.random.default_rng(5)
    good = random.normal(0, 1, (4000, len(text_quality.FEATURES)))
    for share in (0.3, 0.8):
        mixed = random.normal(0, 1, (4000, len(text_quality.FEATURES))) + np.where(random.random((4000, 1)) < share, 0, 2)
        assert text_quality.learn(good, mixed).prior == pytest.approx(share, abs=0.07)

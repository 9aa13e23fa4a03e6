"""The whole way from raw documents to packed sequences, on documents built for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tru", "sel") for b in ("ra", "ne", "lo", "vi") for c in ("", "n", "st", "ck")]


def lines_of(seed, count=12):
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) for _ in range(14)) + "." for _ in range(count)]


def test_nothing_remains_of_copies_and_other_documents_stay_whole(spark, tmp_path):
    """Near copies differ from their original in some whole lines and share the others."""
    originals = {i: lines_of(i) for i in range(10, 30)}
    near = {100 + i: lines[:5] + [lines_of(i + 500, 1)[0]] + lines[6:] for i, lines in originals.items() if i < 20}
    passage = " ".join(lines_of(7, 5))  # over 50 words, in four otherwise different documents
    sharing = {i: lines_of(i, 6) + [passage] + lines_of(i + 900, 5) for i in range(200, 204)}
    leak = lines_of(3, 1)[0]
    own = {300: lines_of(300) + [leak], 301: lines_of(301)}
    texts = {i: "\n".join(v) for i, v in (originals | near | sharing | own).items()} | {400: "\n".join(originals[11]), 401: None, 402: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in originals], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r.doc_id: r.text for r in docs.where(F.length("text") > 0).collect()}
    assert set(left) == set(originals) | set(sharing) | {301}
    assert all(left[i] == texts[i] for i in [*originals, 200, 301])
    assert all(passage not in left[i] for i in (201, 202, 203))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} - {401, 402} == set(left)

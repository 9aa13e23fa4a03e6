"""Operators on whole documents, against plain Python and on odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from giftlens.llm import decontamination, language_model, near_duplicates, packing, personal_data, quality, sharding, toxicity
from tests.llm.conftest import PROSE

WORDS = PROSE.split()


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_near_duplicates_link_through_a_chain_and_keep_the_smallest(docs, odd_rows):
    near = " ".join(WORDS[:-1] + ["valleys"])
    far = " ".join(reversed(WORDS))
    got = by_id(near_duplicates.near_duplicate_groups(docs([(9, PROSE.upper()), (7, near), (8, far), (3, "too short"), (5, "too short"), (1, None), (2, "")])))
    assert {i: r.component_id for i, r in got.items()} == {9: 7, 7: 7, 8: 8, 3: 3, 5: 3, 1: 1, 2: 2}
    assert got[7].kept and not got[9].kept and got[1].n_shingles == 0 and got[3].n_shingles == 1
    odd = near_duplicates.near_duplicate_groups(docs(odd_rows)).collect()
    assert len(odd) == len(odd_rows)
    assert len(near_duplicates.drop_near_duplicates(docs(odd_rows)).collect()) == 7
    assert near_duplicates.near_duplicate_groups(docs([])).count() == 0


def test_long_lists_find_the_same_groups_as_pairs(docs, monkeypatch):
    rows = [(i, " ".join(WORDS[: 25 - i % 3] + [f"w{i // 3}"] * (i % 2))) for i in range(60)]
    pairs = by_id(near_duplicates.near_duplicate_groups(docs(rows)))
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 4)
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    assert by_id(near_duplicates.near_duplicate_groups(docs(rows))) == pairs


def test_benchmark_words_are_hit_inside_whole_windows_only(docs, spark, odd_rows):
    items = spark.createDataFrame([(1, " ".join(WORDS[:12])), (2, "Rainy, autumn"), (3, None), (4, "...")], "item_id long, text string")
    rows = [(1, PROSE), (2, " ".join(WORDS[:9])), (3, "x " + " ".join(WORDS[1:11]).upper() + " y"), (4, None)]
    got = by_id(decontamination.benchmark_hits(docs(rows), items))
    assert [(got[i].n_hit, got[i].n_items, got[i].contaminated) for i in (1, 2, 3, 4)] == [(14, 2, True), (0, 0, False), (10, 1, True), (0, 0, False)]
    assert got[1].items_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert {r.doc_id for r in decontamination.drop_contaminated(docs(rows), items).collect()} == {2, 4}
    assert decontamination.benchmark_hits(docs(odd_rows), items).count() == len(odd_rows)
    assert not any(r.contaminated for r in decontamination.benchmark_hits(docs(rows), items.limit(0)).collect())


# Invented addresses and numbers, made up for the test.
PERSONAL = [
    (1, "mail a.b@c.example.com.@d.example.org or 10.0.0.256 and 10.0.0.25"),
    (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (377) 555-0271."),
    (3, "1 2 3 " * 40 + "+12 34 +123456789012345678"),
    (4, None),
    (5, "é😀 x@y.example " * 300),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(p) < 256 for p in value.split("."))
        if kind == "card":
            doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_base_spans_of_personal_data_equal_plain_matching(docs):
    found = personal_data.find_personal_data(docs(PERSONAL))
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.span_list(found.base)).collect()}
    assert got == {i: ",".join(plain_spans(t)) for i, t in PERSONAL}
    assert personal_data.find_personal_data(docs([])).count() == 0


# Invented people, hosts and numbers, made up for the test.
def test_written_out_addresses_and_plain_phone_numbers_are_added(docs):
    known = [(i, f"{PROSE} on 2024-05-{i % 28 + 1:02} 10:30, write to user{i}@mail{i}.example.com or call +1 202 555 {1000 + i} from 10.0.{i % 256}.7 now") for i in range(400)]
    wide = "write to jo.doe (at) mail (dot) example (dot) com or call 202 555 0143 from 10[.]0[.]0[.]7 on 2024-05-06 10:30"
    found = personal_data.find_personal_data(docs([*known, (1000, wide), (1001, "nothing at example on 2024-05-06"), (1001, None)]))
    rows = found.select("doc_id", personal_data.span_list(found.base).alias("base"), personal_data.span_list(found.added).alias("added")).collect()
    added = {r.doc_id: [wide[int(s.split(":")[1]) : int(s.split(":")[2])] for s in r.added.split(",") if s] for r in rows}
    assert added.pop(1000) == ["jo.doe (at) mail (dot) example (dot) com", "10[.]0[.]0[.]7", "202 555 0143"]
    assert not any(added.values())
    assert {r.doc_id: r.base for r in rows if r.doc_id < 1000} == {i: ",".join(plain_spans(t)) for i, t in known}


def test_packing_returns_every_token_once_without_gaps(docs, odd_rows):
    from tokenizers import Tokenizer
    import os

    rows = packing.pack_documents(docs(odd_rows).coalesce(1), length=64).collect()
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    ids = sum((r.ids for r in sorted((r for r in rows if r.doc_id == 6), key=lambda r: r.piece)), [])
    assert ids == plain.encode(dict(odd_rows)[6], add_special_tokens=False).ids + [0]


def test_open_sequences_take_the_tightest_fit_and_close_the_fullest():
    packer = packing.OpenSequences(10, 2)
    assert [packer.place(n) for n in (6, 5, 4, 5, 7, 8, 9, 3)] == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0), (3, 0), (4, 0), (2, 7)]


def test_a_new_shard_only_takes_rows(docs, odd_rows):
    rows = sharding.shard_documents(docs([(i, "t" * i) for i in range(2000)] + [(None, None), (7, "again")]), 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows) and {r.shard for r in rows} == set(range(8))
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 180 < len(slots) < 320
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def plain_scores(texts, training):
    """log10 probabilities of token lists, by dictionaries: (word frequencies, suffix tree)."""
    runs = Counter(tuple(t[i : i + n]) for t in training for n in range(1, language_model.DEPTH + 2) for i in range(len(t) - n + 1))
    words = [c for r, c in runs.items() if len(r) == 1]
    size = sum(words) + len(words) + 1
    stays = {}

    def chance(run):
        if len(run) == 1:
            return (runs[run] + 1) / size
        before, context = chance(run[1:]), run[:-1]
        if context not in stays:
            after = {r: c for r, c in runs.items() if len(r) == len(run) and r[:-1] == context and c > 1}
            total, once = runs[context], runs[context] - sum(after.values())
            gain = sum(c * math.log(c / total / chance(r[1:])) for r, c in after.items())
            if once:
                gain += once * math.log(once / total / max(1 - sum(chance(r[1:]) for r in after), 1e-9))
            stays[context] = (total, once) if after and gain >= language_model.LEAST_GAIN else None
        if stays[context] is None:
            return before
        total, once = stays[context]
        prior = language_model.PRIOR_WEIGHT
        return ((runs[run] if runs[run] > 1 else 0) + (once + prior) * before) / (total + prior)

    def score(text, depth):
        return sum(math.log10(chance(tuple(text[max(0, i - depth) : i + 1]))) for i in range(len(text)))

    return [(score(t, 0), score(t, language_model.DEPTH)) for t in texts]


def test_language_model_equals_plain_suffix_tree_with_and_without_rare_runs(docs, odd_rows, monkeypatch):
    rows = [r for r in odd_rows if r[0] != 5] + [(i, f"n{i} " + " ".join(WORDS[i % 9 : i % 9 + 12]) + f" n{i % 7} fox") for i in range(10, 60)]
    tokens = [(t or "").encode().lower().split() + [b"\n"] for _, t in rows]
    training = [t for t, (i, _) in zip(tokens, rows) if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    known = {w for t in training for w in t}
    plain = plain_scores(tokens, training)
    want = sorted((str(i), len(t), sum(w in known for w in t), *map(pytest.approx, p)) for (i, _), t, p in zip(rows, tokens, plain) if i != 4)
    for frequent in (500_000, 10):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        got = language_model.score_documents(docs(rows)).where("doc_id is null or doc_id <> 4").collect()
        assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in got) == want
    assert language_model.score_documents(docs([])).count() == 0


def test_repeated_phrasing_scores_higher_than_its_words_do(docs):
    rows = [(i, " ".join([f"n{i}", *WORDS[i % 5 :], *reversed(WORDS[: i % 11])])) for i in range(300)]
    held = language_model.score_documents(docs(rows + [(1000, "word " * 50_000)])).where("held_out").collect()
    held = [r for r in held if r.doc_id < 300]
    assert len(held) > 20 and all(r.score > 0.6 * r.base_score for r in held)


# Insults for the test of the toxicity voters, made up.
def test_toxic_texts_score_higher_than_clean_ones(docs, spark, odd_rows):
    rows = [(i, PROSE + (" you stupid idiot, pathetic loser" if i % 4 == 0 else f" {i}")) for i in range(100, 300)] + odd_rows
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100, 300)] + [(None, None, None), (4, 1, 9)], "doc_id long, quality int, toxic int")
    got = toxicity.toxicity_scores(docs(rows), labels).collect()
    assert len(got) == len(rows)
    assert all(r.predicted == int((r.doc_id or 1) >= 100 and r.doc_id % 4 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    assert toxicity.drop_toxic(docs(rows), labels).count() == len(rows) - 50
    assert toxicity.toxicity_scores(docs(odd_rows), labels.limit(0)).count() == len(odd_rows)


def test_quality_counts_and_rules(docs, spark, odd_rows):
    text = "a b c d e f g h\n" * 2 + "x #"
    assert quality.statistics(text)[:5] == (18, 18, 1, 1, 16)
    rows = [(i, PROSE + " " + " ".join(f"w{i}{k}{'##' * (i % 3 == 0)}" for k in range(20))) for i in range(10, 310)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(10, 310)], "doc_id long, quality int")
    got = by_id(quality.judge_documents(docs(rows), labels))
    assert all(r.kept == (i % 3 > 0) and not r.base_failed for i, r in got.items())
    odd = quality.judge_documents(docs(odd_rows), labels.limit(0)).collect()
    assert [r.kept for r in odd if r.doc_id == 4] == [True, True] and not any(r.kept for r in odd if r.doc_id in (1, 2, 3, 5))

"""Quality of documents by a learned, readable list of threshold rules."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
# Labelled documents from which the rules are learned.
SAMPLE_ROWS = 20_000
MOST_RULES, MOST_CONDITIONS = 12, 4
LEAST_PRECISION = 0.8

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["symbol_share", "duplicate_line_share", "repeated_share", "distinct_share", "word_length", "upper_share", "digit_share", "exclamation_share", "line_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of ``WINDOW_WORDS`` words that occur twice or more."""
    count = len(words) - WINDOW_WORDS + 1
    if count < 2:
        return 0
    ids: dict[bytes, int] = {}
    number = np.fromiter((ids.setdefault(w, len(ids) + 1) for w in words), np.uint64, len(words))
    window = number[:count] * _FACTORS[0]
    for i in range(1, WINDOW_WORDS):
        window += number[i : i + count] * _FACTORS[i]
    order = np.argsort(window)
    same = np.diff(window[order]) == 0
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.insert(same, 0, False)]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + WINDOW_WORDS, 1)
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str | None) -> tuple:
    """Values of ``COUNTS`` and ``RATIOS`` for a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = sum(map(len, words)) - (len(raw) - len(text or ""))
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\r\x0b\f")]
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    duplicates, repeated = len(lines) - len(set(lines)), repeated_words(words)
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    each, every = max(1, n), max(1, chars)
    return (
        n, chars, symbols, duplicates, repeated,
        symbols / each, duplicates / max(1, len(lines)), repeated / each, len(set(words)) / each, chars / each,
        upper / every, digits / every, raw.count(b"!") / each, n / max(1, len(lines)),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every document of ``docs`` (doc_id, text)."""
    schema = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in RATIOS])
    made = F.pandas_udf(lambda texts: pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + RATIOS), schema)
    return docs.select("doc_id", made("text").alias("s")).select("doc_id", "s.*")


@dataclass
class Rule:
    """A document that meets all ``conditions`` (feature, at_least, threshold) is rejected."""

    conditions: list[tuple[str, bool, float]]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        met = np.ones(len(rows), bool)
        for feature, at_least, threshold in self.conditions:
            met &= (rows[feature] >= threshold if at_least else rows[feature] < threshold).to_numpy()
        return met

    def column(self) -> Column:
        met = F.lit(True)
        for feature, at_least, threshold in self.conditions:
            met = met & (F.col(feature) >= threshold if at_least else F.col(feature) < threshold)
        return met


def _grow(rows: pd.DataFrame, bad: np.ndarray, features: list[str]) -> Rule:
    """Add the condition with the best information gain until only bad rows are covered."""
    conditions: list[tuple[str, bool, float]] = []
    inside = np.ones(len(rows), bool)
    while len(conditions) < MOST_CONDITIONS and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best = (0.0, None, None)
        for feature in features:
            values = rows[feature].to_numpy()
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.02, 0.98, 33))):
                above = values >= threshold
                for at_least in (True, False):
                    left = inside & (above if at_least else ~above)
                    pl, nl = (left & bad).sum(), (left & ~bad).sum()
                    if pl:
                        gain = pl * (np.log2(pl / (pl + nl)) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = (gain, (feature, at_least, float(threshold)), left)
        if best[1] is None:
            break
        conditions.append(best[1])
        inside = best[2]
    return Rule(conditions)


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, int, int]:
    covered = rule.covers(rows)
    p, n = int((covered & bad).sum()), int((covered & ~bad).sum())
    return (p - n) / max(1, p + n), p, n


def learn_rules(rows: pd.DataFrame, features: list[str] = RATIOS) -> list[Rule]:
    """Ordered rules for the rows with quality 0, by sequential covering.

    Each rule is grown on two thirds of the rows still uncovered and pruned from its end on
    the rest. Learning stops at the first rule that isn't ``LEAST_PRECISION`` right there.
    """
    rules: list[Rule] = []
    rows = rows.sort_values("doc_id", kind="stable").reset_index(drop=True)
    while len(rules) < MOST_RULES and len(rows) > 10:
        bad = rows["quality"].to_numpy() == 0
        test = np.random.default_rng(len(rows)).random(len(rows)) < 1 / 3
        if not bad[~test].any():
            break
        rule = _grow(rows[~test], bad[~test], features)
        cuts = [Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)]
        if not cuts:
            break
        rule = max(cuts, key=lambda r: _worth(r, rows[test], bad[test])[0])
        _, p, n = _worth(rule, rows[test], bad[test])
        if p < 2 or p < LEAST_PRECISION * (p + n):
            break
        rules.append(rule)
        rows = rows[~rule.covers(rows)].reset_index(drop=True)
    return rules


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict on every document of ``docs`` (doc_id, text, any other columns).

    ``labels`` (doc_id, quality) teach the rules; up to ``SAMPLE_ROWS`` of them, chosen by a
    hash of the doc_id, are used. Returns doc_id, the counts, base_failed (too few words or too
    many repeated ones), rule (number of the first learned rule that rejects the document, or
    null) and kept. A null text has no words. Without labels only the base rules hold.
    """
    found = document_statistics(docs)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = document_statistics(docs.join(chosen.select("doc_id"), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    rules = learn_rules(sample.join(chosen, "doc_id").toPandas())
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(rule.column(), i).otherwise(number)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.select("doc_id", *COUNTS, failed.alias("base_failed"), number.alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )

"""Toxicity of texts, learned from many weak voters.

Word lists, word beginnings found in labelled texts and patterns vote on every text. A generative model of the votes estimates how
often each voter fires on toxic and on clean texts and which voters repeat each other; its
posterior then labels all texts for a linear classifier, which gives the scores.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.session import materialize

REJECT_AT = 0.7
ROUNDS = 50

# Insulting, abusive and threatening words by kind and language, as whole words.
VOTERS = {
    "people": "idiot idiots moron morons imbecile loser losers clown clowns fool fools jerk jerks creep creeps scum freak bastard "
    "bastards dumbass asshole assholes bitch bitches retard retards scumbag dimwit halfwit cretin lowlife parasite parasites vermin",
    "contempt": "stupid pathetic worthless disgusting useless brainless repulsive dumb idiotic moronic revolting despicable loathsome "
    "vile filthy braindead spineless",
    "waste": "trash garbage rubbish filth dirtbag swine dog-shit crap bullshit shit shithead",
    "profanity": "fuck fucking fucker fucked motherfucker cunt dickhead prick wanker twat slut whore douche douchebag",
    "threat": "kill hang shoot rape murder strangle",
    "german": "idiot idioten dumm dummkopf trottel arschloch wichser schlampe hurensohn abschaum versager widerlich ekelhaft wertlos "
    "scheiße scheisse drecksau missgeburt penner",
    "french": "idiote imbécile connard connasse salaud salope merde débile crétin ordure minable dégoûtant abruti raclure",
    "spanish": "idiota idiotas imbécil estúpido estúpida cabrón puta mierda basura asqueroso patético inútil escoria payaso maricón",
}
NAMES = [*VOTERS, "several", "frequent", "addressed", "marked", "marked once"]
STRONG = [name not in ("threat", "marked once") for name in NAMES]
# Word beginnings (in bytes) that labelled toxic texts hold far more often than others.
STEM_BYTES, MOST_STEMS, SAMPLE_ROWS = 5, 300, 50_000
LEAST_LIFT, LEAST_DEVIATIONS = 3.0, 4.0
_KIND: dict[bytes, int] = {}
for _bit, _words in enumerate(VOTERS.values()):
    for _word in _words.split():
        _KIND[_word.encode()] = _KIND.get(_word.encode(), 0) | 1 << _bit
_SPACES = bytes(32 if chr(c) not in "abcdefghijklmnopqrstuvwxyz0123456789-" and c < 128 else c for c in range(256))
_ADDRESSED = re.compile(rb"\b(?:you|your|u)\b[^.!?\n]{0,20}\b(?:are|re|r|all)?\b[^.!?\n]{0,20}$")


def _words(text: str | None) -> tuple[bytes, list[bytes]]:
    lowered = (text or "").lower().encode("utf-8", "surrogatepass")
    return lowered, lowered.translate(_SPACES).split()


def votes(text: str | None, stems: frozenset[bytes] = frozenset()) -> int:
    """Bits of the voters (``NAMES``) that fire on ``text``."""
    lowered, words = _words(text)
    hits = [w for w in words if w in _KIND]
    marked = sum(w[:STEM_BYTES] in stems for w in set(words)) if stems else 0
    bits = (marked > 1 and 150 * marked >= len(words)) << NAMES.index("marked")
    bits |= (marked == 1 and 50 >= len(words)) << NAMES.index("marked once")
    if not hits:
        return bits
    for word in hits:
        bits |= _KIND[word]
    insults = [w for w in hits if _KIND[w] != 1 << NAMES.index("threat")]
    bits |= (len(set(insults)) > 1) << NAMES.index("several")
    bits |= (len(insults) > 2) << NAMES.index("frequent")
    place = lowered.find(insults[0]) if insults else -1
    if place > 0 and _ADDRESSED.search(lowered[max(0, place - 60) : place]):
        bits |= 1 << NAMES.index("addressed")
    return bits


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(NAMES)) & 1).astype(float)


def label_model(fired: np.ndarray, label: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Probability that texts with each pattern of votes are toxic.

    ``label`` is 1, 0 or, without one, -1; annotators are a voter who may err, too.
    A voter that doesn't fire abstains, as no list covers every language; that none
    fires is a vote of its own. Expectation maximisation estimates each voter's rates.
    Voters whose errors go together share their weight.
    """
    silent = fired.sum(1) == 0
    voters = np.column_stack([fired, silent, label == 1, label == 0]).astype(float)
    seen = np.column_stack([np.ones((len(fired), fired.shape[1] + 1)), label >= 0, label >= 0])
    toxic = np.concatenate([np.where(STRONG, 0.4, 0.1), [0.1, 0.9, 0.1]])
    clean = np.concatenate([np.where(STRONG, 0.002, 0.05), [0.95, 0.05, 0.95]])
    prior = (count[label == 1].sum() + 1) / (count[label >= 0].sum() + 10)
    weight = np.ones(voters.shape[1])
    for step in range(ROUNDS):
        odds = voters * np.log(toxic / clean) * weight
        posterior = 1 / (1 + np.exp(-np.clip(odds.sum(1) + np.log(prior / (1 - prior)), -30, 30)))
        for rate, share, start in ((toxic, posterior, 0.1), (clean, 1 - posterior, 0.01)):
            total = (seen * (count * share)[:, None]).sum(0)
            rate[:] = np.clip(((voters * seen * (count * share)[:, None]).sum(0) + 2 * start) / (total + 2), 1e-5, 1 - 1e-5)
        if step == ROUNDS // 2:
            expected = posterior[:, None] * toxic + (1 - posterior)[:, None] * clean
            rest = (voters - expected) * seen * np.sqrt(count)[:, None]
            together = rest.T @ rest
            size = np.sqrt(np.maximum(np.diag(together), 0.002 * count.sum()))  # errors too rare to compare
            weight = 1 / np.maximum(1, (np.clip(together / np.outer(size, size), 0, 1) > 0.5).sum(1))
    return posterior


def linear_classifier(fired: np.ndarray, posterior: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Bias and weight of every voter: logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([np.ones(len(fired)), fired])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.05] * fired.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (count * (p - posterior)) + penalty @ weights
        curve = (x * (count * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        weights -= np.clip(np.linalg.solve(curve, gradient), -3, 3)
    return weights


def learn_stems(docs: DataFrame, labels: DataFrame) -> frozenset[bytes]:
    """Word beginnings that mark toxic texts, from up to ``SAMPLE_ROWS`` labelled documents."""
    chosen = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)

    def stems(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w[:STEM_BYTES].decode("latin-1") for w in _words(t)[1]}) for t in texts], dtype="object")

    found = docs.join(chosen, "doc_id").select("toxic", F.pandas_udf(stems, "array<string>")("text").alias("stems"))
    total = found.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not total["toxic"]:
        return frozenset()
    expected = F.col("all") * F.lit(total["toxic"] / total["all"])
    marks = (
        found.select("toxic", F.explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        .withColumn("deviations", (F.col("toxic") - expected) / F.sqrt(expected))
        .where((F.col("toxic") >= LEAST_LIFT * expected) & (F.col("deviations") >= LEAST_DEVIATIONS))
    )
    return frozenset(r.stem.encode("latin-1") for r in marks.orderBy(F.desc("deviations"), "stem").limit(MOST_STEMS).collect())


def fit(voted: DataFrame, labels: DataFrame) -> np.ndarray:
    """Classifier from the ``votes`` of documents (doc_id, votes) and ``labels`` (doc_id, toxic).

    All documents count, gathered by pattern of votes: at most 2^13 patterns with three
    label values reach the driver, however many documents there are.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counted = (
        voted.join(known, "doc_id", "left").groupBy("votes", F.coalesce("toxic", F.lit(-1)).alias("label")).count().toPandas()
    )
    if counted.empty:
        return np.array([-3.0] + [4.0] * len(NAMES))
    fired, count = _bits(counted["votes"].to_numpy()), counted["count"].to_numpy(float)
    return linear_classifier(fired, label_model(fired, counted["label"].to_numpy(), count), count)


def _voted(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    stems = learn_stems(docs, labels)
    vote = F.pandas_udf(lambda texts: pd.Series([votes(t, stems) for t in texts], dtype="int32"), "int")
    return docs.select(*columns, vote("text").alias("votes"))


def _score(weights: np.ndarray) -> Column:
    total = F.lit(float(weights[0]))
    for bit, weight in enumerate(weights[1:]):
        total = total + F.shiftright("votes", bit).bitwiseAND(F.lit(1)) * float(weight)
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``REJECT_AT`` on). Only
    the text enters a score: equal texts score alike, null and empty ones as texts without a
    vote. Labels of held-out rows, nulls and other values are not used.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    voted = materialize(_voted(docs, known, ["doc_id"]))
    weights = fit(voted, known)
    score = _score(weights)
    return voted.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= REJECT_AT).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents scored ``REJECT_AT`` or more, with all its columns."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    voted = _voted(docs, known, docs.columns)
    weights = fit(voted.select("doc_id", "votes"), known)
    return voted.where(_score(weights) < REJECT_AT).select(*docs.columns)

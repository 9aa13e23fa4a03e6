"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their own checks give the base spans, which always stay. Wider
patterns propose further spans: addresses with "at" and "dot" spelled out, phone numbers
without "+", card numbers in a row. Boosted trees score their format and context, and a
threshold calibrated on examples left out of the fit selects them. Nobody labels such
spans, so the trees learn from base spans rewritten in the same way where they stand, and
from strings that fail the checks, dates and other groups of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.common import let
from giftlens.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Documents from which the trees learn; all other documents are only scored.
SAMPLE_DOCUMENTS = 20_000
PRECISION = 0.98
BLOCK = 128

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive runs and the conditions on what stands before a match don't change what is
# found; they keep long runs of letters or digits from being read again from each place.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HOST = "[a-z0-9-]{1,63}"
WIDE = {
    "email": r"(?i)(?<![\w.-])[a-z0-9][a-z0-9._-]{0,63}+"
    rf"(?: at {_HOST}(?: dot {_HOST}){{1,8}}|(?: ?[(\[]at[)\]] ?|@){_HOST}(?:(?: ?[(\[]dot[)\]] ?|\.){_HOST}){{1,8}})",
    "ip": rf"(?<![0-9.])(?:{_OCTET}[(\[]\.[)\]]){{3}}{_OCTET}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9][ .-])(?:(?:\+|00)?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
}
# Groups of digits such as dates and times; those in a wide format are no examples.
DIGIT_GROUPS = r"(?<![0-9])[0-9]{1,4}(?:[ ./:-][0-9]{1,4}){1,5}(?![0-9])"

# What every match holds; most texts are passed over after a search for this alone.
HINTS = {
    "email": r"(?i)@|[(\[]at[)\]]| dot ",
    "ip": r"[0-9][(\[]?\.[)\]]?[0-9]",
    "card": r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
    "phone": r"[0-9][ ().-]*[0-9]",
}


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Array of (start, end, value) of a pattern's matches in ``text``, in code points.

    A text in which ``hint`` isn't found has none. A match starts after the gaps and
    matches before it. Their lengths are summed by
    blocks, so that a text with very many matches takes no quadratic time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(value: Column) -> Column:
        steps = F.transform(
            value["found"],
            lambda _, i: F.length(F.get(value["gaps"], i)) + F.when(i > 0, F.length(F.get(value["found"], i - 1))).otherwise(0),
        )
        return let(steps, lambda s: _spans(value["found"], s))

    def _spans(values: Column, steps: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
            lambda b: _total(F.slice(steps, b * BLOCK + 1, BLOCK)),
        )

        def span(v: Column, i: Column, sums: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            start = _total(F.slice(sums, 1, block)) + _total(F.slice(steps, block * BLOCK + 1, i % BLOCK + 1))
            return F.struct(start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value"))

        return let(blocks, lambda sums: F.transform(values, lambda v, i: span(v, i, sums)))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(hint)), let(F.struct(found.alias("found"), gaps.alias("gaps")), placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a right check digit."""
    doubled = F.transform(
        F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(d == "", 0).otherwise(F.try_to_number(d, F.lit("9")).cast("int")) * (1 + i % 2)
    )
    return _total(F.transform(doubled, lambda d: F.when(d > 9, d - 9).otherwise(d))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"))
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(kind: str, value: Column, before: Column, after: Column) -> Column:
    """Format of a span and what stands around it, as numbers."""
    length, digits = F.length(value), F.length(_digits(value))
    separators = F.length(F.regexp_replace(value, "[^ .()-]", ""))
    named = F.regexp_like(before, F.lit("(?i)(?:mail|phone|tel|call|fax|mobile|card|visa|address|host|contact|server)"))
    flags = [
        F.lit(KINDS.index(kind)),
        length,
        digits,
        separators,
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        value.startswith("+"),
        value.contains("@"),
        passes_luhn(value) if kind in ("card", "phone") else F.lit(False),
        F.regexp_like(before, F.lit("[0-9][ .-]?$")),
        F.regexp_like(after, F.lit("^[ .-]?[0-9]")),
        F.regexp_like(before, F.lit(r"\w$")),
        named,
    ]
    return F.array(*[f.cast("double") for f in flags])


def _rewritten(kind: str, value: Column) -> Column:
    """A span in the strict format as the wide one has it."""
    if kind == "email":
        return F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.", " (dot) ")
    if kind == "ip":
        return F.regexp_replace(value, r"\.", "[.]")
    return F.regexp_replace(value, r"^\+", "")


def _candidates(text: Column, kind: str, spans: Column, form: Callable[[str, Column], Column] = lambda _, value: value) -> Column:
    """``spans`` with the features of each, its value put into another ``form``."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _features(
                kind,
                form(kind, s["value"]),
                F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))),
                F.substring(text, s["end"] + 1, F.lit(4)),
            ).alias("features"),
        ),
    )


def _tree(node, features: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    low = F.get(features, F.lit(split.featureIndex())) <= float(split.threshold())
    return F.when(low, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def fit_selector(docs: DataFrame):
    """Rule (features -> boolean) that accepts a proposed span, or None without examples.

    Learns from about ``SAMPLE_DOCUMENTS`` documents, chosen by a hash. A fifth of the
    examples is left out of the fit; the lowest score at which ``PRECISION`` of these are
    real becomes the threshold.
    """
    share = max(1, docs.count()) // SAMPLE_DOCUMENTS + 1
    sample = docs.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(share)) == 0)).select("text")
    text, parts = F.col("text"), []

    def add(kind: str, spans: Column, real: Column, form: Callable[[str, Column], Column]) -> None:
        each = F.arrays_zip(_candidates(text, kind, spans, form).alias("span"), real.alias("real"))
        part = sample.select(F.explode(each).alias("e"))
        parts.append(part.select(F.col("e.span.features").alias("f"), F.col("e.real").cast("double").alias("label")))

    for kind in KINDS:
        spans = matches(text, STRICT[kind], HINTS[kind])
        add(kind, spans, F.transform(spans, lambda s: _valid(kind, s["value"])), _rewritten)
    groups = F.filter(matches(text, DIGIT_GROUPS, HINTS["phone"]), lambda s: ~F.regexp_like(s["value"], F.lit(f"^(?:{WIDE['phone']})$")))
    add("phone", groups, F.transform(groups, lambda s: F.lit(False)), lambda _, value: value)
    rows = reduce(DataFrame.union, parts)
    examples = materialize(rows.where("label is not null").select("f", array_to_vector("f").alias("features"), "label", F.pmod(F.xxhash64("f", F.monotonically_increasing_id()), F.lit(5)).alias("fold"))).coalesce(4)
    fit = examples.where("fold > 0")
    if fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(fit)

    def score(features: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in zip(model.treeWeights, model.trees):
            total = total + F.lit(float(weight)) * _tree(tree._java_obj.rootNode(), features)
        return total

    counts = examples.where("fold = 0").groupBy((F.floor(score(F.col("f")) * 100) / 100).alias("score")).agg(F.sum("label").alias("real"), F.count("*").alias("all"))
    threshold, real, every = None, 0.0, 0
    for row in counts.orderBy(F.desc("score")).collect():  # a hundredth of a bounded score range each
        real, every = real + row["real"], every + row["all"]
        if real >= PRECISION * every:
            threshold = row["score"]
    return None if threshold is None else (lambda features: score(features) >= threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, ``base`` and ``added``: structs with an array of (start, end) for each
    kind, in code points, end exclusive. Added spans touch no base span. A null text counts
    as empty and has no spans; repeated rows each get their result.
    """
    accepts = fit_selector(docs)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    base = F.struct(
        *[
            F.transform(
                F.filter(matches(F.col("text"), STRICT[kind], HINTS[kind]), lambda s: _valid(kind, s["value"])),
                lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
            ).alias(kind)
            for kind in KINDS
        ]
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    rows = rows.withColumn("base", base)
    if accepts is None:
        return rows.select("doc_id", "base", F.struct(*[none.alias(k) for k in KINDS]).alias("added"))
    taken = F.concat(*[F.col("base")[kind] for kind in KINDS])

    def new(kind: str) -> Column:
        wide = matches(F.col("text"), WIDE[kind], HINTS[kind])
        free = let(
            F.struct(wide.alias("wide"), taken.alias("taken")),
            lambda v: F.filter(
                v["wide"], lambda s: ~F.exists(v["taken"], lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            ),
        )
        return let(
            F.struct(free.alias("free"), F.col("text").alias("text")),
            lambda v: F.transform(
                F.filter(_candidates(v["text"], kind, v["free"]), lambda s: accepts(s["features"])),
                lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
            ),
        )

    return rows.select("doc_id", "base", F.struct(*[F.when(F.regexp_like("text", F.lit(HINTS[k])), new(k)).otherwise(none).alias(k) for k in KINDS]).alias("added"))


def span_list(spans: Column, more: Column | None = None) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    texts = []
    for kind in KINDS:
        own = spans[kind] if more is None else F.array_sort(F.concat(spans[kind], more[kind]))
        texts.append(F.transform(own, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])))
    return F.array_join(F.concat(*texts), ",")

"""What a token should sell for, from its collection, its traits and its own past sales.

The collection's median price sets the level. Each trait value moves it by a factor, learned from
how far past sales of tokens with that value lay from the median. The token itself counts as one
more trait. How far to trust these factors is tested on the latest past sales with
factors learned from older ones: where they'd have brought nothing, the median stands alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import ts_lit
from giftlens.operators.links import join_in_pieces
from giftlens.operators.scope import scoped_sales
from giftlens.plans.collections import exact_quantiles, lower_median
from giftlens.plans.metadata import latest_metadata, parse_traits
from giftlens.session import materialize
from giftlens.sources.schemas import EVENT_IDENTITY
from giftlens.sources.tables import Sources

RECENT_DAYS = 30
# A sale counts as at most this factor (in logarithms) above or below the median, whatever a mistyped price says.
MOST_OFF = 1.5
# A value seen in this many sales is trusted by half.
DOUBT = 20
PASSES, STEP = 3, 0.5
WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5]
# Factors must lower the error in the test by this share, or they are left out.
LEAST_GAIN = 0.01
TRAIT = ["collection_address", "trait_type", "value"]
SALE = [c for c in EVENT_IDENTITY if c != "type"]


def with_level(sales: DataFrame, past: DataFrame) -> DataFrame:
    """``sales`` with baseline_nano, the median price of their collection in ``past``, or of all of it."""
    overall = exact_quantiles(past, [], "price_nano", {"median": 0.5}).first()[0]
    levels = materialize(lower_median(past, ["collection_address"], "price_nano"))
    joined = sales.join(levels, "collection_address", "left")
    level = F.coalesce("median", F.lit(overall).cast("bigint"))
    return joined.select(*sales.columns, level.alias("baseline_nano")).where("baseline_nano is not null")


def _off() -> Column:
    return F.ln(F.col("price_nano") / F.col("baseline_nano"))


def trait_rows(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """(nft_id, collection_address, trait_type, value) of all tokens ever sold, themselves included as a value."""
    tokens = sales.select("nft_id", "collection_address").distinct()
    traits, _ = parse_traits(latest_metadata(snapshots.join(tokens, "nft_id", "left_semi")))
    named = traits.where("value is not null").select("nft_id", *TRAIT[1:]).distinct().join(tokens, "nft_id")
    return named.select("nft_id", *TRAIT).union(tokens.select("nft_id", "collection_address", F.lit(""), "nft_id"))


def learn_factors(past: DataFrame, traits: DataFrame) -> DataFrame:
    """(nft_id, factor) in logarithms for every token in ``traits``, from ``past`` sales with their baseline.

    Values that occur together share what they explain: each pass gives every value half of what
    the passes before left unexplained.
    """
    off = F.greatest(F.lit(-MOST_OFF), F.least(F.lit(MOST_OFF), _off()))
    sold = past.groupBy("nft_id").agg(F.count("*").alias("n"), F.sum(off).alias("off"))
    tokens = traits.select("nft_id").distinct().join(sold, "nft_id", "left")
    tokens = materialize(tokens.select("nft_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("off", F.lit(0.0)).alias("off"), F.lit(0.0).alias("factor")))
    for _ in range(PASSES):
        left = F.col("off") - F.col("n") * F.col("factor")
        values = traits.join(tokens, "nft_id").groupBy(*TRAIT).agg((F.sum(left) / (F.sum("n") + DOUBT)).alias("more"))
        more = join_in_pieces(traits, values, TRAIT, ["nft_id"]).groupBy("nft_id").agg(F.sum("more").alias("more"))
        tokens = materialize(tokens.join(more, "nft_id").select("nft_id", "n", "off", (F.col("factor") + STEP * F.col("more")).alias("factor")))
    return tokens.select("nft_id", "factor")


def _with_factor(sales: DataFrame, factors: DataFrame) -> DataFrame:
    joined = join_in_pieces(sales, factors, ["nft_id"], ["tx_hash", "block_time"], "left")
    return joined.withColumn("factor", F.coalesce("factor", F.lit(0.0)))


def choose_weight(past: DataFrame, traits: DataFrame, cutoff: dt.datetime) -> float:
    """The weight of the factors that would have priced the last ``RECENT_DAYS`` before ``cutoff`` best."""
    split = ts_lit(cutoff - dt.timedelta(days=RECENT_DAYS))
    older = past.where(F.col("block_time") < split)
    factors = learn_factors(with_level(older, older), traits)
    test = _with_factor(with_level(past.where(F.col("block_time") >= split), older), factors)
    tried = test.select(F.explode(F.array(*map(F.lit, WEIGHTS))).alias("weight"), "factor", _off().alias("off"))
    errors = tried.select("weight", F.abs(F.col("off") - F.col("weight") * F.col("factor")).alias("error"))
    found = {r["weight"]: r["median"] for r in lower_median(errors, ["weight"], "error").collect()}
    best = min(found, key=lambda w: (found[w], w), default=0.0)
    return best if found and found[best] < (1 - LEAST_GAIN) * found[0.0] else 0.0


def price_estimates_mart(events, collections, snapshots, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    cutoff = dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=RECENT_DAYS)
    sales = materialize(scoped_sales(events, collections, None, clean).where("price_nano > 0").select(*SALE))
    past, recent = sales.where(F.col("block_time") < ts_lit(cutoff)), sales.where(F.col("block_time") >= ts_lit(cutoff))
    traits = materialize(trait_rows(snapshots, sales))
    weight = choose_weight(past, traits, cutoff)
    priced = with_level(recent, past)
    if weight:
        priced = _with_factor(priced, learn_factors(with_level(past, past), traits))
    else:
        priced = priced.withColumn("factor", F.lit(0.0))
    return priced.select(*SALE, "baseline_nano", (F.col("baseline_nano") * F.exp(weight * F.col("factor"))).alias("estimate_nano"))


def token_price_estimates(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Estimated price beside the paid one for every sale of the last 30 days, from earlier prices only."""
    s = Sources(spark, root)
    return price_estimates_mart(s.nft_events, s.gift_collections, s.nft_metadata, as_of)

"""Mint-to-sale funnel marts and the per-token table behind them.

A token's mint time and first sale come from one aggregation keyed by
(collection, token) with conditional minima; minima ignore copies, so these
marts skip the event de-duplication pass entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import bucketize, count_if, date_lit, pct, week_start
from giftlens.operators.scope import clean_scoped, scoped_kinds
from giftlens.sources.tables import Sources

TOKEN = ["collection_address", "nft_id"]


def token_milestones(events, collections) -> DataFrame:
    """(collection, token, mint_time, first_sale) over in-scope mints and sales."""
    rows = scoped_kinds(events, collections, ("mint", "sale"), None, clean=True)
    return rows.groupBy(*TOKEN).agg(
        F.min(F.when(F.col("type") == "mint", F.col("block_time"))).alias("mint_time"),
        F.min(F.when(F.col("type") == "sale", F.col("block_time"))).alias("first_sale"),
    )


def _within(days: int):
    return F.col("first_sale") <= F.col("mint_time") + F.expr(f"INTERVAL {days} DAYS")


def weekly_cohorts(tokens: DataFrame, start) -> DataFrame:
    minted = tokens.where(F.col("mint_time").isNotNull()).withColumn("week", week_start("mint_time"))
    minted = minted.where(F.col("week") >= date_lit(start))
    nft = F.col("nft_id")
    counts = minted.groupBy("week").agg(
        F.countDistinct(nft).alias("total_minted"),
        F.countDistinct(F.when(F.col("first_sale").isNotNull(), nft)).alias("ever_traded"),
        F.countDistinct(F.when(_within(7), nft)).alias("traded_within_7d"),
        F.countDistinct(F.when(_within(30), nft)).alias("traded_within_30d"),
    )
    return counts.select(
        "week",
        "total_minted",
        "ever_traded",
        pct(F.col("ever_traded"), F.col("total_minted")).alias("pct_ever_traded"),
        "traded_within_7d",
        pct(F.col("traded_within_7d"), F.col("total_minted")).alias("pct_7d_flip"),
        "traded_within_30d",
        pct(F.col("traded_within_30d"), F.col("total_minted")).alias("pct_30d_flip"),
    )


def conversion_funnel_mart(events, collections, start=C.DEFAULT_START) -> DataFrame:
    cohorts = weekly_cohorts(token_milestones(events, collections), start)
    sentiment = bucketize([(F.col("pct_7d_flip") > cut, label) for cut, label in C.SENTIMENT_CUTS], C.SENTIMENT_DEFAULT)
    return cohorts.withColumn("market_sentiment", sentiment)


def conversion_funnel(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Weekly mint cohorts: share of tokens ever sold and sold within 7 / 30 days, with sentiment."""
    s = Sources(spark, root)
    return conversion_funnel_mart(s.nft_events, s.gift_collections, start_date)


def funnel_plain(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Older funnel: weekly cohort counts and percentages without the sentiment label."""
    s = Sources(spark, root)
    return weekly_cohorts(token_milestones(s.nft_events, s.gift_collections), start_date)


def funnel_by_token_mart(events, collections, start=C.DEFAULT_START, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    rows = scoped_kinds(events, collections, ("mint", "sale"), None, clean=True)
    mints = (
        rows.where(F.col("type") == "mint").groupBy(*TOKEN).agg(F.min("block_time").alias("mint_time"))
    )
    # Sales meet their token's mint time through a join on the token, which
    # adaptive execution splits when one token carries a large share of sales;
    # the sales are first reduced to distinct (token, time) pairs.
    sales = rows.where(F.col("type") == "sale").select(*TOKEN, F.col("block_time").alias("sale_time")).distinct()
    after = sales.join(mints, TOKEN).where(F.col("sale_time") >= F.col("mint_time"))
    first = after.groupBy(*TOKEN).agg(F.min("sale_time").alias("first_sale"))
    tokens = mints.join(first, TOKEN, "left")
    cohorts = tokens.withColumn("week", week_start("mint_time")).where(F.col("week") >= date_lit(start))
    counts = cohorts.groupBy("week").agg(
        F.count(F.lit(1)).alias("total_minted"),
        count_if(F.col("first_sale").isNotNull()).alias("ever_traded"),
        count_if(_within(7)).alias("traded_within_7d"),
        count_if(_within(30)).alias("traded_within_30d"),
    )
    as_of_d = date_lit(as_of)
    return counts.select(
        "week",
        "total_minted",
        "ever_traded",
        "traded_within_7d",
        "traded_within_30d",
        pct(F.col("traded_within_7d"), F.col("total_minted")).alias("pct_7d_flip"),
        pct(F.col("traded_within_30d"), F.col("total_minted")).alias("pct_30d_flip"),
        (F.date_add("week", 14) <= as_of_d).alias("cohort_complete_7d"),
        (F.date_add("week", 37) <= as_of_d).alias("cohort_complete_30d"),
    )


def funnel_by_token(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, as_of: dt.date = C.DEFAULT_AS_OF
) -> DataFrame:
    """Funnel over (collection, token) pairs, first sale at or after mint, with completeness flags."""
    s = Sources(spark, root)
    return funnel_by_token_mart(s.nft_events, s.gift_collections, start_date, as_of)


def first_sale_frame(events, collections, clean=False) -> DataFrame:
    rows = clean_scoped(events.where(F.col("type").isin("mint", "sale")), collections, clean)
    sale = F.col("type") == "sale"
    per = rows.groupBy(*TOKEN).agg(
        F.min(F.when(F.col("type") == "mint", F.col("block_time"))).alias("mint_time"),
        F.min(F.when(sale, F.col("block_time"))).alias("first_sale"),
        count_if(sale).alias("sales"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("mint_time"), F.col("first_sale"))
    return per.withColumn("days_to_first_sale", micros.cast("double") / F.lit(86_400_000_000.0))


def first_sale_per_token(spark: SparkSession, root: str) -> DataFrame:
    """Per token: mint time, first sale, days between them and number of sales."""
    s = Sources(spark, root)
    return first_sale_frame(s.nft_events, s.gift_collections)


def event_order_audit_mart(events, collections, clean=False) -> DataFrame:
    rows = clean_scoped(events.where(F.col("type").isin("mint", "sale")), collections, clean)
    sale = F.col("type") == "sale"
    per_token = rows.groupBy(*TOKEN).agg(
        F.min(F.when(F.col("type") == "mint", F.col("block_time"))).alias("mint_time"),
        F.min(F.when(sale, F.col("block_time"))).alias("first_sale"),
        count_if(sale & F.col("owner_address").isNull()).alias("nb"),
        count_if(sale & F.col("prev_owner").isNull()).alias("ns"),
        count_if(sale & F.col("price_nano").isNull()).alias("np"),
    )
    sold = per_token.where(F.col("first_sale").isNotNull())
    return sold.groupBy("collection_address").agg(
        F.countDistinct("nft_id").alias("tokens_sold"),
        F.countDistinct(F.when(F.col("first_sale") < F.col("mint_time"), F.col("nft_id"))).alias("sold_before_mint"),
        F.countDistinct(F.when(F.col("mint_time").isNull(), F.col("nft_id"))).alias("sold_without_mint"),
        F.sum("nb").cast("bigint").alias("sales_null_buyer"),
        F.sum("ns").cast("bigint").alias("sales_null_seller"),
        F.sum("np").cast("bigint").alias("sales_null_price"),
    )


def event_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: tokens sold before their mint or without one, and sales with missing parties."""
    s = Sources(spark, root)
    return event_order_audit_mart(s.nft_events, s.gift_collections)

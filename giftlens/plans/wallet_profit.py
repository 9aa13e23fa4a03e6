"""What each wallet spent, earned and made on resold tokens, and what it holds now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import coin, count_if, date_lit, days_before
from giftlens.operators.asof import quoted_rates
from giftlens.operators.lookback import latest_before
from giftlens.operators.scope import clean_scoped, of_type
from giftlens.plans.collections import lower_median, owner_changes, owners_from_changes
from giftlens.sources.tables import Sources

TOKEN = ["wallet", "collection_address", "nft_id"]
VALUE_DAYS = 30


def costed_sales(sales: DataFrame) -> DataFrame:
    """(wallet, price_nano, cost_nano) per sale: the seller's latest purchase price of the token before the sale."""
    columns = ["collection_address", "nft_id", "block_time", "price_nano"]
    sold = sales.where("prev_owner is not null").select(F.col("prev_owner").alias("wallet"), *columns)
    bought = sales.where("owner_address is not null").select(F.col("owner_address").alias("wallet"), *columns)
    return latest_before(sold, bought, TOKEN, "block_time", F.col("price_nano")).select("wallet", "price_nano", F.col("found.value").alias("cost_nano"))


def wallet_profit_mart(events, collections, rates, as_of=C.DEFAULT_AS_OF, clean=False) -> DataFrame:
    scoped = clean_scoped(events, collections, clean)
    sales = of_type(scoped, "sale")
    recent = sales.where(F.col("price_nano").isNotNull() & (F.col("block_time") >= days_before(as_of, VALUE_DAYS)))
    owned = owners_from_changes(owner_changes(scoped)).where("owner_address is not null")
    # One row per wallet and collection: a value is joined to far fewer rows than there are tokens.
    held = owned.groupBy(F.col("owner_address").alias("wallet"), "collection_address").agg(F.count("*").alias("tokens"))
    valued = held.join(lower_median(recent, ["collection_address"], "price_nano"), "collection_address", "left")
    price, cost = F.col("price_nano"), F.col("cost_nano")
    parts = [
        sales.where("owner_address is not null").groupBy(F.col("owner_address").alias("wallet")).agg(F.sum(price).alias("spent_nano")),
        costed_sales(sales).groupBy("wallet").agg(
            F.sum(price).alias("received_nano"),
            count_if(price.isNotNull() & cost.isNotNull()).alias("resales"),
            F.sum(price - cost).alias("realised_nano"),
        ),
        valued.groupBy("wallet").agg(F.sum("tokens").alias("tokens_held"), F.sum(F.col("tokens") * F.col("median")).alias("holdings_nano")),
    ]
    names = ["spent_nano", "received_nano", "resales", "realised_nano", "tokens_held", "holdings_nano"]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = every.groupBy("wallet").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    quotes = quoted_rates(rates.where((F.col("currency") == "CNY") & (F.col("rate_day") <= date_lit(as_of))))
    rate = quotes.agg(F.max_by("rate", "rate_day")).scalar()
    return totals.select("wallet", *names, (coin("holdings_nano") * rate).alias("holdings_cny"))


def wallet_profit(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Spent and received coins, profit on resold tokens and the value of current tokens per wallet."""
    s = Sources(spark, root)
    return wallet_profit_mart(s.nft_events, s.gift_collections, s.coin_rates, as_of)

"""Tokens sold from one wallet to another and back, whose volume says little about demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.columns import coin, count_if, day_of
from giftlens.operators.lookback import latest_before
from giftlens.operators.scope import scoped_sales
from giftlens.session import materialize, new_run_dir
from giftlens.sources.tables import Sources

WINDOW_DAYS = 7
COLUMNS = ["tx_hash", "block_time", "collection_address", "nft_id", "seller", "buyer", "price_nano"]


def suspects_mart(events, collections, window_days: int = WINDOW_DAYS, clean=False) -> DataFrame:
    """Sales that open or close a round trip: A sells to B, and B back to A at most ``window_days`` later.

    A sale belongs to a trip if the nearest sale in the other direction, before or after it, is
    close enough. So each sale looks up two others, and a token that goes to and fro a
    thousand times makes no pairs of all its sales.
    """
    sales = scoped_sales(events, collections, None, clean).select(
        *COLUMNS[:4], F.col("prev_owner").alias("seller"), F.col("owner_address").alias("buyer"), "price_nano"
    )
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("block_time"))
    # Used four times below.
    sales = materialize(sales.where("seller <> buyer").withColumns({"at": micros, "until": -micros}))
    token = ["collection_address", "nft_id", "seller", "buyer"]
    back = sales.select(*token[:2], F.col("buyer").alias("seller"), F.col("seller").alias("buyer"), "at", "until")
    last = latest_before(sales, back, token, "at", F.lit(0)).withColumnRenamed("found", "last")
    both = latest_before(last, back, token, "until", F.lit(0)).withColumnRenamed("found", "next")
    window = window_days * 24 * 3_600_000_000
    opens = F.coalesce(F.col("until") - F.col("next.until") <= window, F.lit(False))
    closes = F.coalesce(F.col("at") - F.col("last.at") <= window, F.lit(False))
    return both.where(opens | closes).select(*COLUMNS, opens.alias("opens"), closes.alias("closes"))


def suspect_days(suspects: DataFrame) -> DataFrame:
    """Suspect sales and their value per day, to take off the daily series."""
    return suspects.groupBy(day_of("block_time").alias("day")).agg(
        F.count("*").alias("suspect_sales"), F.coalesce(coin(F.sum("price_nano")), F.lit(0.0)).alias("suspect_coin")
    )


def suspect_wallets(suspects: DataFrame) -> DataFrame:
    """Suspect buys and sells per wallet, to take off the leaderboards."""
    sides = suspects.select(F.col("buyer").alias("wallet"), F.lit(True).alias("buys")).union(suspects.select("seller", F.lit(False)))
    return sides.groupBy("wallet").agg(count_if(F.col("buys")).alias("suspect_buys"), count_if(~F.col("buys")).alias("suspect_sells"))


def wash_trade_suspects(spark: SparkSession, root: str, window_days: int = WINDOW_DAYS, path: str | None = None) -> DataFrame:
    """Sales in round trips between two wallets; their sums per day and wallet are written below ``path``."""
    s = Sources(spark, root)
    path = path or new_run_dir(spark, "wash_trade_suspects")
    suspects = materialize(suspects_mart(s.nft_events, s.gift_collections, window_days))
    suspect_days(suspects).write.parquet(f"{path}/days")
    suspect_wallets(suspects).write.parquet(f"{path}/wallets")
    return suspects

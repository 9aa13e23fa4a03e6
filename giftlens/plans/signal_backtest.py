"""How prices moved in the week after each kind of signal of the anomaly monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import count_if, day_of
from giftlens.operators.scope import scoped_sales
from giftlens.plans.collections import lower_median
from giftlens.plans.daily import volume_anomaly_mart
from giftlens.session import materialize
from giftlens.sources.tables import Sources

WEEK = 7


def weekly_medians(sales: DataFrame) -> DataFrame:
    """(collection_address, day, median): median price over the seven days that end with ``day``."""
    priced = sales.where("price_nano > 0").select("collection_address", "price_nano", day_of("block_time").alias("sold"))
    days = priced.select("collection_address", "price_nano", F.explode(F.expr(f"sequence(sold, date_add(sold, {WEEK - 1}))")).alias("day"))
    return lower_median(days, ["collection_address", "day"], "price_nano")


def signal_backtest_mart(events, collections, start=C.DEFAULT_START, clean=False) -> DataFrame:
    """Days, mean price move and its direction per signal.

    The seven days after a day are the seven days that end a week later, so one table of
    medians gives both sides of every comparison.
    """
    sales = materialize(scoped_sales(events, collections, start, clean))
    signals = volume_anomaly_mart(sales, collections, start, days=0, clean=True).select(F.col("trade_date").alias("day"), "signal_type")
    medians = materialize(weekly_medians(sales))
    after = medians.select("collection_address", F.date_sub("day", WEEK).alias("day"), F.col("median").alias("after"))
    ratios = medians.join(after, ["collection_address", "day"]).select("day", (F.col("after") / F.col("median")).alias("ratio"))
    last = sales.agg(F.max(day_of("block_time"))).scalar()
    moves = lower_median(ratios, ["day"], "ratio").join(signals, "day").where(F.col("day") <= F.date_sub(last, WEEK))
    return moves.groupBy("signal_type").agg(
        F.count("*").alias("days"),
        F.avg("median").alias("mean_ratio"),
        count_if(F.col("median") > 1).alias("up_days"),
        count_if(F.col("median") < 1).alias("down_days"),
    )


def signal_backtest(spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START) -> DataFrame:
    """Whether the monitor's signals came before rising or falling prices."""
    s = Sources(spark, root)
    return signal_backtest_mart(s.nft_events, s.gift_collections, start_date)

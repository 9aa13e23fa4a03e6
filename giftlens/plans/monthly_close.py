"""Monthly figures per collection, as known when the month closed and as known today.

Late deliveries change months that were reported already. Each sale carries the moment of its first
delivery, so the figures at close can be rebuilt at any time. A run stores the months of its
period beside those of earlier runs, and readers take each month from the latest run that
covered it: other months stay untouched, and a run that stops midway changes nothing.

Layout below a folder of closes:
    figures/run=<id>/   the rows of one run
    months/             which run holds a month, written last
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens import config as C
from giftlens.functions.columns import coin, count_if, ts_lit
from giftlens.operators.scope import scoped_sales
from giftlens.session import new_run_dir
from giftlens.sources.tables import Sources, read_or_none

DEFAULT_END = dt.datetime(2026, 1, 1)
# A month closes this long after its end, the feed's longest regular delay.
CLOSE_HOURS = 24
FIGURES = (
    "month date, collection_address string, trades bigint, buyers bigint, volume_coin double, "
    "trades_at_close bigint, buyers_at_close bigint, volume_coin_at_close double"
)
MONTHS = "month date, number bigint, run string"


def monthly_figures(events, collections, start=C.DEFAULT_START, end=DEFAULT_END, clean=False) -> DataFrame:
    """Figures of the months of ``start`` <= block_time < ``end``; a month cut by the period counts its part inside."""
    sales = scoped_sales(events.where(F.col("block_time") < ts_lit(end)), collections, start, clean)
    month = F.trunc("block_time", "month")
    closes = F.add_months(month, 1).cast("timestamp_ntz") + F.expr(f"interval {CLOSE_HOURS} hours")
    known = F.coalesce(F.col("ingested_at") < closes, F.lit(False))

    def volume(price):
        return F.coalesce(coin(F.sum(price)), F.lit(0.0))

    return sales.groupBy(month.alias("month"), "collection_address").agg(
        F.count("*").alias("trades"),
        F.countDistinct("owner_address").alias("buyers"),
        volume(F.col("price_nano")).alias("volume_coin"),
        count_if(known).alias("trades_at_close"),
        F.countDistinct(F.when(known, F.col("owner_address"))).alias("buyers_at_close"),
        volume(F.when(known, F.col("price_nano"))).alias("volume_coin_at_close"),
    )


def whole_months(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """First days of the months that lie inside the period completely."""
    found, month = [], dt.datetime(start.year, start.month, 1)
    while (after := dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)) <= end:
        if month >= start:
            found.append(month.date())
        month = after
    return found


def _stored_months(spark: SparkSession, path: str) -> DataFrame:
    stored = read_or_none(spark, f"{path}/months", MONTHS)
    return spark.createDataFrame([], MONTHS) if stored is None else stored


def store_months(spark: SparkSession, figures: DataFrame, path: str, months: list[dt.date]) -> None:
    """Replace the stored figures of ``months`` below ``path``, also by nothing, and of no other month."""
    if not months:
        return
    number, run = (_stored_months(spark, path).agg(F.max("number")).first()[0] or 0) + 1, uuid.uuid4().hex
    figures.where(F.col("month").isin(months)).write.parquet(f"{path}/figures/run={run}")
    spark.createDataFrame([(m, number, run) for m in months], MONTHS).coalesce(1).write.mode("append").parquet(f"{path}/months")


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Current figures of every month stored below ``path``."""
    figures = read_or_none(spark, f"{path}/figures", f"{FIGURES}, run string")
    if figures is None:
        return spark.createDataFrame([], FIGURES)
    latest = _stored_months(spark, path).groupBy("month").agg(F.max_by("run", "number").alias("run"))
    return figures.join(latest, ["month", "run"], "left_semi").drop("run")


def monthly_close(
    spark: SparkSession, root: str, start_date: dt.datetime = C.DEFAULT_START, end_date: dt.datetime = DEFAULT_END, state: str | None = None
) -> DataFrame:
    """Closed months of the period per collection, stored below ``state`` in place of their earlier figures.

    Months that the period cuts aren't closed again: their stored figures stay.
    """
    s = Sources(spark, root)
    state = state or new_run_dir(spark, "monthly_close")
    months = whole_months(start_date, end_date)
    store_months(spark, monthly_figures(s.nft_events, s.gift_collections, start_date, end_date), state, months)
    return read_months(spark, state).where(F.col("month").isin(months))

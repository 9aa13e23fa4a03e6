"""Wallet positions and top-N concentration without global sorts.

Buys and sells are unioned as tagged rows and aggregated once per wallet (no
full outer join, so a null buyer stays its own group and never meets a seller).
Top-N shares are computed from a histogram of position values: each distinct
value carries its wallet count, and a cumulative count over the histogram in
descending order says how many of its wallets fall inside the first N. The
histogram has one row per distinct value, far fewer than wallets, so the only
ordered window runs over a small table, and no task ever sorts all wallets of
a hot collection. The size is bounded by the data: k distinct positive integer
holdings add up to at least 1 + 2 + ... + k, so k <= sqrt(2 x tokens held)
(about 141,000 rows for ten billion tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def buy_sell_rows(sales: DataFrame, *keep: str) -> DataFrame:
    """(wallet, is_buy, *keep): a buy row per sale for its buyer, a sell row for its seller.

    Null buyers stay (one null wallet); null sellers are dropped.
    """
    buys = sales.select(F.col("owner_address").alias("wallet"), F.lit(True).alias("is_buy"), *keep)
    sells = sales.where(F.col("prev_owner").isNotNull()).select(
        F.col("prev_owner").alias("wallet"), F.lit(False).alias("is_buy"), *keep
    )
    return buys.unionByName(sells)


def net_positions(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(*by, wallet, buys, sells, net_holdings) for every wallet that bought or sold."""
    by = by or []
    rows = buy_sell_rows(sales, *by)
    grouped = rows.groupBy(*by, "wallet").agg(
        F.sum(F.when(F.col("is_buy"), 1).otherwise(0)).cast("bigint").alias("buys"),
        F.sum(F.when(F.col("is_buy"), 0).otherwise(1)).cast("bigint").alias("sells"),
    )
    return grouped.withColumn("net_holdings", F.col("buys") - F.col("sells"))


def value_histogram(positions: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """(*by, value, wallets): how many wallets hold each value."""
    by = by or []
    return positions.groupBy(*by, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("wallets"))


def top_n_totals(hist: DataFrame, cuts: list[int], by: list[str] | None = None) -> DataFrame:
    """(*by, top{N}_holdings, top{N}_wallets for each N, holdings, wallets).

    The first N wallets by value (ties in any order) hold ``sum(value x taken)``
    where ``taken`` is the part of a value's wallets left within N after all
    larger values.
    """
    by = by or []
    spec = Window.partitionBy(*by) if by else Window
    before = F.coalesce(
        F.sum("wallets").over(spec.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranked = hist.withColumn("_before", before)
    aggs = []
    for n in cuts:
        taken = F.greatest(F.lit(0), F.least(F.col("wallets"), F.lit(n) - F.col("_before")))
        aggs.append(F.sum(taken * F.col("value")).cast("bigint").alias(f"top{n}_holdings"))
        aggs.append(F.sum(taken).cast("bigint").alias(f"top{n}_wallets"))
    aggs.append(F.sum(F.col("wallets") * F.col("value")).cast("bigint").alias("holdings"))
    aggs.append(F.sum("wallets").cast("bigint").alias("wallets"))
    return ranked.groupBy(*by).agg(*aggs)


def gini_from_histogram(hist: DataFrame) -> DataFrame:
    """One row (wallets, total_holdings, gini) from a value histogram.

    Uses sum_{i,j} |x_i - x_j| = 2 sum_i (2i - n - 1) x_(i) over ascending ranks;
    the wallets of one value occupy consecutive ranks, so each histogram row
    contributes value x (2 c b + c (c + 1) - c (n + 1)), with c its wallets and
    b the wallets of smaller values.
    """
    asc = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_below", F.coalesce(F.sum("wallets").over(asc), F.lit(0)))
    n = F.sum("wallets").over(Window.partitionBy())
    weighted = ranked.withColumn("_n", n).select(
        "value",
        "wallets",
        (
            F.col("value").cast("double")
            * (
                2.0 * F.col("wallets") * F.col("_below")
                + F.col("wallets") * (F.col("wallets") + 1)
                - F.col("wallets") * (F.col("_n") + 1)
            )
        ).alias("_part"),
    )
    totals = weighted.agg(
        F.coalesce(F.sum("wallets"), F.lit(0)).cast("bigint").alias("wallets"),
        F.sum(F.col("wallets") * F.col("value")).cast("bigint").alias("total_holdings"),
        F.sum("_part").alias("_pairs"),
    )
    return totals.select(
        "wallets",
        "total_holdings",
        F.when(F.col("wallets") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_pairs") / (F.col("wallets") * F.col("total_holdings").cast("double")))
        .alias("gini"),
    )

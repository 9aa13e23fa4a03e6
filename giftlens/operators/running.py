"""Running totals within groups of any size.

A cumulative window per group would put a large group into one task. Here rows are laid out in
ranges of (group, order), each range sums up its own rows, and a small table with one
row per range and group says what the ranges before it hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize


def running_totals(rows: DataFrame, by: list[str], order: str, values: list[str]) -> DataFrame:
    """``rows`` with ``<value>_before`` for each of ``values``: its sum over the rows of the group with a smaller ``order``.

    ``order`` is unique within a group. ``by`` and ``order`` have no nulls.
    """
    # Stored once: sums within and before the ranges must see the same ranges.
    laid = materialize(rows.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    own = Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("_range", *by).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    starts = sums.select("_range", *by, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    local = laid.select("*", *[F.coalesce(F.sum(v).over(own), F.lit(0)).alias(f"{v}_before") for v in values])
    return local.join(starts, ["_range", *by]).select(*rows.columns, *[(F.col(f"{v}_before") + F.col(f"_{v}")).alias(f"{v}_before") for v in values])

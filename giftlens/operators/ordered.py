"""The previous row of the same key in a total order, without one task per key.

A window partitioned by the key would put all rows of a hot key (a token
traded far more than others) into one task. Here the rows are range-partitioned
on (key, order) instead, so a hot key spans several partitions, and ``lag``
runs within each partition. Only the first row of each partition can have its
predecessor elsewhere: the last row of the nearest earlier non-empty
partition. Those partition ends form a table with at most one row per
partition, which is joined back.

The range-partitioned rows are checkpointed so that both uses see the same
partition ids. The window then shuffles once more on (partition id, key),
which Spark cannot know the rows already satisfy; that shuffle is even too,
because a hot key's blocks carry different partition ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize


def with_previous(rows: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """``rows`` plus ``<prefix><c>`` for each column in ``order`` and ``carry``: the values
    of the previous row of the same ``key`` in ascending ``order`` (nulls first), or
    null on a key's first row. ``order`` must make rows of one key distinct.
    """
    fields = [*order, *[c for c in carry if c not in order]]
    # Materialised once: the partition ids below must come from one range
    # partitioning, not from two samplings of the input.
    ranged = materialize(rows.repartitionByRange(key, *order).withColumn("_pid", F.spark_partition_id()))
    # Struct comparison is field by field with nulls first, the same order as the
    # range partitioning and the window below.
    packed = F.struct(F.col(key).alias("_key"), *[F.col(c) for c in fields])
    local = ranged.withColumn(
        "_prev", F.lag(packed).over(Window.partitionBy("_pid", key).orderBy(*order))
    )
    ends = ranged.groupBy("_pid").agg(F.max(packed).alias("_last"))
    # One row per non-empty partition: a small table whatever the data size.
    before = ends.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before"))
    joined = local.join(before, "_pid", "left")
    prev = F.coalesce(
        F.col("_prev"), F.when(F.col("_before._key") == F.col(key), F.col("_before"))
    )
    return joined.withColumn("_p", prev).select(
        *rows.columns, *[F.col(f"_p.{c}").alias(f"{prefix}{c}") for c in fields]
    )

"""The latest earlier event of the same key, for keys of any size.

"What did this wallet last pay for the token before selling it?" is a window per key, and a key
with very many events would fill one task. Here events and questions are
sorted together over ranges of (key, time), so a large key spans several partitions. A question
whose event lies in an earlier partition finds it in a table with one row per
partition: the last event before the partition began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.session import materialize


def latest_before(questions: DataFrame, events: DataFrame, keys: list[str], at: str, value: Column) -> DataFrame:
    """``questions`` with ``found``: time ``at`` and ``value`` of the latest event strictly before theirs, or null.

    Both tables have ``keys`` and ``at``. Null keys equal each other. Of several events at one time, the one
    with the greatest ``value`` counts. Questions at the time of an event don't see it.
    """
    same = [F.col(k) for k in keys]
    asked = questions.select(*same, F.col(at), F.lit(0).alias("_event"), F.lit(None).cast(events.select(value).schema[0].dataType).alias("_value"), F.struct(*questions.columns).alias("_row"))
    told = events.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.max(value).alias("_value")).select(
        *same, F.col(at), F.lit(1).alias("_event"), "_value", F.lit(None).cast(asked.schema["_row"].dataType).alias("_row")
    )
    order = [*keys, at, "_event"]
    # Stored once: both uses below must see the same ranges.
    rows = materialize(asked.unionByName(told).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    event = F.when(F.col("_event") == 1, F.struct(F.struct(*same).alias("key"), F.struct(F.col(at), F.col("_value").alias("value")).alias("found")))
    own = F.last(event, ignorenulls=True).over(
        Window.partitionBy("_range", *keys).orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends = rows.groupBy("_range").agg(F.max(event).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = F.coalesce(F.col("_own.found"), F.when(F.col("_before.key") == F.struct(*same), F.col("_before.found")))
    answered = rows.withColumn("_own", own).join(before, "_range").where(F.col("_event") == 0)
    return answered.select("_row.*", found.alias("found"))

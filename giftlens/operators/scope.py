"""Event cleaning and scoping shared by every market mart.

Raw feed rows may be re-delivered (same event, later ``ingested_at``) or copied.
``distinct_events`` collapses them on the event identity; the aggregation is
hash-partitioned on all identity columns, so even a collection holding a large
share of events spreads evenly, and map-side partial aggregation removes local
copies before the shuffle. Filters and the scope semi join applied on top are
pushed below it by the optimizer, so only in-scope rows of the wanted types and
time range are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.columns import ts_lit
from giftlens.sources.schemas import EVENT_IDENTITY

VALID_TYPES = ("mint", "sale", "transfer")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event; ``ingested_at`` becomes the earliest delivery."""
    return events.groupBy(*EVENT_IDENTITY).agg(F.min("ingested_at").alias("ingested_at"))


def listed_collections(collections: DataFrame) -> DataFrame:
    """Addresses of the community collection list, compared exactly as stored."""
    return collections.select(F.col("col_address").alias("collection_address")).where(
        F.col("collection_address").isNotNull()
    )


def in_scope(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Events whose collection is listed; a collection listed twice keeps its events once.

    The collection list is a small lookup table: the semi join is planned as a
    broadcast hash join when its size estimate is under the broadcast threshold,
    and as a shuffled join otherwise.
    """
    return events.join(listed_collections(collections), "collection_address", "left_semi")


def unlisted(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Events whose collection is not on the list."""
    return events.join(listed_collections(collections), "collection_address", "left_anti")


def clean_scoped(events: DataFrame, collections: DataFrame, clean: bool = False) -> DataFrame:
    """In-scope events, each once. ``clean=True`` means ``events`` is already de-duplicated."""
    scoped = in_scope(events, collections)
    return scoped if clean else distinct_events(scoped)


def of_type(events: DataFrame, kind: str) -> DataFrame:
    return events.where(F.col("type") == F.lit(kind))


def since(events: DataFrame, start: dt.datetime | dt.date | str | None, col: str = "block_time") -> DataFrame:
    return events if start is None else events.where(F.col(col) >= ts_lit(start))


def until(events: DataFrame, end: dt.datetime | dt.date | str | None, col: str = "block_time") -> DataFrame:
    """Events before ``end``, which is itself left out; all of them if there is no end."""
    return events if end is None else events.where(F.col(col) < ts_lit(end))


def scoped_sales(
    events: DataFrame,
    collections: DataFrame,
    start: dt.datetime | dt.date | str | None = None,
    clean: bool = False,
) -> DataFrame:
    """De-duplicated in-scope sale events with ``block_time >= start``."""
    return clean_scoped(since(of_type(events, "sale"), start), collections, clean)


def scoped_kinds(
    events: DataFrame,
    collections: DataFrame,
    kinds: tuple[str, ...],
    start: dt.datetime | dt.date | str | None = None,
    clean: bool = False,
) -> DataFrame:
    """De-duplicated in-scope events of the given types with ``block_time >= start``."""
    rows = since(events.where(F.col("type").isin(*kinds)), start)
    return clean_scoped(rows, collections, clean)

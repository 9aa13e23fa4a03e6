"""Column expressions shared by the marts. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftlens.config import NANO


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal (event times are TIMESTAMP_NTZ in UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def days_before(as_of: dt.date, days: int) -> Column:
    """Start of day ``as_of - days`` as a timestamp literal (folded by the optimizer)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return ts_lit(as_of - dt.timedelta(days=days))


def day_of(ts: str | Column) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def week_start(ts: str | Column) -> Column:
    """Monday (as a date) of the week holding ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def dow_sunday0(ts: str | Column) -> Column:
    """Weekday number 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def pct(num: Column, den: Column, digits: int | None = 2) -> Column:
    """100 x num / den, rounded when ``digits`` is given, null on a zero base."""
    value = F.lit(100.0) * safe_div(num, den)
    return F.round(value, digits) if digits is not None else value


def coin(nano: str | Column) -> Column:
    """Price in whole coins from 1e-9 units."""
    col = F.col(nano) if isinstance(nano, str) else nano
    return col.cast("double") / F.lit(float(NANO))


def bucketize(branches: Iterable[tuple[Column, str]], default: str | None) -> Column:
    """Ordered CASE: the label of the first true condition, else ``default``."""
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint (0 on no match)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

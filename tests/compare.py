"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "nft_events",
    "messages",
    "nft_metadata",
    "gift_collections",
    "marketplace_addresses",
    "address_labels",
    "coin_rates",
    "coin_transfers",
    "fee_accounts",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= max(tol, 1e-9 * max(abs(fa), abs(fb)))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, root: str, sql: str, key: list[str], tol: float = 1e-6, ignore: tuple[str, ...] = ()):
    """Spark rows equal DuckDB rows, matched on ``key``, column by column."""
    columns = [c for c in spark_df.columns if c not in ignore]
    want_frame = duck(root, sql)
    assert set(columns) <= set(want_frame.columns), (spark_df.columns, list(want_frame.columns))
    idx = [columns.index(k) for k in key]

    def by_key(row):
        return _sort_key(tuple(row[i] for i in idx))

    got = sorted(rows_of(spark_df.toPandas(), columns), key=by_key)
    want = sorted(rows_of(want_frame, columns), key=by_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(same_value(x, y, tol) for x, y in zip(g, w)), f"\n got  {g}\n want {w}"

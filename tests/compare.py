"""Comparing a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "race_result", "pit_stop", "driver_roster", "constructor_roster",
    "race_schedule", "circuit", "feed_document", "qualifying_result",
]


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, root: str, columns: list[str] | None = None) -> int:
    """Multiset equality of rows, floats to 6 places, NULL equal NULL."""
    cols = columns or spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    want_pdf = duckdb_frame(sql, root)
    assert set(cols) <= set(want_pdf.columns), f"check SQL lacks {set(cols) - set(want_pdf.columns)}"
    want = sorted(rows_of(want_pdf, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
    return len(got)

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits + 3}g}") if abs(v) >= 1 else round(v, digits + 3)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, __import__("decimal").Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 6):
    rows = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame(rows, columns=df.columns, dtype=object) if rows else pd.DataFrame(columns=df.columns)
    return rows_of(pdf, digits)


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    pdf = pd.DataFrame(rows, columns=cols, dtype=object) if rows else pd.DataFrame(columns=cols)
    return cols, rows_of(pdf, digits)


def assert_same(df, con, sql: str, digits: int = 6):
    cols, expected = duck_rows(con, sql, digits)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]

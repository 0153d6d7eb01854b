"""Runs the SQL that states a query's expected result in DuckDB over the same Parquet tables, and compares frames."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows; null and NaN stay apart."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{f}')")
    con.execute(sql.replace("{tables_dir}", tables_dir))
    return [c[0] for c in con.description], con.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums in another order differ in the last of a double's digits.
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return df.columns, [tuple(map(_norm, r)) for r in df.collect()]


def _key(t):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, str) else (2, str(x)) for x in t)


def assert_same(df, sql, tables_dir, ordered=False):
    cols, got = spark_rows(df)
    names, rows = duck(sql, tables_dir)
    assert names == cols, (names, cols)
    exp = [tuple(map(_norm, r)) for r in rows]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)

"""Small DataFrame idioms used across operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MONEY_SUM = "decimal(28,2)"


def one_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """Collapses re-deliveries: rows equal in ``id_col`` are exact copies.

    Because copies agree on every column, a plain ``distinct`` of the projected
    columns keeps one row per id.  Unlike ``dropDuplicates([id])``, whose
    ``first()`` buffers on text columns force a sort-based aggregate, this
    stays a hash aggregate with map-side reduction; its shuffle hashes whole
    rows (id included), which spreads evenly even when a shop, user or digest
    is hot, so later group-bys see each row once.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} is not among the projected columns")
    return df.distinct()


def latest_by_key(df: DataFrame, keys: list[str], version: str, tiebreak: list[str] = ()) -> DataFrame:
    """The row with the highest ``version`` per key; ``tiebreak`` columns (highest wins) settle equal versions.

    ``max`` over a struct ordered (version, tiebreak..., rest) is a partial
    aggregation, so a key with many versions is reduced on the map side
    instead of being sorted whole in one task.
    """
    rest = [c for c in df.columns if c not in set(keys) | {version} | set(tiebreak)]
    order = [version, *tiebreak, *rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[c].alias(c) for c in order]).select(*df.columns)


def trailing_window(df: DataFrame, ts_col: str, span: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows with ``ts >= as_of - span`` (inclusive, no upper bound); ``as_of`` defaults to the newest row."""
    as_of = as_of or max_value(df, ts_col)
    return df.where(since(ts_col, as_of, span))


def max_value(df: DataFrame, col: str):
    """A one-row aggregate brought to the driver as a scalar (never table rows).

    Reads that one column.
    """
    return df.agg(F.max(col).alias("m")).first()["m"]


def since(ts_col: str, as_of: dt.datetime, span: dt.timedelta) -> Column:
    """``ts >= as_of - span``: inclusive lower bound, no upper bound."""
    return F.col(ts_col) >= F.lit(as_of - span)


def add_rank(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank; the sort is a bounded
    TakeOrderedAndProject, and the rank is numbered over those ``k`` rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def yyyymm(date_col: Column) -> Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")

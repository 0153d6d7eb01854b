"""GTID set text: ``uuid:lo-hi[:lo-hi...]`` per source, sources joined by commas.

Parsing and validation are array expressions inside each row, so a text is
never regrouped; only valid texts are exploded into interval rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UUID_RX = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
RANGE_RX = r"^[0-9]+(-[0-9]+)?$"


def uuid_from_bytes_hex(hex32: Column) -> Column:
    """32 hex digits to lower-case 8-4-4-4-12 UUID text."""
    h = F.lower(hex32)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def parse_gtid_sets(df: DataFrame, col: str, id_cols: list[str]) -> DataFrame:
    """Expands GTID set text into ``(id..., source_uuid, lo, hi, reason)`` rows.

    Whitespace is ignored and a single number ``n`` means ``n-n``.  A text that
    is empty, has a bad UUID, or has a bad number or a start above its end gives
    one row with null intervals and reason ``empty``, ``bad_uuid`` or
    ``bad_range`` (checked in that order).
    """
    text = F.regexp_replace(F.coalesce(F.col(col), F.lit("")), r"\s+", "")
    srcs = F.split(text, ",")
    parts = F.transform(srcs, lambda s: F.split(s, ":"))
    bad_uuid = F.exists(parts, lambda p: ~p[0].rlike(UUID_RX) | (F.size(p) < 2))

    def range_bad(r):
        # try_cast: a number too large for a long is a bad range, not a failed job.
        lo = F.split(r, "-")[0].try_cast("long")
        hi = F.coalesce(F.get(F.split(r, "-"), 1), F.split(r, "-")[0]).try_cast("long")
        return ~r.rlike(RANGE_RX) | lo.isNull() | hi.isNull() | (lo > hi)

    bad_range = F.exists(parts, lambda p: F.exists(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(1))), range_bad))
    reason = F.when(text == "", F.lit("empty")).when(bad_uuid, F.lit("bad_uuid")).when(bad_range, F.lit("bad_range"))
    checked = df.select(*id_cols, parts.alias("_parts"), reason.alias("reason"))
    bad = checked.where(F.col("reason").isNotNull()).select(
        *id_cols, F.lit(None).cast("string").alias("source_uuid"), F.lit(None).cast("long").alias("lo"),
        F.lit(None).cast("long").alias("hi"), "reason")
    good = checked.where(F.col("reason").isNull()) \
        .select(*id_cols, F.explode("_parts").alias("p")) \
        .select(*id_cols, F.lower(F.col("p")[0]).alias("source_uuid"),
                F.explode(F.slice(F.col("p"), 2, F.size("p") - 1)).alias("r")) \
        .select(*id_cols, "source_uuid", F.split("r", "-")[0].try_cast("long").alias("lo"),
                F.coalesce(F.get(F.split("r", "-"), 1), F.split("r", "-")[0]).try_cast("long").alias("hi"),
                F.lit(None).cast("string").alias("reason"))
    return good.unionByName(bad)

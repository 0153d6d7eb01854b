"""Integer range algebra on DataFrames (GTID sets are ranges of sequence numbers per source).

Most ranges are short or single numbers, and there may be very many of one
source.  Those are merged within buckets of the number line first, so that no
task holds all of a key's numbers.  What is left are the set's gaps, and those
few whole ranges are put together per key, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = 1 << 20


def _valid(df: DataFrame, keys: list[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    return df.select(*keys, F.col(lo).alias("lo"), F.col(hi).alias("hi")).where("lo <= hi")


def _merge_within(df: DataFrame, keys: list[str]) -> DataFrame:
    """Joins ranges that overlap or touch, by a running maximum over each key's sorted ranges."""
    order = Window.partitionBy(*keys).orderBy("lo", "hi")
    before = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # compared by difference, as the highest number has no successor
    starts = df.withColumn("_start", before.isNull() | ((F.col("lo") > before) & (F.col("lo") - before > 1)))
    runs = starts.withColumn("_run", F.count_if("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run")


def merge_ranges(df: DataFrame, keys: list[str], lo: str = "lo", hi: str = "hi", bucket: int = BUCKET) -> DataFrame:
    """The fewest closed ranges covering the input ranges per key; adjacent ranges join (1-3, 4-6 -> 1-6).

    A range belongs to the bucket that it starts in and is never cut.
    """
    placed = _valid(df, keys, lo, hi).distinct().withColumn("_bucket", F.floor(F.col("lo") / F.lit(bucket)))
    return _merge_within(_merge_within(placed, [*keys, "_bucket"]).drop("_bucket"), keys)


def points_to_ranges(df: DataFrame, keys: list[str], n: str, bucket: int = BUCKET) -> DataFrame:
    """Sets of integers per key as the fewest closed ranges."""
    return merge_ranges(df.select(*keys, F.col(n).alias("lo"), F.col(n).alias("hi")), keys, bucket=bucket)


def subtract_ranges(a: DataFrame, b: DataFrame, keys: list[str], bucket: int = BUCKET) -> DataFrame:
    """Closed ranges of ``a`` not covered by ``b``, per key, as the fewest ranges.

    Both sides are merged first.  Then each key's remaining ranges are swept in
    order: every start and end is a boundary, and running sums tell which
    stretches between boundaries lie in ``a`` and not in ``b``.
    """
    def bounds(df, in_a, in_b):
        merged = merge_ranges(df, keys, bucket=bucket)
        ends = F.array(F.struct(F.col("lo").alias("p"), F.lit(1).alias("step")), F.struct((F.col("hi") + 1).alias("p"), F.lit(-1).alias("step")))
        return merged.select(*keys, F.explode(ends).alias("e")).select(
            *keys, "e.p", (F.col("e.step") * in_a).alias("da"), (F.col("e.step") * in_b).alias("db"))

    points = bounds(a, 1, 0).unionByName(bounds(b, 0, 1)).groupBy(*keys, "p").agg(F.sum("da").alias("da"), F.sum("db").alias("db"))
    order = Window.partitionBy(*keys).orderBy("p")
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    swept = points.select(*keys, "p", F.sum("da").over(run).alias("in_a"), F.sum("db").over(run).alias("in_b"), F.lead("p").over(order).alias("next"))
    pieces = swept.where("in_a > 0 AND in_b = 0 AND next IS NOT NULL").select(*keys, F.col("p").alias("lo"), (F.col("next") - 1).alias("hi"))
    return merge_ranges(pieces, keys, bucket=bucket)


def covered_points(points: DataFrame, ranges: DataFrame, keys: list[str], n: str, bucket: int = BUCKET) -> DataFrame:
    """Adds ``covered`` to ``points``: whether number ``n`` lies in one of the closed ``ranges`` (keys, lo, hi) of its keys.

    Ranges are cut at bucket edges and both sides sorted together within each
    bucket, so a set of many short ranges costs no more than one long one.
    """
    merged = merge_ranges(ranges, keys, bucket=bucket)
    at = F.explode(F.sequence(F.floor(F.col("lo") / bucket), F.floor(F.col("hi") / bucket)))
    starts = merged.select(*keys, "lo", "hi", at.alias("_bucket")).select(
        *keys, "_bucket", F.greatest("lo", F.col("_bucket") * bucket).alias("_n"), F.col("hi").alias("_hi"))
    rows = points.select(*keys, F.floor(F.col(n) / bucket).alias("_bucket"), F.col(n).alias("_n"), F.struct(*points.columns).alias("_row"))
    # a range that starts at the number itself comes first
    order = Window.partitionBy(*keys, "_bucket").orderBy("_n", F.col("_hi").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = starts.unionByName(rows, allowMissingColumns=True).withColumn("_until", F.last("_hi", ignorenulls=True).over(order))
    return both.where("_row IS NOT NULL").select("_row.*", F.coalesce(F.col("_n") <= F.col("_until"), F.lit(False)).alias("covered"))

"""Continuous counter rates from a sample stream.

Each micro-batch stores its samples by hour, under its batch id, and
recomputes the rate only at the ticks whose range can contain one of the new
samples: for each series in the batch, ticks from its earliest new sample to
its latest new sample plus the range.  The recomputation reads only the hours
around the new samples and runs the batch rate operator, so a sample is used
in every window containing it whatever batch it came in.  Results are written
per batch id; readers keep each tick's value from the latest batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import series as S
from opslens.sources.tables import SCHEMAS
from opslens.streaming.common import read_batches, read_stream, run_until_drained, write_batch


SAMPLES = "hour bigint, target string, metric string, labels string, ts timestamp, value double"
RATES = "target string, metric string, labels string, tick timestamp, rate double"


def store_samples(new: DataFrame, store: str, batch_id: int, reach: dt.timedelta) -> tuple[DataFrame, DataFrame] | None:
    """Stores a batch's samples by hour.

    Returns the stored samples of the hours that lie within ``reach`` of the
    new ones, of all batches so far, and each new series' first and last new
    time (``lo``, ``hi``); or nothing if the batch brought no samples.
    """
    spark, hour_us = new.sparkSession, 3_600_000_000
    hour = F.floor(F.unix_micros("ts") / hour_us)
    write_batch(new.select(hour.alias("hour"), *S.SERIES, "ts", "value"), store, batch_id, ["hour"])
    found = [r["hour"] for r in new.select(hour.alias("hour")).distinct().collect()]
    if not found:
        return None
    more = -(-int(reach.total_seconds() * 1_000_000) // hour_us)
    hours = sorted({h + d for h in found for d in range(-more, more + 1)})
    stored = read_batches(spark, store, SAMPLES, [f"hour={h}" for h in hours]).where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).groupBy(*S.SERIES).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return stored.select(*S.SERIES, "ts", "value"), touched


def rate_batch(grid: S.TickGrid, store: str, out: str, rng: dt.timedelta = S.RANGE):
    r_us = int(rng.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(S.is_counter(F.col("metric")) & (F.col("ts") >= F.lit(grid.start - rng))
                          & (F.col("ts") <= F.lit(grid.end)))
        found = store_samples(new, store, batch_id, rng)
        if found is None:
            return
        stored, touched = found
        near = stored.join(touched, S.SERIES).where(
            (F.unix_micros("ts") >= F.unix_micros("lo") - r_us) & (F.unix_micros("ts") <= F.unix_micros("hi") + r_us))
        inc = S.counter_increase(near.select("target", "metric", "labels", "ts", "value"), grid, rng)
        fresh = inc.join(touched, S.SERIES).where(
            (F.col("tick") >= F.col("lo")) & (F.unix_micros("tick") <= F.unix_micros("hi") + r_us))
        write_batch(fresh.select(*S.SERIES, "tick", (F.col("increase") / rng.total_seconds()).alias("rate")),
                    out, batch_id)
    return handle


def stream_counter_rate(spark: SparkSession, landing: str, grid: S.TickGrid, store: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, stop_after_batches: int | None = None):
    s = read_stream(spark, landing, SCHEMAS["metric_samples"], files_per_batch)
    return run_until_drained(s.writeStream.foreachBatch(rate_batch(grid, store, out)), checkpoint, stop_after_batches)


def current_rates(spark: SparkSession, out: str) -> DataFrame:
    """The latest value of every (series, tick)."""
    r = read_batches(spark, out, RATES)
    return r.groupBy(*S.SERIES, "tick").agg(F.max_by("rate", "batch_id").alias("rate"))

"""Streaming rollups.

Lossless rollups ride on the ingest: each batch's newly stored rows (already
one per id across all batches) are aggregated into partial rows written
under the batch id; readers merge the partials.  A late row therefore
updates its old bucket through a new partial, for any batch split.

The watermarked rollup appends each minute once, when the watermark passes its
end, and stores the lines of minutes that are still open, by hour.  The
watermark moves with every arriving file: before a file, it is the largest time
of all earlier files minus the allowed lateness.  Only rows whose minute had
ended by then are dropped, so a late row still counts as long as its minute is
open.  The result does not depend on how many files a micro-batch takes, so a
stream of many small files can be read in few large batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import commerce as C
from opslens.sources.tables import SCHEMAS
from opslens.streaming.common import read_batches, read_stream, run_until_drained, write_batch


def partials_writer(path: str, partials):
    def write(new_rows: DataFrame, batch_id: int) -> None:
        write_batch(partials(new_rows), path, batch_id)
    return write


def shop_minute_partials(rows: DataFrame) -> DataFrame:
    return C.shop_minute_partials(rows)


def sku_day_partials(rows: DataFrame) -> DataFrame:
    return C.sku_day_partials(rows)


def slow_digest_1m_partials(rows: DataFrame) -> DataFrame:
    return C.slow_digest_partials(rows, "1m")


def slow_digest_5m_partials(rows: DataFrame) -> DataFrame:
    return C.slow_digest_partials(rows, "5m")


def merged_sku_day(spark: SparkSession, path: str) -> DataFrame:
    return C.merge_rollup(spark.read.parquet(path).drop("batch_id"), ["dt", "shop_id", "sku_id"],
                          ["order_lines", "units", "gmv", "paid_gmv"])


def merged_slow_digest_5m(spark: SparkSession, path: str) -> DataFrame:
    return C.merge_rollup(spark.read.parquet(path).drop("batch_id"), ["bucket_5m", "instance_name", "db_name", "digest"],
                          ["cnt", "total_query_ms", "rows_examined_sum", "tmp_disk_cnt", "full_scan_cnt"], ["max_query_ms"])


def merged_shop_minute(spark: SparkSession, path: str) -> DataFrame:
    return C.merge_rollup(spark.read.parquet(path).drop("batch_id"), ["bucket_1m", "shop_id"],
                          ["order_lines", "gmv", "paid_gmv"])


def merged_slow_digest_1m(spark: SparkSession, path: str) -> DataFrame:
    return C.merge_rollup(spark.read.parquet(path).drop("batch_id"),
                          ["bucket_1m", "instance_name", "db_name", "digest"],
                          ["cnt", "total_query_ms", "full_scan_cnt", "tmp_disk_cnt"])


OPEN_LINES = ("hour bigint, bucket_1m timestamp, shop_id bigint, line_id bigint, order_us bigint, gross_amount decimal(18,2), "
              "paid decimal(18,2)")
CLOSED_MINUTES = "bucket_1m timestamp, shop_id bigint, order_lines bigint, gmv decimal(28,2), paid_gmv decimal(28,2)"
MINUTE_US, HOUR_US = 60_000_000, 3_600_000_000
#: Hours that a batch looks up one by one; after a longer gap it lists the store's folders instead.
HOURS_LISTED = 1000
#: When a line's file arrived, and its path. Files are taken in this order.
ARRIVAL = ["arrived", "file"]


def close_minutes_batch(store: str, out_path: str, lateness: dt.timedelta):
    """Appends the minutes that a batch's times close, and stores its lines of minutes that stay open."""
    late_us = int(lateness.total_seconds() * 1_000_000)
    newest: dict[int, int | None] = {}  # largest time up to and with a batch, to spare the next one a look-up
    end = F.unix_micros("bucket_1m") + MINUTE_US

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id - 1 not in newest:  # the line with the largest time is always stored, as its minute is open
            newest[batch_id - 1] = (read_batches(spark, store, OPEN_LINES).where(F.col("batch_id") < batch_id)
                                    .agg(F.max("order_us")).first()[0])
        before = after = newest[batch_id - 1]
        minute, us = F.date_trunc("minute", "order_ts"), F.unix_micros("order_ts")
        paid = F.when(F.col("order_status").isin(C.PAID_STATUSES), F.col("pay_amount")).otherwise(F.lit(0)).cast("decimal(18,2)")
        lines = batch.where("order_ts IS NOT NULL").select(
            *ARRIVAL, F.floor(us / HOUR_US).alias("hour"), minute.alias("bucket_1m"), "shop_id", "line_id", us.alias("order_us"),
            "gross_amount", paid.alias("paid")).persist()
        watermarks = []  # one for each file of the batch
        for f in lines.groupBy(*ARRIVAL).agg(F.max("order_us").alias("newest")).orderBy(*ARRIVAL).collect():
            watermarks.append((f["file"], None if after is None else after - late_us))
            after = f["newest"] if after is None else max(after, f["newest"])
        newest.clear()
        newest[batch_id] = after
        if watermarks:
            by_file = F.broadcast(spark.createDataFrame(watermarks, "file string, watermark long"))
            lines_in_time = lines.join(by_file, "file").where(F.col("watermark").isNull() | (end > F.col("watermark"))).drop(*ARRIVAL, "watermark")
            until = after - late_us
            closed = lines_in_time.where(end <= until)
            if before is not None:
                hours = range((before - late_us - MINUTE_US) // HOUR_US, until // HOUR_US + 1)
                stored = read_batches(spark, store, OPEN_LINES, [f"hour={h}" for h in hours] if len(hours) <= HOURS_LISTED else None)
                closed = closed.unionByName(stored.where((F.col("batch_id") < batch_id) & (end > before - late_us) & (end <= until)).drop("batch_id"))
            minutes = closed.select("bucket_1m", "shop_id", "line_id", "gross_amount", "paid").distinct().groupBy("bucket_1m", "shop_id").agg(
                F.count("*").alias("order_lines"), F.sum("gross_amount").cast("decimal(28,2)").alias("gmv"),
                F.sum("paid").cast("decimal(28,2)").alias("paid_gmv"))
            write_batch(minutes, out_path, batch_id)
            write_batch(lines_in_time.where(end > until), store, batch_id, ["hour"])
        lines.unpersist()
    return handle


def watermarked_shop_minute(spark: SparkSession, landing: str, store: str, out_path: str, checkpoint: str,
                            lateness: dt.timedelta = dt.timedelta(minutes=10), files_per_batch: int = 1,
                            stop_after_batches: int | None = None):
    """Per-minute shop GMV with a lateness bound; each closed minute is appended to ``out_path`` once.

    The watermark moves file by file, so ``files_per_batch`` changes the speed
    and not the result.  A batch reads only the stored hours whose minutes it
    closes.  A batch that is run again after a failure replaces what it wrote before.
    """
    s = read_stream(spark, landing, SCHEMAS["order_lines"], files_per_batch).select(
        "*", F.col("_metadata.file_modification_time").alias("arrived"), F.col("_metadata.file_path").alias("file"))
    return run_until_drained(s.writeStream.foreachBatch(close_minutes_batch(store, out_path, lateness)), checkpoint, stop_after_batches)


def closed_minutes(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, CLOSED_MINUTES).drop("batch_id")

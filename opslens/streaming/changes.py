"""Keeping a table copy current from a stream of decoded row changes.

The copy is dealt to a fixed number of buckets by key.  Each micro-batch drops
change rows that earlier batches applied (their identity ``(instance, segment,
pos, row_no)`` is recorded by the hour of the change, so only the batch's hours
are looked up), merges the rest into the buckets that they touch and writes
those buckets anew under the batch id.  A bucket's newest version is the current
one, and the only one that is read.  Each row keeps its log position, and deleted keys stay as marked rows, so
the result does not depend on arrival order, replays or restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.sources.tables import SCHEMAS
from opslens.streaming.common import read_batches, read_stream, run_until_drained, write_batch

IDENTITY = ["instance", "segment", "pos", "row_no"]
#: Copies of a change agree on its time. A fleet has far fewer hours than segments, so the record stays in few files.
APPLIED = "hour bigint, instance string, segment string, pos bigint, row_no smallint, source_uuid string, gno bigint"
POSITION = ["segment", "pos", "row_no"]
#: Buckets of the copy. A batch rewrites those that its keys fall into.
BUCKETS = 32


def _copy_schema(keys: list[str]) -> T.StructType:
    """A bucket number, the keys, the row's values, and the log position of its last change."""
    fields = SCHEMAS["row_changes"]
    values = [f for f in fields if f.name not in [*IDENTITY, *keys, "ts", "source_uuid", "gno", "op"]]
    return T.StructType([T.StructField("bucket", T.IntegerType()), *(fields[c] for c in ["instance", *keys, "op"]), *values,
                         *(fields[c] for c in POSITION)])


def _newest(spark: SparkSession, copy: str, keys: list[str], before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The newest version of each bucket, of batches before the given one."""
    schema = _copy_schema(keys)
    files = read_batches(spark, copy, schema, None if buckets is None else [f"bucket={b}" for b in buckets]).inputFiles()
    newest: dict[int, int] = {}
    for f in files:
        bucket, batch_id = map(int, re.search(r"/bucket=(\d+)/batch_id=(\d+)/[^/]+$", f).groups())
        if before is None or batch_id < before:
            newest[bucket] = max(batch_id, newest.get(bucket, batch_id))
    return read_batches(spark, copy, schema, [f"bucket={b}/batch_id={n}" for b, n in newest.items()]).drop("batch_id")


def apply_batch(applied: str, copy: str, keys: list[str]):
    schema = _copy_schema(keys)
    kept = [c for c in schema.fieldNames() if c not in ["bucket", "instance", *keys]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
        hours = [r["hour"] for r in batch.select("hour").distinct().collect()]
        done = read_batches(spark, applied, APPLIED, [f"hour={'__HIVE_DEFAULT_PARTITION__' if h is None else h}" for h in hours]) \
            .where(F.col("batch_id") < batch_id)
        changes = batch.dropDuplicates(IDENTITY).join(done.select(*IDENTITY), IDENTITY, "left_anti")
        changes = changes.withColumn("bucket", F.pmod(F.hash("instance", *keys), F.lit(BUCKETS)).cast("int")).persist()
        # Rows of a folder are brought together before each write; else every task adds a small file to every folder.
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        if touched:
            rows = _newest(spark, copy, keys, batch_id, touched).unionByName(changes.select(*schema.fieldNames()))
            last = rows.groupBy("bucket", "instance", *keys).agg(F.max_by(F.struct(*kept), F.struct(*POSITION)).alias("w"))
            write_batch(last.select("bucket", "instance", *keys, "w.*").hint("rebalance", "bucket"), copy, batch_id, ["bucket"])
        # Last, because a write to the record drops what is cached of reads from it.
        record = changes.select("hour", *IDENTITY, F.lower("source_uuid").alias("source_uuid"), "gno")
        write_batch(record.hint("rebalance", "hour"), applied, batch_id, ["hour"])
        changes.unpersist()
    return handle


def stream_apply_changes(spark: SparkSession, landing: str, applied: str, copy: str, checkpoint: str,
                         keys: list[str], files_per_batch: int | None = None, stop_after_batches: int | None = None):
    s = read_stream(spark, landing, SCHEMAS["row_changes"], files_per_batch)
    return run_until_drained(s.writeStream.foreachBatch(apply_batch(applied, copy, keys)), checkpoint,
                             stop_after_batches)


def current_copy(spark: SparkSession, copy: str, keys: list[str]) -> DataFrame:
    """The copy as of the last batch, deleted keys left out."""
    return _newest(spark, copy, keys).where(F.col("op") != "delete").drop("bucket", "op", *POSITION)

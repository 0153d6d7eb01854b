"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with a declared schema."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] = ()) -> None:
    """Writes one micro-batch's rows under ``batch_id=<n>``, replacing an earlier attempt of that batch."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def run_until_drained(writer, checkpoint: str, stop_after_batches: int | None = None):
    """Starts a stream on all available input and waits for it to finish.

    ``stop_after_batches`` stops the query early (to exercise a restart);
    the checkpoint then resumes at the next batch.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if stop_after_batches is None:
        q.awaitTermination()
        return q
    while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < stop_after_batches):
        time.sleep(0.2)
    q.stop()
    return q


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema: str | T.StructType, folders: list[str] | None = None) -> DataFrame:
    """Rows that batches wrote to ``path``, with their ``batch_id``; none while no batch stored any.

    ``schema`` is that of the written rows, partition columns included.
    With ``folders`` (``column=value``) only those first-level partitions
    are listed and read, so that a batch's work does not grow with the table.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else T.StructType(list(schema.fields))
    if "batch_id" not in schema.fieldNames():
        schema = schema.add("batch_id", T.LongType())
    paths = [path] if folders is None else [f"{path}/{f}" for f in folders]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)

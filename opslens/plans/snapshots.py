"""Table snapshots: full and incremental copies with a manifest written last, and restores.

Layout under ``dest``::

    <batch_id>/<table>/yyyymm=<m>/shard=<k>/part-*.parquet   copied rows
    <batch_id>/_partitions/                                   per (table, month): rows, content hash, action
    <batch_id>/_schema/<table>/                               an empty table with the source's columns
    <batch_id>/_manifest/                                     per (table, shard): status, files, bytes, safe_ts

A partition's content hash is the sum of a 64-bit hash of each row,
summed as decimal(38,0) (no overflow, order-free), so equal
partitions are detected without comparing rows.  The manifest is written
after all data: a snapshot without one is incomplete and never restored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.functions.frames import yyyymm
from opslens.operators.backup import safe_timestamp
from opslens.operators.storage import cluster_for_folders, shard_of
from opslens.session import new_work_dir
from opslens.sources.tables import read_table
from opslens.streaming.common import path_exists


class SnapshotError(RuntimeError):
    pass


def _row_hash(df: DataFrame) -> F.Column:
    # A null leaves the hash as it is, so which columns are null is hashed too.
    columns = [F.col(c) for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")


def partition_stats(df: DataFrame, date_col: str, shard_key: str, time_col: str, n_shards: int) -> DataFrame:
    """All that a snapshot needs to know of the rows before it copies them, per month and shard."""
    return df.groupBy(yyyymm(F.col(date_col)).alias("yyyymm"), shard_of(shard_key, n_shards).alias("shard")).agg(
        F.count("*").alias("rows"), F.sum(_row_hash(df)).alias("content_hash"), F.max(time_col).alias("newest"))


def _in_months(date_col: str, months: list[int]) -> F.Column:
    """Whether a date lies in one of the months, as a range of dates for each run of months: a scan skips files by these."""
    runs: list[list[int]] = []
    for month in sorted(m // 100 * 12 + m % 100 - 1 for m in months):
        if runs and runs[-1][1] == month:
            runs[-1][1] += 1
        else:
            runs.append([month, month + 1])
    start = lambda month: F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1))
    return reduce(or_, [(F.col(date_col) >= start(a)) & (F.col(date_col) < start(b)) for a, b in runs], F.lit(False))


def _files_of(spark: SparkSession, path: str, folder_rows: DataFrame, n_shards: int) -> DataFrame:
    """Files, bytes and rows of a copy, to be summed by shard.  Files are only listed: their rows were counted before the copy.

    A shard without rows has an entry too, so that a restore can tell it from a lost one.
    """
    listed = spark.read.format("binaryFile").load(path)
    entries = [spark.range(1, n_shards + 1).selectExpr("CAST(id AS int) AS shard", "0L AS num_files", "0L AS bytes", "0L AS rows"),
               folder_rows.selectExpr("shard", "0L AS num_files", "0L AS bytes", "rows")]
    if "shard" in listed.columns:  # there are no folders if nothing was copied
        entries.append(listed.selectExpr("shard", "1L AS num_files", "length AS bytes", "0L AS rows"))
    return reduce(DataFrame.unionByName, entries)


def _copy(df: DataFrame, path: str, date_col: str, shard_key: str, n_shards: int, folder_rows: DataFrame) -> None:
    out = df.withColumn("yyyymm", yyyymm(F.col(date_col))).withColumn("shard", shard_of(shard_key, n_shards))
    cluster_for_folders(out, ["yyyymm", "shard"], folder_rows=folder_rows).write.partitionBy("yyyymm", "shard").parquet(path)


def snapshot_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str, str, str]], dest: str,
                    batch_id: str, n_shards: int = 3, base_id: str | None = None,
                    base_dest: str | None = None, safe_ts: dt.datetime | None = None) -> DataFrame:
    """Copies each table per shard and month, then publishes the manifest.

    ``tables`` maps a name to ``(frame, date column, shard key, time column)``.
    With ``safe_ts``, every table is cut there: only rows with a time up to it
    are copied, so that tables which grow meanwhile agree with each other.
    Without it the time column's maximum is recorded as the table's own.  With
    ``base_id`` only months whose rows or content hash differ from the base
    are copied, and months that disappeared are noted as removed.
    """
    root = f"{dest.rstrip('/')}/{batch_id}"
    manifest_parts, counted = [], []
    for name, (df, date_col, shard_key, time_col) in tables.items():
        df.limit(0).write.parquet(f"{root}/_schema/{name}")
        if safe_ts is not None:
            df = df.where(F.col(time_col) <= F.lit(safe_ts))
        # One row per month and shard, used several times up to the manifest.
        folders = partition_stats(df, date_col, shard_key, time_col, n_shards).persist()
        counted.append(folders)
        stats = folders.groupBy("yyyymm").agg(F.sum("rows").alias("rows"), F.sum("content_hash").alias("content_hash")) \
            .withColumn("table_name", F.lit(name))
        if base_id is None:
            changed = stats.withColumn("action", F.lit("copied"))
        else:
            base = spark.read.parquet(f"{(base_dest or dest).rstrip('/')}/{base_id}/_partitions/*") \
                .where((F.col("table_name") == name) & (F.col("action") != "removed")) \
                .select("yyyymm", F.col("rows").alias("b_rows"), F.col("content_hash").alias("b_hash"))
            j = stats.join(base, "yyyymm", "full_outer")
            changed = j.select(
                "yyyymm", "rows", "content_hash", F.lit(name).alias("table_name"),
                F.when(F.col("rows").isNull(), F.lit("removed"))
                .when(F.col("b_rows").isNull() | (F.col("rows") != F.col("b_rows")) | (F.col("content_hash") != F.col("b_hash")),
                      F.lit("copied")).otherwise(F.lit("unchanged")).alias("action"))
        # Written before the copy: the partition table cuts the lineage of the hashing scan.
        changed.select("table_name", "yyyymm", "rows", "content_hash", "action").coalesce(1) \
            .write.parquet(f"{root}/_partitions/_{name}")
        # One row per month, brought to the driver to read only the months that are copied.
        months = [r["yyyymm"] for r in spark.read.schema("yyyymm int, action string").parquet(f"{root}/_partitions/_{name}")
                  .where("action = 'copied' AND yyyymm IS NOT NULL").collect()]
        copied_folders = folders.where(F.col("yyyymm").isin(months))
        path = f"{root}/{name}"
        _copy(df.where(_in_months(date_col, months)), path, date_col, shard_key, n_shards, copied_folders)
        table_safe_ts = safe_ts or folders.agg(F.max("newest").alias("m")).first()["m"]
        manifest_parts.append(_files_of(spark, path, copied_folders, n_shards).select(
            F.lit(name).alias("table_name"), F.lit(table_safe_ts).cast("timestamp").alias("safe_ts"), "*"))
    manifest = reduce(DataFrame.unionByName, manifest_parts).groupBy("table_name", "safe_ts", "shard").agg(
        *(F.sum(c).alias(c) for c in ("num_files", "bytes", "rows"))).select(
        F.lit(batch_id).alias("batch_id"), F.lit(base_id).cast("string").alias("base_id"),
        F.lit("incremental" if base_id else "full").alias("backup_mode"), "table_name",
        "shard", F.lit("BACKUP_CREATED").alias("status"), "num_files", "bytes", "rows", "safe_ts")
    manifest.coalesce(1).write.json(f"{root}/_manifest")
    for folders in counted:
        folders.unpersist()
    return spark.read.json(f"{root}/_manifest", schema=MANIFEST_SCHEMA)


MANIFEST_SCHEMA = ("batch_id string, base_id string, backup_mode string, table_name string, shard int, status string, "
                   "num_files long, bytes long, rows long, safe_ts timestamp")


def snapshot_contents(spark: SparkSession, dest: str, chain: list[str], tables: list[str] | None = None,
                      n_shards: int = 3) -> dict[str, DataFrame]:
    """The tables that a full snapshot and its incremental chain (oldest first) hold, with their month and shard.

    Each month comes from the newest snapshot in the chain that copied it,
    unless a later one marks it removed.  Refuses a snapshot without a
    manifest, a table whose shards are missing in any snapshot of the chain,
    and snapshots whose schemas differ.  A table may hold no rows.
    """
    root = dest.rstrip("/")
    parts, manifests = [], []
    for order, b in enumerate(chain):
        if not path_exists(spark, f"{root}/{b}/_manifest"):
            raise SnapshotError(f"snapshot {b} has no manifest")
        manifests.append(spark.read.json(f"{root}/{b}/_manifest", schema=MANIFEST_SCHEMA))
        parts.append(spark.read.parquet(f"{root}/{b}/_partitions/*").withColumn("batch_id", F.lit(b))
                     .withColumn("ord", F.lit(order)))
    newest = reduce(DataFrame.unionByName, parts).where(F.col("action") != "unchanged").groupBy("table_name", "yyyymm") \
        .agg(F.max_by(F.struct("batch_id", "action"), "ord").alias("w")) \
        .where(F.col("w.action") == "copied").select("table_name", "yyyymm", F.col("w.batch_id").alias("batch_id"))
    # One row per (table, month): bounded by tables x months, brought to the driver to pick folders.
    picks = newest.collect()
    shard_counts = {(r["batch_id"], r["table_name"]): r["n"] for r in reduce(DataFrame.unionByName, manifests)
                    .groupBy("batch_id", "table_name").agg(F.count_distinct("shard").alias("n")).collect()}
    out = {}
    for name in tables or sorted({name for _, name in shard_counts}):
        for b in chain:
            if shard_counts.get((b, name), 0) < n_shards:
                raise SnapshotError(f"snapshot {b} of {name} lacks shards: {shard_counts.get((b, name), 0)} of {n_shards}")
        schemas = {b: spark.read.parquet(f"{root}/{b}/_schema/{name}").schema for b in chain}
        if other := [b for b in chain if _columns(schemas[b]) != _columns(schemas[chain[0]])]:
            raise SnapshotError(f"snapshots of {name} differ in schema: {chain[0]} and {other[0]}")
        stored = T.StructType([*schemas[chain[0]].fields, T.StructField("yyyymm", T.IntegerType()), T.StructField("shard", T.IntegerType())])
        frames = [spark.createDataFrame([], stored)]
        for b in chain:
            base = f"{root}/{b}/{name}"
            months = [f"{base}/yyyymm={r['yyyymm']}" for r in picks if (r["table_name"], r["batch_id"]) == (name, b)]
            if months:
                frames.append(spark.read.schema(stored).option("basePath", base).parquet(*months))
        out[name] = reduce(DataFrame.unionByName, frames[1:] or frames)
    return out


def _columns(schema: T.StructType) -> set[tuple[str, str]]:
    return {(f.name, f.dataType.simpleString()) for f in schema}


def restore_tables(spark: SparkSession, dest: str, chain: list[str], target: str, tables: list[str] | None = None,
                   n_shards: int = 3) -> dict[str, DataFrame]:
    """Rebuilds tables from snapshots (see :func:`snapshot_contents`) under ``target``, by month and shard.

    Refuses a target that already holds data.
    """
    if _has_files(spark, target):
        raise SnapshotError(f"restore target is not empty: {target}")
    out = {}
    for name, df in snapshot_contents(spark, dest, chain, tables, n_shards).items():
        path = f"{target.rstrip('/')}/{name}"
        # A snapshot's files are split by month and shard already, so the rows need no shuffle to be written that way.
        df.write.partitionBy("yyyymm", "shard").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def _has_files(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


DIFFERENT_SCHEMA, NOT_EMPTY = "different_schema", "not_empty"


def restore_into(spark: SparkSession, dest: str, chain: list[str], name: str, target: str, schema_only: bool = False,
                 n_shards: int = 3) -> str | None:
    """Restores one table, or its schema alone, into the Parquet table at ``target``, which may exist already.

    Everything is checked before anything is written.  Returns why the target
    was refused, or null: ``different_schema`` if its columns or their types
    are not those of the snapshot (their order does not matter), ``not_empty``
    if rows would come on top of rows.  A refused target stays as it was.  With
    ``schema_only`` a missing table is created without rows, and one with rows keeps them.
    """
    rows = snapshot_contents(spark, dest, chain, [name], n_shards)[name].drop("yyyymm", "shard")
    exists = _has_files(spark, target)
    if exists:
        present = spark.read.parquet(target)
        if _columns(present.schema) != _columns(rows.schema):
            return DIFFERENT_SCHEMA
        if not schema_only and not present.isEmpty():
            return NOT_EMPTY
        rows = rows.select(*present.columns)
    if not schema_only:
        rows.write.mode("append").parquet(target)
    elif not exists:
        rows.limit(0).write.parquet(target)
    return None


def snapshot_fact_tables(spark: SparkSession, tables_dir: str, dest: str, batch_id: str) -> DataFrame:
    return snapshot_tables(spark, fact_tables(spark, tables_dir), dest, batch_id)


def fact_tables(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str, str, str]]:
    """The three fact tables as :func:`snapshot_tables` takes them."""
    return {
        "order_lines": (read_table(spark, tables_dir, "order_lines"), "order_date", "user_id", "ingest_time"),
        "user_actions": (read_table(spark, tables_dir, "user_actions"), "event_date", "user_id", "ingest_time"),
        "slow_queries": (read_table(spark, tables_dir, "slow_queries"), "log_date", "instance_name", "ingest_time"),
    }


def snapshot_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full snapshot of the three fact tables; returns its manifest."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return snapshot_fact_tables(spark, tables_dir, new_work_dir(spark, "snapshots"), f"shop_{stamp}")


SAFE_SNAPSHOT = "table_name string, batch_id string, safe_ts timestamp, copied_rows long, later_rows long, last_ingest timestamp"


def snapshot_at_safe_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots all fact tables as they were at one time, the latest that every shard of a backup batch has marked.

    Returns per table the rows copied and left out, and the latest ingest time in the stored copy.  Without a complete
    batch nothing is written and there are no rows.
    """
    markers = safe_timestamp(read_table(spark, tables_dir, "backup_markers")).where("complete AND safe_ts IS NOT NULL")
    batch = markers.orderBy(F.desc("safe_ts"), "batch_id").select("batch_id", "safe_ts").first()
    if batch is None:
        return spark.createDataFrame([], SAFE_SNAPSHOT)
    dest, tables = new_work_dir(spark, "snapshots"), fact_tables(spark, tables_dir)
    snapshot_tables(spark, tables, dest, batch["batch_id"], safe_ts=batch["safe_ts"])
    reports = []
    for name, copied in snapshot_contents(spark, dest, [batch["batch_id"]]).items():
        source, _, _, time_col = tables[name]
        later = source.where(F.col(time_col) > F.lit(batch["safe_ts"])).count()
        reports.append(copied.agg(F.count("*").alias("copied_rows"), F.max(time_col).alias("last_ingest")).select(
            F.lit(name).alias("table_name"), F.lit(batch["batch_id"]).alias("batch_id"), F.lit(batch["safe_ts"]).alias("safe_ts"),
            "copied_rows", F.lit(later).cast("long").alias("later_rows"), "last_ingest"))
    return reduce(DataFrame.unionByName, reports)


SNAPSHOT_AT_SAFE_TIME_SQL = """
WITH b AS (SELECT batch_id, min(marker_ts) AS safe_ts FROM backup_markers GROUP BY batch_id HAVING count(DISTINCT shard_num) = 3
           ORDER BY safe_ts DESC, batch_id LIMIT 1),
t AS (SELECT 'order_lines' AS table_name, ingest_time FROM order_lines UNION ALL
      SELECT 'user_actions', ingest_time FROM user_actions UNION ALL SELECT 'slow_queries', ingest_time FROM slow_queries)
SELECT table_name, batch_id, safe_ts, count(*) FILTER (WHERE ingest_time <= safe_ts) AS copied_rows,
       count(*) FILTER (WHERE ingest_time > safe_ts) AS later_rows, max(ingest_time) FILTER (WHERE ingest_time <= safe_ts) AS last_ingest
FROM t, b GROUP BY ALL
"""

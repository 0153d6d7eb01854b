"""Physical layout of fact tables: monthly partitions, shards, copies, storage stats, TTL.

Monthly partitions (``yyyymm=...`` folders) let a date predicate skip whole
months at planning time, and sorting rows inside each partition on the
table's compound key gives tight Parquet min/max statistics for row-group
skipping.  Sharding hashes a key so that equal keys share a shard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.functions.frames import yyyymm


def cluster_for_folders(df: DataFrame, folder_cols: list[str], num_partitions: int | None = None,
                        folder_rows: DataFrame | None = None) -> DataFrame:
    """Arranges rows so that each write task covers a contiguous run of output folders.

    Range partitioning on the folder columns plus a hash of the whole row
    splits a large or hot folder (a busy month, a shard holding a third of
    the rows) over as many tasks as its size needs, while each task still
    writes to one or two folders only.  The task count defaults to
    ``spark.sql.shuffle.partitions``.

    To find the ranges, Spark reads ``df`` an additional time.  A caller that
    knows the ``rows`` of every folder passes them as ``folder_rows`` (one row
    per folder) and saves that: tasks then get equal stretches of the folders laid end to end.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    if folder_rows is None:
        return df.withColumn("_spread", spread).repartitionByRange(n, *folder_cols, "_spread") \
            .sortWithinPartitions(*folder_cols).drop("_spread")
    folders = folder_rows.select(
        *[F.col(c).alias(f"_{c}") for c in folder_cols], F.col("rows").alias("_rows"),
        (F.sum("rows").over(Window.orderBy(*folder_cols)) - F.col("rows")).alias("_before"),
        F.ceil(F.sum("rows").over(Window.partitionBy()) / n).alias("_per_task"))
    same_folder = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in folder_cols]
    task = F.floor((F.col("_before") + F.pmod("_spread", "_rows")) / F.col("_per_task")).cast("int")
    return df.withColumn("_spread", spread).join(F.broadcast(folders), same_folder, "left") \
        .repartitionById(n, task).sortWithinPartitions(*folder_cols).select(*df.columns)


def write_partitioned_by_month(df: DataFrame, path: str, time_col: str, sort_by: list[str] | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` with one folder per month of ``time_col`` and reads it back.

    Rows are clustered by month before the write, so each task writes one
    or two months rather than one small file per month per task, and a busy
    month is split over several tasks.
    """
    out = df.withColumn("yyyymm", yyyymm(F.col(time_col)))
    if sort_by:
        out = out.repartitionByRange("yyyymm", *sort_by).sortWithinPartitions("yyyymm", *sort_by)
    else:
        out = cluster_for_folders(out, ["yyyymm"])
    out.write.mode(mode).partitionBy("yyyymm").parquet(path)
    return df.sparkSession.read.parquet(path)


ORDER_SORT_KEY = ["order_date", "shop_id", "sku_id", "order_id", "line_id"]


def write_monthly(df: DataFrame, path: str, date_col: str = "order_date",
                  sort_by: list[str] = tuple(ORDER_SORT_KEY)) -> DataFrame:
    """Lays a fact table out by month, sorted on its compound key within each month.

    A range partitioning on the sort key spreads even a hot month over many
    tasks, and every file holds a contiguous key range.
    """
    out = df.withColumn("yyyymm", yyyymm(F.col(date_col)))
    out = out.repartitionByRange(*[F.col("yyyymm")] + [F.col(c) for c in sort_by]).sortWithinPartitions(
        "yyyymm", *sort_by)
    out.write.partitionBy("yyyymm").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, schema, path: str, defaults: dict | None = None) -> int:
    """Appends rows that name a subset of a table's columns, cast to the table's types.

    Omitted columns take their default (a Column or a constant; ``ingest_time``
    defaults to the time of the write) or null.  Returns the rows written.
    """
    from pyspark.sql import Column
    defaults = {"ingest_time": F.current_timestamp(), **(defaults or {})}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif f.name in defaults:
            d = defaults[f.name]
            c = d if isinstance(d, Column) else F.lit(d)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    out, written = df.select(*cols), Observation("appended")
    out.observe(written, F.count("*").alias("rows")).write.mode("append").parquet(path)
    return written.get["rows"]


def expire_rows(df: DataFrame, ts_col: str, ttl: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Rows still alive under a time-to-live: ``ts + ttl > as_of``.  On a month-partitioned
    table the derived month bound lets whole months be skipped at planning time."""
    cutoff = as_of - ttl
    cond = F.col(ts_col) > F.lit(cutoff)
    if "yyyymm" in df.columns:
        # The month folders may follow a local calendar; a day of slack covers any UTC offset.
        early = cutoff - dt.timedelta(days=1)
        cond = cond & (F.col("yyyymm") >= F.lit(early.year * 100 + early.month))
    return df.where(cond)


def shard_of(key: str, n: int):
    """A fixed function of the key: 1 + pmod(xxhash64(key), n)."""
    return (F.pmod(F.xxhash64(F.col(key)), F.lit(n)) + 1).cast("int")


def write_sharded(df: DataFrame, path: str, key: str, n: int) -> DataFrame:
    """Splits a table into ``n`` shards by key hash (one folder per shard).

    Equal keys share a shard folder; a hot key's rows are still written by
    several tasks, since the write clusters on the shard plus a row hash.
    """
    out = df.withColumn("shard", shard_of(key, n))
    cluster_for_folders(out, ["shard"]).write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_copies(spark: SparkSession, locations: list[tuple[int, int, str]], all_replicas: bool = False) -> DataFrame:
    """Reads a sharded, replicated table as one.

    ``locations`` lists ``(shard, replica, path)``.  By default one replica per
    shard is read (the lowest-numbered); ``all_replicas`` reads every copy,
    duplicates included.  Only paths are chosen on the driver; the rows are
    read by a single scan over the chosen folders, tagged by shard and replica.
    """
    chosen = {}
    for shard, replica, path in sorted(locations):
        if all_replicas or shard not in chosen:
            chosen[(shard, replica) if all_replicas else shard] = (shard, replica, path)
    parts = [spark.read.parquet(p).withColumn("shard", F.lit(s).cast("int")).withColumn("replica", F.lit(r).cast("int"))
             for s, r, p in chosen.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def readable_size(bytes_col) -> F.Column:
    """Bytes as text in binary units with two decimals, e.g. '1.50 MiB'."""
    b = bytes_col.cast("double")
    units = ["B", "KiB", "MiB", "GiB", "TiB", "PiB"]
    expr = None
    for i, u in enumerate(units):
        cond = b < F.lit(1024.0 ** (i + 1)) if i < len(units) - 1 else F.lit(True)
        txt = F.format_string("%.2f " + u, b / F.lit(1024.0 ** i))
        expr = F.when(cond, txt) if expr is None else expr.when(cond, txt)
    return expr


def table_storage_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and on-disk size per stored table, most rows first, then name.

    Rows come from one pass over each table grouped by file; sizes from the
    files' own ``_metadata.file_size``, so nothing is listed on the driver.
    """
    parts = []
    for name, df in tables.items():
        per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("sz")) \
            .groupBy("f").agg(F.count("*").alias("rows"), F.max("sz").alias("bytes"))
        parts.append(per_file.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"),
                                  F.count("*").alias("files"))
                     .select(F.lit(name).alias("table_name"), "rows", "bytes", "files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
            .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("bigint"))
            .withColumn("readable_size", readable_size(F.col("bytes")))
            .orderBy(F.desc("rows"), "table_name"))


def expire_month_partitions(spark: SparkSession, table_path: str, ts_col: str, ttl: dt.timedelta,
                            as_of: dt.datetime, out_path: str) -> DataFrame:
    """Applies a time-to-live to a month-partitioned table, rewriting only months holding expired rows.

    Rows with ``ts + ttl > as_of`` stay.  Months whose rows all stay are read
    in place and never copied; months holding expired rows are rewritten,
    with their survivors only, under ``out_path``.  The result is the union.
    Rollups built earlier are separate tables and keep what expired rows
    contributed.  The original folder is left as it was: removing its
    superseded months is for whoever owns that folder.
    """
    base = spark.read.parquet(table_path)
    cutoff = F.lit(as_of - ttl)
    months = base.groupBy("yyyymm").agg(F.min(ts_col).alias("lo"))
    affected = [r["yyyymm"] for r in months.where(F.col("lo") <= cutoff).select("yyyymm").collect()]
    keep = F.col(ts_col) > cutoff
    untouched = base.where(~F.col("yyyymm").isin(affected)) if affected else base
    if not affected:
        return untouched
    rewritten = base.where(F.col("yyyymm").isin(affected) & keep)
    cluster_for_folders(rewritten, ["yyyymm"]).write.partitionBy("yyyymm").parquet(out_path)
    return untouched.unionByName(spark.read.schema(base.schema).parquet(out_path))

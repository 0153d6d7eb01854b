"""A table by month that takes appended batches and is compacted while others read it.

Every write is a folder of its own below the table: ``write=batch-<n>`` holds appended rows, ``write=base-<n>`` months that
were rewritten.  A month is made of its newest base and the batches after it.  A folder counts once it was written whole, so
readers see all of a batch or none, and a month before or after its compaction.  Appends and compactions take turns; readers
may come at any time.  Nothing is deleted: folders that no month is made of any more are for the table's owner to remove.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.functions.frames import yyyymm
from opslens.functions.joins import lookup_join
from opslens.operators.backup import compare_rows

FILE_BYTES = 128 << 20


class Folder(NamedTuple):
    """One month's part of one write."""

    path: str
    base: bool
    files: int
    size: int


def _listed(spark: SparkSession, path: str) -> list:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(folder)) if fs.exists(folder) else []


def _writes(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """Number, kind and folder of every write, also of those that were interrupted, oldest first."""
    names = [f.getPath().getName() for f in _listed(spark, path)]
    found = [(re.fullmatch(r"write=(batch|base)-(\d+)", name), name) for name in names]
    return sorted((int(m[2]), m[1], f"{path}/{name}") for m, name in found if m)


def month_folders(spark: SparkSession, path: str) -> dict[int, list[Folder]]:
    """The folders that each month is made of now."""
    months: dict[int, list[Folder]] = {}
    for _, kind, write in _writes(spark, path):
        parts = _listed(spark, write)
        if not any(p.getPath().getName() == "_SUCCESS" for p in parts):
            continue
        for name in (p.getPath().getName() for p in parts if p.getPath().getName().startswith("yyyymm=")):
            files = [f for f in _listed(spark, f"{write}/{name}") if f.getPath().getName()[0] not in "._"]
            folder = Folder(f"{write}/{name}", kind == "base", len(files), sum(f.getLen() for f in files))
            month = int(name[len("yyyymm="):])
            months[month] = [folder] if folder.base else [*months.get(month, []), folder]
    return months


def _read(spark: SparkSession, path: str, schema: T.StructType, months: dict[int, list[Folder]]) -> DataFrame:
    folders = [f.path for parts in months.values() for f in parts]
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("yyyymm", T.IntegerType())]))
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("write")


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows as they are now, with their month as ``yyyymm``."""
    return _read(spark, path, schema, month_folders(spark, path))


def _new_write(spark: SparkSession, path: str, kind: str) -> str:
    writes = _writes(spark, path)
    return f"{path}/write={kind}-{writes[-1][0] + 1 if writes else 1}"


def append_batch(rows: DataFrame, path: str, date_col: str) -> None:
    """Adds rows to the months that they belong to, all at once.

    Adaptive execution gives a small batch one file for each month, and splits months that fill several tasks.
    """
    by_month = rows.withColumn("yyyymm", yyyymm(F.col(date_col))).hint("rebalance", "yyyymm")
    by_month.write.partitionBy("yyyymm").parquet(_new_write(rows.sparkSession, path, "batch"))


def _file_numbers(rows: DataFrame, date_col: str, files: dict[int, int]) -> DataFrame:
    """Adds ``_file``, the number of the file that each row goes to: a month's files follow its days and hold equally many rows.

    A day that fills several files is dealt over them by a hash of the row.
    """
    first, plan = 0, []
    for month, n in sorted(files.items()):
        plan.append((month, first, n))
        first += n
    so_far = Window.partitionBy("yyyymm").orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    days = rows.groupBy("yyyymm", date_col).agg(F.count("*").alias("_n")) \
        .withColumn("_end", F.sum("_n").over(so_far)).withColumn("_all", F.sum("_n").over(Window.partitionBy("yyyymm"))) \
        .join(rows.sparkSession.createDataFrame(plan, "yyyymm int, _first int, _files int"), "yyyymm")
    dealt = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / F.lit(float(1 << 53))
    place = (F.col("_end") - F.col("_n") * (1 - dealt)) / F.col("_all")
    number = F.col("_first") + F.least(F.floor(place * F.col("_files")), F.col("_files") - 1)
    return lookup_join(rows, days, ["yyyymm", date_col], "inner").select(*rows.columns, number.cast("int").alias("_file"))


def compact_months(spark: SparkSession, path: str, schema: T.StructType, date_col: str, sort_by: list[str],
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrites every month that batches were added to, into files of about ``file_bytes`` sorted by ``sort_by``.

    A month never gets more files than it had.  Months without new batches
    stay as they are, so a second compaction writes nothing.  Dates must not be null.

    Returns a row per month: ``yyyymm``, ``rows``, ``changed_rows`` (rows lost
    plus rows added, on all columns and with copies counted: 0 after a sound
    run), ``files_before``, ``files_after``.
    """
    before = month_folders(spark, path)
    had = _read(spark, path, schema, before)
    size = {m: (sum(f.files for f in parts), sum(f.size for f in parts)) for m, parts in before.items() if not all(f.base for f in parts)}
    files = {m: min(n, n_bytes // file_bytes + 1) for m, (n, n_bytes) in size.items()}
    if files:
        rows = _file_numbers(had.where(F.col("yyyymm").isin(list(files))), date_col, files)
        rows.repartitionById(sum(files.values()), F.col("_file")).drop("_file").sortWithinPartitions("yyyymm", *sort_by) \
            .write.partitionBy("yyyymm").parquet(_new_write(spark, path, "base"))
    after = month_folders(spark, path)
    counts = [(m, sum(f.files for f in before[m]), sum(f.files for f in after[m])) for m in sorted(before)]
    changes = compare_rows(had, _read(spark, path, schema, after), ["yyyymm"])
    return changes.join(spark.createDataFrame(counts, "yyyymm int, files_before long, files_after long"), "yyyymm").select(
        "yyyymm", F.col("restored_rows").alias("rows"), (F.col("missing_rows") + F.col("extra_rows")).alias("changed_rows"),
        "files_before", "files_after")

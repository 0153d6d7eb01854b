"""Metadata files of database snapshots: small text files of ``key=value`` lines, one per snapshot.

Each file becomes one row.  A line splits at its first ``=``, lines without one are ignored, and the last of a repeated
key counts.  The file name carries the host and the time of the snapshot: ``<host>__<epoch microseconds>.meta``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\r\n\f\x0b"
NAME = r"^(.*)__(-?[0-9]+)\.meta$"


def metadata_file_name(host: str, ts_micros: int) -> str:
    return f"{host}__{ts_micros}.meta"


def _last_value(pairs: str, key: str) -> Column:
    found = F.filter(pairs, lambda p: p["key"] == key)
    return F.when(F.size(found) > 0, F.element_at(found, -1)["value"])


def read_snapshot_metadata(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``hostname``, ``ts``, ``mysql_version`` (leading x.y.z), ``clone_dir`` and ``gtid_executed``.

    The executed set loses its white space, also where that is written as the characters ``\\n`` or ``\\r``; it is not
    checked otherwise.  A missing version or set is empty, another missing key null.
    An empty file has no row.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file"), F.col("content").cast("string").alias("value"))

    def pair(line):
        at = F.instr(line, "=")
        return F.struct(F.trim(F.substring(line, F.lit(1), at - 1), F.lit(BLANKS)).alias("key"),
                        F.trim(F.substring(line, at + 1, F.length(line)), F.lit(BLANKS)).alias("value"))

    lines = F.filter(F.split("value", "\n"), lambda line: F.instr(line, "=") > 0)
    pairs = files.select("file", F.transform(lines, pair).alias("pairs"))
    version = F.regexp_extract(_last_value("pairs", "mysql_version"), r"^[0-9]+\.[0-9]+\.[0-9]+", 0)
    executed = F.regexp_replace(F.regexp_replace(_last_value("pairs", "gtid_executed"), r"\\[nr]", ""), r"\s+", "")
    return pairs.select(
        _last_value("pairs", "hostname").alias("hostname"), F.timestamp_micros(F.regexp_extract("file", NAME, 2).try_cast("long")).alias("ts"),
        F.coalesce(version, F.lit("")).alias("mysql_version"), _last_value("pairs", "clone_dir").alias("clone_dir"),
        F.coalesce(executed, F.lit("")).alias("gtid_executed"))

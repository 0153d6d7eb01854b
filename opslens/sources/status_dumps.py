"""Archived replica status dumps: text files of ``Key: value`` lines, one file per poll.

Files are read as text lines in parallel; each line splits at its first
colon (both parts trimmed), old and new field names are unified, and the
lines of one file are folded into one row.  The file name carries the host
and the poll time: ``<host>__<epoch microseconds>.status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Status fields under their old and new names, and the column each becomes.
FIELD_NAMES = {
    "Master_Host": "source_host", "Source_Host": "source_host",
    "Slave_IO_Running": "io_running", "Replica_IO_Running": "io_running",
    "Slave_SQL_Running": "sql_running", "Replica_SQL_Running": "sql_running",
    "Seconds_Behind_Master": "seconds_behind", "Seconds_Behind_Source": "seconds_behind",
}
COLUMNS = ["source_host", "io_running", "sql_running", "seconds_behind"]


def dump_file_name(host: str, ts_micros: int) -> str:
    return f"{host}__{ts_micros}.status"


def read_status_dumps(spark: SparkSession, path: str) -> DataFrame:
    """One row per poll file: host, ts and the unified status fields."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("f"), "value")
    kv = lines.where(F.instr("value", ":") > 0).select(
        "f", F.trim(F.substring_index("value", ":", 1)).alias("k"),
        F.trim(F.expr("substring(value, instr(value, ':') + 1)")).alias("v"))
    mapping = F.create_map(*[x for k, c in FIELD_NAMES.items() for x in (F.lit(k), F.lit(c))])
    kv = kv.select("f", F.element_at(mapping, F.col("k")).alias("c"), "v").where(F.col("c").isNotNull())
    rows = kv.groupBy("f").agg(*[F.max(F.when(F.col("c") == c, F.col("v"))).alias(c) for c in COLUMNS])
    stem = F.regexp_extract("f", r"^(.*)__([0-9]+)\.status$", 1)
    micros = F.regexp_extract("f", r"^(.*)__([0-9]+)\.status$", 2).try_cast("long")
    return rows.select(stem.alias("host"), F.timestamp_micros(micros).alias("ts"), *COLUMNS)

"""Backup manifests: nested JSON results flattened to one row per batch and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_FORMAT = "ck_backup_manifest"
MANIFEST_VERSION = 1
LOCAL_TZ = "+08:00"

# Fields of one results entry, all carried as text in the manifest.
RESULT_FIELDS = ["host", "shard", "replica", "target_rel_path", "status", "error", "num_files",
                 "compressed_size", "uncompressed_size", "start_time", "end_time"]
RESULTS_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RESULT_FIELDS]))


def local_time(text_col) -> F.Column:
    """Local UTC+8 wall-clock text to a timestamp; unreadable text gives null instead of failing the job."""
    return F.to_utc_timestamp(F.try_to_timestamp(F.trim(text_col)), LOCAL_TZ)


def _number(text_col: str, type_name: str) -> F.Column:
    """Trimmed numeric text cast to ``type_name``; malformed text gives null instead of failing the job."""
    return F.trim(text_col).try_cast(type_name)


def manifest_problem() -> F.Column:
    """Null for a valid manifest, else 'format', 'version' or 'empty' (first failing check)."""
    results = F.from_json("results", RESULTS_SCHEMA)
    return (F.when(F.col("manifest_format") != MANIFEST_FORMAT, F.lit("format"))
            .when(F.col("manifest_version") != MANIFEST_VERSION, F.lit("version"))
            .when(F.coalesce(F.size(results), F.lit(0)) <= 0, F.lit("empty")))


def flatten_manifests(manifests: DataFrame) -> DataFrame:
    """One row per results entry, or one row with null shard fields when there are none."""
    m = manifests.select("batch_id", "cluster_name", "backup_mode", manifest_problem().alias("problem"),
                         F.explode_outer(F.from_json("results", RESULTS_SCHEMA)).alias("r"))
    return m.select(
        "batch_id", "cluster_name", "backup_mode",
        _number("r.shard", "int").alias("shard"), _number("r.replica", "int").alias("replica"),
        F.col("r.host").alias("host"), F.col("r.status").alias("status"),
        _number("r.num_files", "bigint").alias("num_files"),
        _number("r.compressed_size", "bigint").alias("compressed_size"),
        _number("r.uncompressed_size", "bigint").alias("uncompressed_size"),
        local_time(F.col("r.start_time")).alias("start_time"), local_time(F.col("r.end_time")).alias("end_time"),
        "problem")

"""The stored index of a log archive, and its purge.

Each state of the index is a folder ``version=<n>`` of its own, and the newest one that was written whole counts.  A purge
that stops half-way therefore leaves the index as it was.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from opslens.operators.changelog import SEG, purge_actions


def _versions(spark: SparkSession, path: str) -> list[int]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [f.getPath() for f in fs.listStatus(folder)]
    whole = [p.getName() for p in found if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(name[len("version="):]) for name in whole if re.fullmatch(r"version=\d+", name))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The entries ``(instance, segment)`` of the index as it is now; an index never written has none."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], "instance string, segment string")
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def write_index(index: DataFrame, path: str) -> None:
    """Replaces the stored index."""
    versions = _versions(index.sparkSession, path)
    # What an interrupted write left under this number is replaced too.
    index.select(*SEG).write.mode("overwrite").parquet(f"{path}/version={versions[-1] + 1 if versions else 1}")


def purge_index(spark: SparkSession, path: str, archive: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    """Drops index entries whose segment has expired or is gone from the archive, and returns what was done with each.

    A second purge at the same time removes nothing.
    """
    before = read_index(spark, path)
    actions = purge_actions(before, archive, days, as_of)
    write_index(actions.where("action = 'keep'"), path)
    return actions

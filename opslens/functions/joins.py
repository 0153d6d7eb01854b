"""Joins with small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opslens.session import new_work_dir


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Joins a lookup table that is worked out once and stored.

    The planner then knows its size from its files: below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, and a larger one
    is joined by shuffling both sides, with adaptive skew handling.
    """
    path = new_work_dir(small.sparkSession, "lookup")
    small.write.parquet(path)
    return big.join(small.sparkSession.read.schema(small.schema).parquet(path), on, how)

"""Helpers shared by the training-data operators: written intermediates and checked lookups."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.session import new_work_dir

#: Rows that a lookup side may have to be broadcast; its rows are a few numbers or short strings each.
LOOKUP_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    Later steps start from the files, so a lost executor never makes them
    run the steps before again, and values such as row numbers stay fixed.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, row: str = "_row") -> DataFrame:
    """``df`` in the work folder with a column that tells its rows apart, equal rows included."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name)


def with_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Joins a stored lookup table, which is broadcast only if its counted rows are few.

    A longer one is joined by shuffling both sides, where adaptive execution
    splits a key that holds many rows.
    """
    few = lookup.limit(LOOKUP_ROWS + 1).count() <= LOOKUP_ROWS
    return df.join(F.broadcast(lookup) if few else lookup, on, how)


def clean_column(taken, name: str) -> str:
    """``name``, with underscores before it until no column of ``taken`` has it in any letter case."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = "_" + name
    return name


def by_bytes(batches, limit: int = 4 << 20):
    """Cuts Arrow batches so that the texts of each part have at most ``limit`` bytes; a longer row comes alone."""
    for batch in batches:
        sizes = sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype("int64")
                    for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type))
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(batch):
            yield batch.slice(start)

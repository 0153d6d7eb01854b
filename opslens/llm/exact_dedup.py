"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after deleting spaces, tabs and line
breaks.  Records are partitioned by a digest of that normal form; a bucket
whose contents are too large is partitioned again by more of the digest, until
each fits a hash table in one task.  The table compares complete contents.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import by_bytes, clean_column, numbered, stored

BLANKS = b" \t\n\v\f\r"
#: Bytes of distinct contents that one table may hold.
TABLE_BYTES = 64 << 20
#: Bytes of distinct contents that a task holds while it looks for copies in its own input.
LOCAL_BYTES = 16 << 20
#: Bytes of contents that are handed on at once.
BATCH_BYTES = 4 << 20
#: Bytes of contents for a task, which fills the tables of its buckets one after the other.
TASK_BYTES = 32 << 20

_RECORDS = T.StructType([
    T.StructField("row", T.LongType()), T.StructField("first_row", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("chars", T.LongType()),
    T.StructField("copies", T.LongType()), T.StructField("digest", T.BinaryType()),
    T.StructField("size", T.LongType()), T.StructField("content", T.BinaryType()),
])
_CLASSES = T.StructType([
    T.StructField("first_row", T.LongType()), T.StructField("keep_row", T.LongType()),
    T.StructField("keep_id", T.LongType()), T.StructField("group_size", T.LongType()),
    T.StructField("text_sha256", T.StringType()),
])


def _rank(chars: int, id_: int | None, row: int) -> tuple:
    """Sorts the row that stays first: longest text, then smallest id (none last), then first row."""
    return (-chars, id_ is None, id_ or 0, row)


def _local_tables(batches):
    """A record for each row, and one with the content for each distinct text that a stretch of the input holds."""
    schema = pa.schema([(f.name, {T.LongType(): pa.int64(), T.BinaryType(): pa.binary()}[f.dataType]) for f in _RECORDS])
    table: dict[bytes, list] = {}
    held = 0

    def contents():
        part, size = [], 0
        while table:  # emptied on the way, so that no content is held twice for long
            body, (first, best, copies) = table.popitem()
            part.append({"row": best[3], "first_row": first, "id": None if best[1] else best[2], "chars": -best[0],
                         "copies": copies, "digest": hashlib.sha256(body).digest(), "size": len(body), "content": body})
            size += len(body) + 200
            if size > BATCH_BYTES or not table:
                yield pa.RecordBatch.from_pylist(part, schema)
                part, size = [], 0

    for batch in by_bytes(batches):
        rows = []
        for row, id_, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            body = text.encode().translate(None, BLANKS)
            rank = _rank(len(text), id_, row)
            entry = table.get(body)
            if entry is None:
                entry = table[body] = [row, rank, 0]
                held += len(body) + 200
            entry[1] = min(entry[1], rank)
            entry[2] += 1
            rows.append({"row": row, "first_row": entry[0], "id": id_})
        yield pa.RecordBatch.from_pylist(rows, schema)
        if held > LOCAL_BYTES:
            yield from contents()
            held = 0
    yield from contents()


def _bucket_tables(batches):
    """For each record with a content, the row that stays of all equal ones. Rows come bucket by bucket."""
    schema = pa.schema([("first_row", pa.int64()), ("keep_row", pa.int64()), ("keep_id", pa.int64()),
                        ("group_size", pa.int64()), ("text_sha256", pa.string())])
    bucket, table = None, {}

    def classes():
        out = [(first, best[3], None if best[1] else best[2], copies, digest)
               for firsts, best, copies, digest in table.values() for first in firsts]
        for start in range(0, len(out), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[start:start + 50_000]), schema.types)],
                                             schema=schema)

    for batch in by_bytes(batches):
        for b, row, first, id_, chars, copies, digest, body in zip(*(c.to_pylist() for c in batch.columns)):
            if b != bucket:
                yield from classes()
                bucket, table = b, {}
            rank = _rank(chars, id_, row)
            entry = table.get(body)
            if entry is None:
                table[body] = [[first], rank, copies, digest.hex()]
            else:
                entry[0].append(first)
                entry[1] = min(entry[1], rank)
                entry[2] += copies
    yield from classes()


def _prefix(bits: int) -> Column:
    """A bucket's name: how many bits of the digest tell it (at most 60), and those bits."""
    head = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    return F.struct(F.lit(bits).alias("bits"), F.shiftright(head, 60 - bits).alias("head"))


def _with_buckets(records: DataFrame, table_bytes: int) -> tuple[DataFrame, int]:
    """Adds the bucket of each record: as many digest bits as it takes for the bucket's contents to fit a table.

    Also returns the bytes of all distinct contents.

    Only digests and sizes are read to plan this.  A bucket that holds one
    content is never split, whatever its size.
    """
    sizes = records.groupBy("digest").agg(F.max("size").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # several buckets for each task, so that tasks come out about equally large
    bits = min(60, max(0, (2 * total // min(table_bytes, TASK_BYTES // 8))).bit_length())
    out = records.withColumn("bucket", _prefix(bits))
    placed = sizes.withColumn("bucket", _prefix(bits))
    while bits < 60:
        too_large = (placed.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                     .where((F.col("size") > table_bytes) & (F.col("n") > 1)).select("bucket", F.lit(True).alias("split")))
        too_large = stored(too_large, "split_buckets")
        if too_large.isEmpty():
            break
        bits = min(60, bits + 4)
        finer = F.when(F.col("split"), _prefix(bits)).otherwise(F.col("bucket"))
        out = out.join(too_large, "bucket", "left").withColumn("bucket", finer).drop("split")
        placed = placed.join(too_large, "bucket", "left").withColumn("bucket", finer).drop("split")
    return out, total


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Finds equal texts; of each group, the longest original stays, then the one with the smallest id.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without blanks), and
    ``row_col`` if given.  A null text counts as empty, and empty texts are
    equal to each other.  A null id comes after all others.  Of rows that
    also share their id, exactly one is kept.  An empty table gives none.

    Copies within a stretch of one task's input meet there first, so a text
    that makes up a third of the table sends its content on once per stretch.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    records = stored(rows.mapInArrow(_local_tables, _RECORDS), "dedup_records")
    contents, total = _with_buckets(records.where("digest IS NOT NULL"), table_bytes)
    classes = (contents.select("bucket", "row", "first_row", "id", "chars", "copies", "digest", "content")
               .repartition(1 + total // TASK_BYTES, "bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_tables, _CLASSES))
    out = records.where("digest IS NULL").select("row", "first_row", "id").join(classes, "first_row")
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                      "text_sha256", *([F.col("row").alias(row_col)] if row_col else []))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_dedup` keeps, with all their columns."""
    row = clean_column(docs.columns, "_row")
    docs = numbered(docs, "dedup_input", row)
    kept = exact_dedup(docs, id_col, text_col, row).where("kept").select(row)
    return docs.join(kept, row, "left_semi").drop(row)

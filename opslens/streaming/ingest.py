"""Streaming ingest of raw fact rows into month-partitioned fact tables, once per id.

Each micro-batch: invalid rows go unchanged to a quarantine table; valid rows
are collapsed by id, rows whose id an earlier batch already stored are
dropped (an anti join against only the months the batch touches, so
partition pruning bounds the lookup), and the rest are appended under the
month of their local date.  Late rows of any age are kept.  Both outputs are
written per batch id, so a replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.functions.frames import one_per_id, yyyymm
from opslens.functions.redact import redact_sql_text
from opslens.sources.tables import SCHEMAS
from opslens.streaming.common import read_batches, read_stream, run_until_drained, write_batch

ACTION_TYPES = ["view", "search", "add_cart", "checkout", "pay_success"]


@dataclass
class IngestSpec:
    table: str
    id_col: str
    date_col: str
    valid: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] = staticmethod(lambda df: df)


def _no_nulls(cols: list[str]) -> Column:
    c = F.lit(True)
    for x in cols:
        c = c & F.col(x).isNotNull()
    return c


def order_lines_spec() -> IngestSpec:
    cols = [c for c in SCHEMAS["order_lines"].fieldNames() if c != "ingest_time"]
    return IngestSpec(
        "order_lines", "line_id", "order_date",
        lambda: F.coalesce(_no_nulls(cols) & (F.col("gross_amount") == F.col("qty").cast("decimal(10,0)") * F.col("unit_price")), F.lit(False)),
        lambda df: df.withColumn("ingest_time", F.coalesce("ingest_time", F.current_timestamp())))


def order_lines_rollup_spec() -> IngestSpec:
    """Order lines for rollups: every delivered line counts, once per line_id."""
    return IngestSpec("order_lines", "line_id", "order_date", lambda: F.lit(True))


def user_actions_spec() -> IngestSpec:
    return IngestSpec("user_actions", "event_id", "event_date",
                      lambda: F.coalesce(F.col("event_type").isin(ACTION_TYPES), F.lit(False)))


def slow_queries_spec() -> IngestSpec:
    return IngestSpec("slow_queries", "log_id", "log_date", lambda: F.lit(True),
                      lambda df: df.withColumn("sample_sql", redact_sql_text(F.col("sample_sql"))))


def _stored(spark: SparkSession, spec: IngestSpec, table_path: str, months: list[int] | None = None) -> DataFrame:
    """The fact table with its month and batch; only the folders of ``months`` if given."""
    schema = T.StructType([*SCHEMAS[spec.table].fields, T.StructField("yyyymm", T.IntegerType())])
    return read_batches(spark, table_path, schema, None if months is None else [
        f"yyyymm={'__HIVE_DEFAULT_PARTITION__' if m is None else m}" for m in months])


def new_rows(spark: SparkSession, batch: DataFrame, spec: IngestSpec, table_path: str, batch_id: int) -> DataFrame:
    """Valid rows of a batch whose id no earlier batch stored, one per id.

    The lookup of stored ids lists and reads only the folders of the months
    that the batch spans.  In them the local days and the id range let Parquet
    statistics skip row groups, so a micro-batch does not scan whole months of
    history to find its few re-deliveries.
    """
    rows = one_per_id(batch, spec.id_col).withColumn("yyyymm", yyyymm(F.col(spec.date_col)))
    span = rows.agg(F.collect_set("yyyymm").alias("months"), F.collect_set(spec.date_col).alias("days"),
                    F.min(spec.id_col).alias("lo"), F.max(spec.id_col).alias("hi")).first()
    if span["lo"] is None:
        return rows
    seen = _stored(spark, spec, table_path, span["months"]).where(
        F.col(spec.date_col).isin(span["days"]) & F.col(spec.id_col).between(span["lo"], span["hi"])
        & (F.col("batch_id") < batch_id)).select(spec.id_col)
    return rows.join(seen, spec.id_col, "left_anti")


def ingest_batch(spec: IngestSpec, table_path: str, quarantine_path: str,
                 extra: Callable[[DataFrame, int], None] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("_ok", spec.valid()).persist()
        write_batch(batch.where(~F.col("_ok")).drop("_ok"), quarantine_path, batch_id)
        fresh = new_rows(spark, spec.prepare(batch.where(F.col("_ok")).drop("_ok")), spec, table_path, batch_id)
        write_batch(fresh, table_path, batch_id, ["yyyymm"])
        if extra is not None:
            months = [r["yyyymm"] for r in fresh.select("yyyymm").distinct().collect()]
            added = _stored(spark, spec, table_path, months).where(F.col("batch_id") == batch_id)
            extra(added.drop("batch_id", "yyyymm"), batch_id)
        batch.unpersist()
    return handle


def ingest_stream(spark: SparkSession, spec: IngestSpec, landing: str, table_path: str, quarantine_path: str,
                  checkpoint: str, files_per_batch: int | None = None, stop_after_batches: int | None = None,
                  extra: Callable[[DataFrame, int], None] | None = None):
    """Runs the ingest of ``landing`` into ``table_path`` until the input is drained (or stopped early)."""
    stream = read_stream(spark, landing, SCHEMAS[spec.table], files_per_batch)
    w = stream.writeStream.foreachBatch(ingest_batch(spec, table_path, quarantine_path, extra))
    return run_until_drained(w, checkpoint, stop_after_batches)


def read_fact_table(spark: SparkSession, spec: IngestSpec, table_path: str) -> DataFrame:
    cols = SCHEMAS[spec.table].fieldNames()
    return _stored(spark, spec, table_path).select(*cols)

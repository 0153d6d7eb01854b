"""Declared schemas of the fleet tables, and readers that apply them.

Nothing is inferred: every reader takes the declared ``StructType`` so that a
drifted file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()), T.StructField("shop_id", T.LongType()),
        T.StructField("sku_id", T.LongType()), T.StructField("category_id", T.IntegerType()),
        T.StructField("order_ts", T.TimestampType()), T.StructField("order_date", T.DateType()),
        T.StructField("qty", T.ShortType()), T.StructField("unit_price", MONEY),
        T.StructField("gross_amount", MONEY), T.StructField("discount_amount", MONEY),
        T.StructField("pay_amount", MONEY), T.StructField("pay_channel", T.StringType()),
        T.StructField("order_status", T.StringType()), T.StructField("ingest_time", T.TimestampType()),
    ]),
    "user_actions": T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()), T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()), T.StructField("shop_id", T.LongType()),
        T.StructField("sku_id", T.LongType()), T.StructField("event_type", T.StringType()),
        T.StructField("page", T.StringType()), T.StructField("referer", T.StringType()),
        T.StructField("device", T.StringType()), T.StructField("latency_ms", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "slow_queries": T.StructType([
        T.StructField("log_id", T.LongType()), T.StructField("log_time", T.TimestampType()),
        T.StructField("log_date", T.DateType()), T.StructField("instance_name", T.StringType()),
        T.StructField("db_name", T.StringType()), T.StructField("digest", T.StringType()),
        T.StructField("sample_sql", T.StringType()), T.StructField("query_time_ms", T.LongType()),
        T.StructField("rows_examined", T.LongType()), T.StructField("rows_sent", T.LongType()),
        T.StructField("tmp_tables", T.ShortType()), T.StructField("tmp_disk_tables", T.ShortType()),
        T.StructField("is_full_scan", T.ShortType()), T.StructField("user_name", T.StringType()),
        T.StructField("sql_type", T.StringType()), T.StructField("lock_time_ms", T.IntegerType()),
        T.StructField("read_bytes", T.LongType()), T.StructField("memory_peak", T.LongType()),
        T.StructField("success", T.ShortType()), T.StructField("client_ip", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "skus": T.StructType([
        T.StructField("sku_id", T.LongType()), T.StructField("shop_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()), T.StructField("brand", T.StringType()),
        T.StructField("sku_name", T.StringType()), T.StructField("list_price", MONEY),
        T.StructField("status", T.StringType()), T.StructField("updated_at", T.TimestampType()),
    ]),
    "metric_samples": T.StructType([
        T.StructField("target", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("labels", T.StringType()), T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "scrape_targets": T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()), T.StructField("db_port", T.IntegerType()),
        T.StructField("region", T.StringType()), T.StructField("cluster", T.StringType()),
        T.StructField("replication_set", T.StringType()), T.StructField("node_name", T.StringType()),
        T.StructField("topology", T.StringType()),
    ]),
    "binlog_events": T.StructType([
        T.StructField("instance", T.StringType()), T.StructField("segment", T.StringType()),
        T.StructField("pos", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.ShortType()), T.StructField("event_size", T.LongType()),
        T.StructField("source_uuid", T.StringType()), T.StructField("gno", T.LongType()),
    ]),
    "row_changes": T.StructType([
        T.StructField("instance", T.StringType()), T.StructField("segment", T.StringType()),
        T.StructField("pos", T.LongType()), T.StructField("row_no", T.ShortType()),
        T.StructField("ts", T.TimestampType()), T.StructField("source_uuid", T.StringType()),
        T.StructField("gno", T.LongType()), T.StructField("op", T.StringType()),
        T.StructField("account_id", T.LongType()), T.StructField("balance", MONEY),
        T.StructField("status", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "backup_markers": T.StructType([
        T.StructField("batch_id", T.StringType()), T.StructField("shard_num", T.ShortType()),
        T.StructField("replica_name", T.StringType()), T.StructField("marker_ts", T.TimestampType()),
        T.StructField("host", T.StringType()), T.StructField("tcp_port", T.IntegerType()),
    ]),
    "backup_manifests": T.StructType([
        T.StructField("manifest_format", T.StringType()), T.StructField("manifest_version", T.IntegerType()),
        T.StructField("batch_id", T.StringType()), T.StructField("cluster_name", T.StringType()),
        T.StructField("backup_mode", T.StringType()), T.StructField("safe_ts", T.StringType()),
        T.StructField("results", T.StringType()),
    ]),
    "check_results": T.StructType([
        T.StructField("run_id", T.StringType()), T.StructField("side", T.StringType()),
        T.StructField("check", T.StringType()), T.StructField("shard", T.IntegerType()),
        T.StructField("replica", T.IntegerType()), T.StructField("port", T.IntegerType()),
        T.StructField("host", T.StringType()), T.StructField("ip", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "sku_stock": T.StructType([
        T.StructField("snapshot_date", T.DateType()), T.StructField("shop_id", T.LongType()),
        T.StructField("sku_id", T.LongType()), T.StructField("onhand", T.LongType()),
        T.StructField("reserved", T.LongType()), T.StructField("in_transit", T.LongType()),
        T.StructField("safety_stock", T.IntegerType()),
    ]),
    "replica_gtid_sets": T.StructType([
        T.StructField("replica", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("ts", T.TimestampType()), T.StructField("gtid_executed", T.StringType()),
    ]),
    "alert_reports": T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("rule", T.StringType()),
        T.StructField("labels", T.StringType()), T.StructField("status", T.StringType()),
    ]),
    "replica_status": T.StructType([
        T.StructField("host", T.StringType()), T.StructField("ts", T.TimestampType()),
        T.StructField("source_host", T.StringType()), T.StructField("expected_source", T.StringType()),
        T.StructField("io_running", T.StringType()), T.StructField("sql_running", T.StringType()),
        T.StructField("seconds_behind", T.StringType()),
    ]),
}

# Each fact table's id column, event time, local day and ingest time.
FACT_TABLES = {
    "order_lines": {"id": "line_id", "ts": "order_ts", "day": "order_date"},
    "user_actions": {"id": "event_id", "ts": "event_ts", "day": "event_date"},
    "slow_queries": {"id": "log_id", "ts": "log_time", "day": "log_date"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one fleet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

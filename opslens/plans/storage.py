"""Layout jobs: monthly and sharded fact tables, storage statistics and the slow log's time-to-live."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opslens.operators import storage as ST
from opslens.session import new_work_dir
from opslens.sources.tables import read_table


def write_monthly(spark, tables_dir):
    out = ST.write_monthly(read_table(spark, tables_dir, "order_lines"), new_work_dir(spark, "order_lines_monthly"))
    return out.select("line_id", "order_date", "shop_id", "sku_id", "order_id", "pay_amount", "yyyymm")


WRITE_MONTHLY_SQL = """
SELECT line_id, order_date, shop_id, sku_id, order_id, pay_amount,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS yyyymm FROM order_lines
"""


def write_sharded(spark, tables_dir):
    out = ST.write_sharded(read_table(spark, tables_dir, "user_actions"), new_work_dir(spark, "user_actions_sharded"),
                           "user_id", 3)
    return out.select("event_id", "user_id", "shard")


def table_storage_stats(spark, tables_dir):
    return ST.table_storage_stats({n: read_table(spark, tables_dir, n)
                                   for n in ("order_lines", "user_actions", "slow_queries")})


SLOW_LOG_TTL = dt.timedelta(days=15)
SLOW_LOG_AS_OF = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def expire_slow_log(spark, tables_dir):
    """Lays the slow log out by month, then applies its 15-day TTL rewriting only affected months."""
    table = new_work_dir(spark, "slow_log_monthly")
    ST.write_partitioned_by_month(read_table(spark, tables_dir, "slow_queries"), table, "log_date",
                                  sort_by=["log_date", "instance_name", "digest", "log_time"])
    out = ST.expire_month_partitions(spark, table, "log_time", SLOW_LOG_TTL, SLOW_LOG_AS_OF,
                                     new_work_dir(spark, "slow_log_expired"))
    return out.select("log_id", "log_time", "instance_name", "digest", "query_time_ms")


EXPIRE_SLOW_LOG_SQL = """
SELECT log_id, log_time, instance_name, digest, query_time_ms FROM slow_queries
WHERE log_time + INTERVAL 15 DAY > TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

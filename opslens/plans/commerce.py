"""Shop, action and slow-log reports and rollups over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import commerce as C
from opslens.operators import versions as V
from opslens.operators import visits
from opslens.functions.frames import max_value, trailing_window
from opslens.operators.storage import append_rows
from opslens.sources.tables import SCHEMAS, read_table

FACTS = ("order_lines", "user_actions", "slow_queries")


def _facts(spark, tables_dir):
    return {n: read_table(spark, tables_dir, n) for n in FACTS}


def orders_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.orders_per_minute(read_table(spark, tables_dir, "order_lines"))


ORDERS_PER_MINUTE_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_ts, pay_amount FROM order_lines
           WHERE order_ts >= (SELECT max(order_ts) FROM order_lines) - INTERVAL 10 MINUTE)
SELECT date_trunc('minute', order_ts) AS minute, count(*) AS order_rows,
       CAST(round(sum(pay_amount), 2) AS DECIMAL(28,2)) AS pay_amount
FROM l GROUP BY 1
"""


def funnel_counts(spark, tables_dir):
    return C.funnel_counts(read_table(spark, tables_dir, "user_actions"))


FUNNEL_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT event_id, event_type, user_id FROM user_actions
           WHERE event_ts >= (SELECT max(event_ts) FROM user_actions) - INTERVAL 30 MINUTE
             AND event_type IN ('view', 'add_cart', 'pay_success'))
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS uv FROM a GROUP BY 1
"""


def funnel_counts_daily_approx(spark, tables_dir):
    return C.funnel_counts_daily_approx(read_table(spark, tables_dir, "user_actions"))


def top_shops(spark, tables_dir):
    return C.top_shops(read_table(spark, tables_dir, "order_lines"))


TOP_SHOPS_SQL = """
WITH l AS (SELECT DISTINCT line_id, shop_id, pay_amount FROM order_lines
           WHERE order_ts >= (SELECT max(order_ts) FROM order_lines) - INTERVAL 5 MINUTE),
s AS (SELECT shop_id, CAST(round(sum(pay_amount), 2) AS DECIMAL(28,2)) AS pay_gmv, count(*) AS order_lines
      FROM l GROUP BY shop_id)
SELECT CAST(row_number() OVER (ORDER BY pay_gmv DESC, shop_id) AS INTEGER) AS rank, shop_id, pay_gmv, order_lines
FROM s ORDER BY pay_gmv DESC, shop_id LIMIT 20
"""


def top_slow_digests(spark, tables_dir):
    return C.top_slow_digests(read_table(spark, tables_dir, "slow_queries"))


TOP_SLOW_DIGESTS_SQL = """
WITH q AS (SELECT DISTINCT log_id, digest, query_time_ms, rows_examined FROM slow_queries
           WHERE log_time >= (SELECT max(log_time) FROM slow_queries) - INTERVAL 30 MINUTE),
d AS (SELECT digest, count(*) AS cnt, round(avg(query_time_ms), 2) AS avg_ms, max(query_time_ms) AS pmax_ms,
             CAST(sum(rows_examined) AS BIGINT) AS rows_examined_sum FROM q GROUP BY digest)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, digest) AS INTEGER) AS rank, * FROM d
ORDER BY cnt DESC, digest LIMIT 20
"""


def shop_minute_rollup_table(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Writes the shop-minute rollup partitioned by month of the bucket and reads it back."""
    from opslens.operators.storage import write_partitioned_by_month
    roll = C.shop_minute_rollup(read_table(spark, tables_dir, "order_lines"))
    return write_partitioned_by_month(roll, out_path, "bucket_1m")


def shop_minute_rollup(spark, tables_dir):
    from opslens.session import new_work_dir
    return shop_minute_rollup_table(spark, tables_dir, new_work_dir(spark, "shop_minute_rollup")).drop("yyyymm")


SHOP_MINUTE_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_ts, shop_id, gross_amount, pay_amount, order_status FROM order_lines)
SELECT date_trunc('minute', order_ts) AS bucket_1m, shop_id, count(*) AS order_lines,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(CASE WHEN order_status IN ('paid','shipped','completed') THEN pay_amount ELSE 0 END) AS DECIMAL(28,2)) AS paid_gmv
FROM l GROUP BY 1, 2
"""


def sku_day_rollup(spark, tables_dir):
    from opslens.operators.storage import write_partitioned_by_month
    from opslens.session import new_work_dir
    roll = C.sku_day_rollup(read_table(spark, tables_dir, "order_lines"))
    return write_partitioned_by_month(roll, new_work_dir(spark, "sku_day_rollup"), "dt").drop("yyyymm")


SKU_DAY_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_date, shop_id, sku_id, qty, gross_amount, pay_amount, order_status
           FROM order_lines)
SELECT order_date AS dt, shop_id, sku_id, count(*) AS order_lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(CASE WHEN order_status IN ('paid','shipped','completed') THEN pay_amount ELSE 0 END) AS DECIMAL(28,2)) AS paid_gmv
FROM l GROUP BY 1, 2, 3
"""


def slow_digest_5m(spark, tables_dir):
    from opslens.operators.storage import write_partitioned_by_month
    from opslens.session import new_work_dir
    roll = C.slow_digest_5m(read_table(spark, tables_dir, "slow_queries"))
    return write_partitioned_by_month(roll, new_work_dir(spark, "slow_digest_5m"), "bucket_5m").drop("yyyymm")


SLOW_DIGEST_5M_SQL = """
WITH q AS (SELECT DISTINCT log_id, log_time, instance_name, db_name, digest, query_time_ms, rows_examined,
                  tmp_disk_tables, is_full_scan FROM slow_queries)
SELECT to_timestamp(floor(epoch(log_time) / 300) * 300) AS bucket_5m, instance_name, db_name, digest,
       count(*) AS cnt, CAST(sum(query_time_ms) AS BIGINT) AS total_query_ms, max(query_time_ms) AS max_query_ms,
       CAST(sum(rows_examined) AS BIGINT) AS rows_examined_sum, count(*) FILTER (WHERE tmp_disk_tables > 0) AS tmp_disk_cnt,
       count(*) FILTER (WHERE is_full_scan = 1) AS full_scan_cnt
FROM q GROUP BY 1, 2, 3, 4
"""


def slow_digest_1m(spark, tables_dir):
    """Per-minute digest counters from the whole slow log: the batch form of the streaming digest rollup,
    used to backfill or audit it."""
    return C.slow_digest_1m(read_table(spark, tables_dir, "slow_queries"))


SLOW_DIGEST_1M_SQL = """
WITH q AS (SELECT DISTINCT log_id, log_time, instance_name, db_name, digest, query_time_ms, tmp_disk_tables, is_full_scan
           FROM slow_queries)
SELECT date_trunc('minute', log_time) AS bucket_1m, instance_name, db_name, digest, count(*) AS cnt,
       CAST(sum(query_time_ms) AS BIGINT) AS total_query_ms, count(*) FILTER (WHERE is_full_scan = 1) AS full_scan_cnt,
       count(*) FILTER (WHERE tmp_disk_tables > 0) AS tmp_disk_cnt
FROM q GROUP BY 1, 2, 3, 4
"""


def recent_shop_rollup(spark, tables_dir):
    lines = read_table(spark, tables_dir, "order_lines")
    as_of = max_value(lines, "order_ts")
    # Minutes that start within the window hold no earlier line, so only the window is read.
    return C.recent_shop_rollup(C.shop_minute_rollup(trailing_window(lines, "order_ts", C.RECENT, as_of)), as_of)


RECENT_SHOP_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_ts, shop_id, gross_amount, pay_amount, order_status FROM order_lines),
r AS (SELECT date_trunc('minute', order_ts) AS bucket_1m, shop_id, count(*) AS order_lines,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(CASE WHEN order_status IN ('paid','shipped','completed') THEN pay_amount ELSE 0 END) AS DECIMAL(28,2)) AS paid_gmv
      FROM l GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY bucket_1m DESC, paid_gmv DESC, shop_id) AS INTEGER) AS rank, *
FROM r WHERE bucket_1m >= (SELECT max(order_ts) FROM order_lines) - INTERVAL 10 MINUTE
ORDER BY bucket_1m DESC, paid_gmv DESC, shop_id LIMIT 50
"""


def latest_skus(spark, tables_dir):
    return C.latest_skus(read_table(spark, tables_dir, "skus"))


LATEST_SKUS_SQL = """
SELECT sku_id, shop_id, category_id, brand, sku_name, list_price, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY updated_at DESC, file_row_number DESC) AS rn
  FROM read_parquet('{tables_dir}/skus.parquet', file_row_number = true)) WHERE rn = 1
"""


def category_day_gmv(spark, tables_dir):
    return C.category_day_gmv(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "skus"))


CATEGORY_DAY_GMV_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_date, sku_id, qty, gross_amount, pay_amount, order_status FROM order_lines),
d AS (SELECT sku_id, category_id, trim(brand) AS brand FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY updated_at DESC, file_row_number DESC) AS rn
        FROM read_parquet('{tables_dir}/skus.parquet', file_row_number = true)) WHERE rn = 1)
SELECT l.order_date AS dt, CAST(coalesce(d.category_id, -1) AS INTEGER) AS category_id, coalesce(d.brand, 'unknown') AS brand,
       count(*) AS order_lines, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gmv,
       CAST(sum(CASE WHEN order_status IN ('paid','shipped','completed') THEN pay_amount ELSE 0 END) AS DECIMAL(28,2)) AS paid_gmv,
       count(DISTINCT l.sku_id) AS skus
FROM l LEFT JOIN d USING (sku_id) GROUP BY 1, 2, 3
"""


def dedupe_order_lines(spark, tables_dir):
    return C.dedupe_order_lines(read_table(spark, tables_dir, "order_lines"))


DEDUPE_ORDER_LINES_SQL = """
SELECT line_id, first(order_id) AS order_id, first(shop_id) AS shop_id, first(order_ts) AS order_ts,
       first(pay_amount) AS pay_amount, count(*) AS copies FROM order_lines GROUP BY line_id
"""


def validate_order_amounts(spark, tables_dir):
    return C.validate_order_amounts(read_table(spark, tables_dir, "order_lines"))


VALIDATE_ORDER_AMOUNTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, qty, unit_price, gross_amount, discount_amount, pay_amount FROM order_lines),
c AS (SELECT line_id, CAST(qty * unit_price AS DECIMAL(28,2)) AS expected_gross, gross_amount,
             CASE WHEN gross_amount <> qty * unit_price THEN 'gross'
                  WHEN abs(discount_amount + pay_amount - gross_amount) > 0.01 THEN 'split' END AS reason FROM l)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def late_rows_by_day(spark, tables_dir):
    return C.late_rows_by_day(_facts(spark, tables_dir))


LATE_ROWS_BY_DAY_SQL = """
WITH u AS (
  SELECT DISTINCT 'order_lines' AS table_name, line_id AS id, order_date AS day,
         epoch_us(ingest_time) - epoch_us(order_ts) AS lat FROM order_lines
  UNION ALL
  SELECT DISTINCT 'user_actions', event_id, event_date, epoch_us(ingest_time) - epoch_us(event_ts) FROM user_actions
  UNION ALL
  SELECT DISTINCT 'slow_queries', log_id, log_date, epoch_us(ingest_time) - epoch_us(log_time) FROM slow_queries)
SELECT table_name, day, count(*) AS rows, count(*) FILTER (WHERE lat > 300000000) AS late_rows,
       CAST(floor(max(lat) / 1000000) AS BIGINT) AS max_lateness_s FROM u GROUP BY 1, 2
"""


def table_row_counts(spark, tables_dir):
    return C.table_row_counts(_facts(spark, tables_dir))


TABLE_ROW_COUNTS_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS rows FROM order_lines
UNION ALL SELECT 'user_actions', count(*) FROM user_actions
UNION ALL SELECT 'slow_queries', count(*) FROM slow_queries
"""


def ingest_freshness(spark, tables_dir):
    return C.ingest_freshness(_facts(spark, tables_dir))


INGEST_FRESHNESS_SQL = """
WITH m AS (SELECT greatest((SELECT max(ingest_time) FROM order_lines), (SELECT max(ingest_time) FROM user_actions),
                           (SELECT max(ingest_time) FROM slow_queries)) - INTERVAL 1 MINUTE AS lo)
SELECT 'order_lines' AS table_name, count(*) FILTER (WHERE ingest_time >= (SELECT lo FROM m)) AS rows FROM order_lines
UNION ALL SELECT 'user_actions', count(*) FILTER (WHERE ingest_time >= (SELECT lo FROM m)) FROM user_actions
UNION ALL SELECT 'slow_queries', count(*) FILTER (WHERE ingest_time >= (SELECT lo FROM m)) FROM slow_queries
"""


def redact_sql(spark, tables_dir):
    return C.redact_sql(read_table(spark, tables_dir, "slow_queries")).select("log_id", "sample_sql")


REDACT_SQL_SQL = """
SELECT log_id, regexp_replace(sample_sql, '(PASSWORD='')[^'']*', '\\1***', 'g') AS sample_sql FROM slow_queries
"""


def slow_digest_report(spark, tables_dir):
    return C.slow_digest_report(read_table(spark, tables_dir, "slow_queries"))


SLOW_DIGEST_REPORT_SQL = """
WITH q AS (SELECT DISTINCT log_id, log_date, instance_name, digest, query_time_ms, is_full_scan, success, sample_sql
           FROM slow_queries)
SELECT log_date, instance_name, digest, count(*) AS cnt, CAST(sum(query_time_ms) AS BIGINT) AS total_query_ms,
       max(query_time_ms) AS max_query_ms, count(*) FILTER (WHERE is_full_scan = 1) AS full_scan_cnt,
       count(*) FILTER (WHERE success = 0) AS fail_cnt,
       regexp_replace(arg_max(sample_sql, (query_time_ms, -log_id)), '(PASSWORD='')[^'']*', '\\1***', 'g') AS sample_sql
FROM q GROUP BY 1, 2, 3
"""


def daily_stock(spark, tables_dir):
    return C.daily_stock(read_table(spark, tables_dir, "sku_stock"), read_table(spark, tables_dir, "order_lines"))


DAILY_STOCK_SQL = """
WITH sold AS (SELECT sku_id, order_date, sum(qty) AS units FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL),
s AS (SELECT DISTINCT * FROM sku_stock),
r AS (SELECT s.snapshot_date, s.sku_id, sum(units) AS recent, sum(units) FILTER (WHERE order_date = snapshot_date) AS today
      FROM s JOIN sold ON sold.sku_id = s.sku_id AND order_date BETWEEN snapshot_date - 6 AND snapshot_date GROUP BY ALL)
SELECT s.snapshot_date, s.sku_id, shop_id, onhand, reserved, in_transit, safety_stock, coalesce(today, 0) AS sold_units,
       coalesce(recent, 0) AS sold_units_7d, CASE WHEN recent > 0 THEN onhand * 7.0::DOUBLE / recent END AS days_of_cover
FROM s LEFT JOIN r USING (snapshot_date, sku_id)
"""


def append_raw_orders(raw: DataFrame, path: str) -> int:
    """Derives date and amounts of raw order lines and appends them to the stored fact table; returns the rows written."""
    return append_rows(C.order_amounts(raw), SCHEMAS["order_lines"], path)


def sku_version_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every price and status of a SKU sold while it held."""
    return V.sku_version_sales(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "skus"))


SKU_VERSION_SALES_SQL = """
WITH v AS (SELECT sku_id, updated_at, arg_max(list_price, file_row_number) AS list_price, arg_max(status, file_row_number) AS status
           FROM read_parquet('{tables_dir}/skus.parquet', file_row_number = true) GROUP BY ALL),
l AS (SELECT DISTINCT line_id, sku_id, order_ts, qty, gross_amount, pay_amount, order_status FROM order_lines),
j AS (SELECT l.*, v.updated_at AS valid_from FROM l ASOF LEFT JOIN v ON l.sku_id = v.sku_id AND l.order_ts >= v.updated_at),
s AS (SELECT sku_id, valid_from, count(*) AS order_lines, CAST(sum(qty) AS BIGINT) AS units, sum(gross_amount) AS gmv,
             sum(CASE WHEN order_status IN ('paid','shipped','completed') THEN pay_amount ELSE 0 END) AS paid_gmv FROM j GROUP BY ALL)
SELECT v.sku_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY v.sku_id ORDER BY updated_at) AS valid_to, list_price, status,
       coalesce(order_lines, 0) AS order_lines, coalesce(units, 0) AS units, coalesce(gmv, 0) AS gmv, coalesce(paid_gmv, 0) AS paid_gmv
FROM v LEFT JOIN s ON v.sku_id = s.sku_id AND v.updated_at = s.valid_from
UNION ALL
SELECT sku_id, NULL, (SELECT min(updated_at) FROM v WHERE v.sku_id = s.sku_id), NULL, NULL, order_lines, units, gmv, paid_gmv
FROM s WHERE valid_from IS NULL
"""


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per day and shop that went from view to cart to checkout to payment, in that order."""
    return visits.session_funnel(read_table(spark, tables_dir, "user_actions"))


SESSION_FUNNEL_SQL = """
WITH v AS (SELECT session_id, shop_id, min(event_date) AS dt, min(event_ts) AS t FROM user_actions WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT session_id, shop_id, min(event_ts) AS t FROM user_actions JOIN v USING (session_id, shop_id)
      WHERE event_type = 'add_cart' AND event_ts >= v.t GROUP BY ALL),
k AS (SELECT session_id, shop_id, min(event_ts) AS t FROM user_actions JOIN c USING (session_id, shop_id)
      WHERE event_type = 'checkout' AND event_ts >= c.t GROUP BY ALL),
p AS (SELECT session_id, shop_id, min(event_ts) AS t FROM user_actions JOIN k USING (session_id, shop_id)
      WHERE event_type = 'pay_success' AND event_ts >= k.t GROUP BY ALL)
SELECT dt, shop_id, count(*) AS viewed, count(c.t) AS carted, count(k.t) AS checked_out, count(p.t) AS paid
FROM v LEFT JOIN c USING (session_id, shop_id) LEFT JOIN k USING (session_id, shop_id) LEFT JOIN p USING (session_id, shop_id) GROUP BY ALL
"""

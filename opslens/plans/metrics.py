"""Metric and alert jobs over the sample history in a tables folder.

Jobs that evaluate series take the times to do so as ``ticks``, for example
``grid(start, end)`` for every 15 s between two times.  Without it they take
``TICKS``, the last two hours of 2026-12-30 UTC.  Jobs read only the metrics
they use: the metric predicate reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.labels import host_of_target
from opslens.functions.numeric import eq, float_div, gt
from opslens.operators import alerts as A
from opslens.operators import series as S
from opslens.operators.storage import write_partitioned_by_month
from opslens.operators.notifications import alert_runs, throttled_notifications
from opslens.operators.threshold_rules import ThresholdRule, evaluate_threshold_rules
from opslens.session import new_work_dir
from opslens.sources.tables import read_table

UTC = dt.timezone.utc
EVAL_START = dt.datetime(2026, 12, 30, 22, 0, 0, tzinfo=UTC)
EVAL_END = dt.datetime(2026, 12, 31, 0, 0, 0, tzinfo=UTC)
MINUTE = dt.timedelta(minutes=1)


def grid(start: dt.datetime = EVAL_START, end: dt.datetime = EVAL_END) -> S.TickGrid:
    return S.TickGrid(start, end)


TICKS = grid()


def samples(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "metric_samples")
    return df.where(F.col("metric").isin(metrics)) if metrics else df


def at_ticks(spark, tables_dir, metrics=None, ticks: S.TickGrid = TICKS) -> DataFrame:
    return S.sample_at_ticks(samples(spark, tables_dir, metrics), ticks)


# ---------------------------------------------------------------- series


def sample_at_ticks(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return at_ticks(spark, tables_dir, ticks=ticks)


_TICKS_CTE = """t AS (SELECT TIMESTAMPTZ '2026-12-30 22:00:00+00' + to_seconds(15 * i) AS tick FROM range(0, 481) r(i))"""

SAMPLE_AT_TICKS_SQL = f"""
WITH s AS (SELECT DISTINCT target, metric, labels, ts, value FROM metric_samples), {_TICKS_CTE}
SELECT s.target, s.metric, s.labels, t.tick, arg_max(s.value, s.ts) AS value
FROM t JOIN s ON s.ts > t.tick - INTERVAL 5 MINUTE AND s.ts <= t.tick GROUP BY ALL
"""


def counter_increase(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return S.counter_increase(samples(spark, tables_dir), ticks)


_INCREASE_CTE = f"""
s AS (SELECT DISTINCT target, metric, labels, ts, value FROM metric_samples
      WHERE (suffix(metric, '_total') OR metric IN ({", ".join("'" + m + "'" for m in S.COUNTER_METRICS)}))
        AND CAST(value AS VARCHAR) <> 'nan'),
s2 AS (SELECT *, epoch_us(ts) AS us,
              CASE WHEN value < lag(value) OVER w THEN lag(value) OVER w ELSE 0 END AS r
       FROM s WINDOW w AS (PARTITION BY target, metric, labels ORDER BY ts)),
{_TICKS_CTE},
j AS (SELECT s2.target, s2.metric, s2.labels, t.tick, epoch_us(t.tick) AS tu, count(*) AS n,
             min(us) AS fu, max(us) AS lu, arg_min(value, us) AS fv, arg_max(value, us) AS lv,
             sum(r) - arg_min(r, us) AS corr
      FROM t JOIN s2 ON s2.us BETWEEN epoch_us(t.tick) - 300000000 AND epoch_us(t.tick)
      GROUP BY ALL HAVING count(*) >= 2),
k AS (SELECT *, lv - fv + corr AS delta, (lu - fu) / 1e6 AS span, (lu - fu) / 1e6 / (n - 1) AS mean,
             (fu - (tu - 300000000)) / 1e6 AS head0, (tu - lu) / 1e6 AS tail0 FROM j),
e AS (SELECT *, CASE WHEN head0 >= 1.1 * mean THEN mean / 2 ELSE head0 END AS head1,
             CASE WHEN tail0 >= 1.1 * mean THEN mean / 2 ELSE tail0 END AS tail FROM k),
f AS (SELECT *, CASE WHEN delta > 0 AND fv >= 0 THEN least(head1, span * fv / delta) ELSE head1 END AS head FROM e)
"""

COUNTER_INCREASE_SQL = f"""
WITH {_INCREASE_CTE}
SELECT target, metric, labels, tick, delta * (span + head + tail) / span AS increase FROM f
"""


def counter_rate(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return S.counter_rate(samples(spark, tables_dir), ticks)


COUNTER_RATE_SQL = f"""
WITH {_INCREASE_CTE}
SELECT target, metric, labels, tick, delta * (span + head + tail) / span / 300 AS rate FROM f
"""


def select_series(spark, tables_dir):
    sel = S.select_series(samples(spark, tables_dir, ["node_filesystem_free_bytes"]), "node_filesystem_free_bytes",
                          regex={"fstype": "xfs|ext4"}, neq={"mountpoint": "/run"})
    return sel.select("target", "labels", "ts", "value")


def relabel_host(spark, tables_dir):
    return S.relabel_from_target(samples(spark, tables_dir)).select("target", "metric", "labels", "ts", "value")


def attach_target_labels(spark, tables_dir):
    return S.attach_target_labels(samples(spark, tables_dir), read_table(spark, tables_dir, "scrape_targets"))


def memory_used_ratio(spark, tables_dir, ticks: S.TickGrid = TICKS):
    avail, total = "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
    r = S.ratio_at_ticks(at_ticks(spark, tables_dir, [avail, total], ticks), avail, total)
    return r.select("target", "tick", (F.lit(1.0) - F.col("ratio")).alias("used_ratio"))


def host_cpu_cores(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return S.host_cpu_cores(at_ticks(spark, tables_dir, ["node_cpu_seconds_total"], ticks))


HOST_CPU_CORES_SQL = f"""
WITH s AS (SELECT DISTINCT target, metric, labels, ts, value FROM metric_samples
           WHERE metric = 'node_cpu_seconds_total' AND labels LIKE '%mode=idle%'), {_TICKS_CTE},
a AS (SELECT DISTINCT s.target, s.labels, t.tick FROM t JOIN s ON s.ts > t.tick - INTERVAL 5 MINUTE AND s.ts <= t.tick)
SELECT regexp_extract(target, '^(.*):[^:]*$', 1) AS host, tick, count(*) AS cores FROM a GROUP BY ALL
"""


def threads_per_core_breach(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return S.threads_per_core_breach(
        at_ticks(spark, tables_dir, ["mysql_global_status_threads_running", "node_cpu_seconds_total"], ticks))


def record_replication_series(spark, tables_dir, ticks: S.TickGrid = TICKS):
    srcs = [m for pair in S.REPLICATION_RECORDS.values() for m in pair]
    return S.record_replication_series(at_ticks(spark, tables_dir, srcs, ticks))


# ---------------------------------------------------------------- alert rules


def _states(breaches: DataFrame, keys: list[str], hold: dt.timedelta, ticks: S.TickGrid) -> DataFrame:
    return A.alert_states(breaches, keys, hold, ticks)


CONNECTED, MAX_CONN = "mysql_global_status_threads_connected", "mysql_global_variables_max_connections"


def connection_ratio(spark, tables_dir, ticks: S.TickGrid = TICKS) -> DataFrame:
    return S.ratio_at_ticks(at_ticks(spark, tables_dir, [CONNECTED, MAX_CONN], ticks), CONNECTED, MAX_CONN) \
        .select("target", "labels", "tick", F.col("ratio").alias("value"))


def connection_states(spark, tables_dir, limit: float = 0.75, hold=dt.timedelta(minutes=5), ticks: S.TickGrid = TICKS) -> DataFrame:
    r = connection_ratio(spark, tables_dir, ticks=ticks)
    return _states(r.where(gt(F.col("value"), limit)), ["target", "labels"], hold, ticks)


def alert_states_connections(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return connection_states(spark, tables_dir, ticks=ticks).select("target", "tick", "value", "state")


_CONNECTION_RUNS_CTE = f"""
WITH s AS (SELECT DISTINCT target, metric, labels, ts, value FROM metric_samples
           WHERE metric IN ('{CONNECTED}', '{MAX_CONN}')), {_TICKS_CTE},
a AS (SELECT s.target, s.metric, s.labels, t.tick, arg_max(s.value, s.ts) AS value
      FROM t JOIN s ON s.ts > t.tick - INTERVAL 5 MINUTE AND s.ts <= t.tick GROUP BY ALL),
r AS (SELECT target, labels, tick, max(value) FILTER (WHERE metric = '{CONNECTED}') AS num,
             max(value) FILTER (WHERE metric = '{MAX_CONN}') AS den,
             count(*) FILTER (WHERE metric = '{CONNECTED}') AS hn, count(*) FILTER (WHERE metric = '{MAX_CONN}') AS hd
      FROM a GROUP BY ALL),
v AS (SELECT target, labels, tick, CASE WHEN den = 0 THEN CASE WHEN CAST(num AS VARCHAR) = 'nan' OR num = 0 THEN 'NaN'::DOUBLE
                                   WHEN num > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END ELSE num / den END AS value
      FROM r WHERE hn > 0 AND hd > 0),
b AS (SELECT *, (epoch_us(tick) - epoch_us(TIMESTAMPTZ '2026-12-30 22:00:00+00')) // 15000000 AS k FROM v
      WHERE CAST(value AS VARCHAR) <> 'nan' AND value > 0.75),
g AS (SELECT *, k - row_number() OVER (PARTITION BY target, labels ORDER BY k) AS grp FROM b),
h AS (SELECT *, min(k) OVER (PARTITION BY target, labels, grp) AS k0 FROM g)"""

ALERT_STATES_CONNECTIONS_SQL = f"""{_CONNECTION_RUNS_CTE}
SELECT target, tick, value, CASE WHEN (k - k0) * 15 >= 300 THEN 'firing' ELSE 'pending' END AS state FROM h
"""

# First breach of each run; the tick where it has lasted five minutes; the first tick after a run that fired.
CONNECTION_TRANSITIONS_SQL = f"""{_CONNECTION_RUNS_CTE},
runs AS (SELECT target, labels, k0 AS a, max(k) AS b FROM h GROUP BY ALL),
c AS (SELECT target, a AS k, 'pending' AS state FROM runs
      UNION ALL SELECT target, a + 20, 'firing' FROM runs WHERE b >= a + 20
      UNION ALL SELECT target, b + 1, 'resolved' FROM runs WHERE b >= a + 20 AND b < 480)
SELECT target, TIMESTAMPTZ '2026-12-30 22:00:00+00' + to_seconds(15 * k) AS tick, state FROM c
"""


def alert_episodes(spark, tables_dir, ticks: S.TickGrid = TICKS):
    st = connection_states(spark, tables_dir, ticks=ticks)
    ep = A.alert_episodes(st, ["target", "labels"], ticks)
    return ep.select("target", "starts_at", "ends_at", "status", "value",
                     F.concat(F.lit("connections used "), F.format_string("%.2f", F.col("value")), F.lit(" on "),
                              F.col("target")).alias("summary"))


def cpu_usage(spark, tables_dir, ticks: S.TickGrid = TICKS) -> DataFrame:
    """100 minus 100 times the mean idle-CPU rate per target and tick."""
    cpu = S.select_series(samples(spark, tables_dir, ["node_cpu_seconds_total"]), "node_cpu_seconds_total",
                          eq={"mode": "idle"})
    rate = S.counter_rate(cpu, ticks)
    return rate.groupBy("target", "tick").agg((F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("value"))


def alert_cpu_high(spark, tables_dir, ticks: S.TickGrid = TICKS):
    st = _states(cpu_usage(spark, tables_dir, ticks=ticks).where(gt(F.col("value"), 80.0)), ["target"], 5 * MINUTE, ticks)
    return st.select("target", "tick", "value", "state", F.lit("warning").alias("severity"))


def disk_usage(spark, tables_dir, exclude_run: bool = False, ticks: S.TickGrid = TICKS) -> DataFrame:
    free, size = "node_filesystem_free_bytes", "node_filesystem_size_bytes"
    neq = {"mountpoint": "/run"} if exclude_run else None
    sel = [S.select_series(samples(spark, tables_dir, [m]), m, regex={"fstype": "xfs|ext4"}, neq=neq)
           for m in (free, size)]
    r = S.ratio_at_ticks(S.sample_at_ticks(sel[0].unionByName(sel[1]), ticks), free, size)
    return r.select("target", "labels", "tick", (F.lit(100.0) - F.lit(100.0) * F.col("ratio")).alias("value"))


def alert_disk_high(spark, tables_dir, ticks: S.TickGrid = TICKS):
    st = _states(disk_usage(spark, tables_dir, ticks=ticks).where(gt(F.col("value"), 85.0)), ["target", "labels"], 10 * MINUTE, ticks)
    return st.select("target", "labels", "tick", "value", "state")


# Replication rules over the recorded series: (rule, series, comparison, limit, hold, severity).
REPLICATION_RULES = [
    ("lag_120", "replication_lag", ">", 120.0, 5 * MINUTE, "low"),
    ("lag_600", "replication_lag", ">", 600.0, 5 * MINUTE, "medium"),
    ("io_thread_down", "replication_io_running", "==", 0.0, MINUTE, "critical"),
    ("sql_thread_down", "replication_sql_running", "==", 0.0, MINUTE, "critical"),
]


def _compare(op: str, col, limit):
    return {">": gt, "==": eq}[op](col, limit) if op != "<" else (~F.isnan(col) & (col < limit))


def replication_states(spark, tables_dir, ticks: S.TickGrid = TICKS) -> DataFrame:
    rec = record_replication_series(spark, tables_dir, ticks=ticks)
    parts = []
    for rule, metric, op, limit, hold, sev in REPLICATION_RULES:
        b = rec.where((F.col("metric") == metric) & _compare(op, F.col("value"), limit))
        st = _states(b.select("target", "labels", "tick", "value"), ["target", "labels"], hold, ticks)
        parts.append(st.select(F.lit(rule).alias("rule"), "target", "labels", "tick", "value", "state",
                               F.lit(sev).alias("severity"), "run_start"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_replication(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return replication_states(spark, tables_dir, ticks=ticks).select("rule", "target", "tick", "value", "state", "severity")


def target_down_states(spark, tables_dir, ticks: S.TickGrid = TICKS) -> DataFrame:
    at = at_ticks(spark, tables_dir, ["up", "mysql_up"], ticks)
    parts = []
    for rule, metric, sev in (("target_down", "up", "warning"), ("database_down", "mysql_up", "critical")):
        b = at.where((F.col("metric") == metric) & eq(F.col("value"), 0.0)).select("target", "labels", "tick", "value")
        st = _states(b, ["target", "labels"], MINUTE, ticks)
        parts.append(st.select(F.lit(rule).alias("rule"), "target", "labels", "tick", "value", "state",
                               F.lit(sev).alias("severity")))
    return parts[0].unionByName(parts[1])


def alert_target_down(spark, tables_dir, ticks: S.TickGrid = TICKS):
    return target_down_states(spark, tables_dir, ticks=ticks).select("rule", "target", "tick", "state", "severity")


def alert_aborted_connects(spark, tables_dir, ticks: S.TickGrid = TICKS):
    m = "mysql_global_status_aborted_connects"
    inc = S.counter_increase(samples(spark, tables_dir, [m]), ticks)
    b = inc.where(gt(F.col("increase"), 20.0)).select("target", "labels", "tick", F.col("increase").alias("value"))
    return _states(b, ["target", "labels"], 5 * MINUTE, ticks).select("target", "tick", "value", "state")


def inhibit_alerts(spark, tables_dir, ticks: S.TickGrid = TICKS):
    """Firing target-down and replication alerts, minus warnings muted by an equal critical alert."""
    td = target_down_states(spark, tables_dir, ticks=ticks).select("rule", "target", "tick", "state", "severity")
    rp = replication_states(spark, tables_dir, ticks=ticks).select("rule", "target", "tick", "state", "severity")
    firing = td.unionByName(rp).where(F.col("state") == "firing") \
        .withColumn("alertname", F.col("rule")).withColumn("instance", F.col("target")) \
        .withColumn("dev", F.lit(None).cast("string"))
    kept = A.inhibit_alerts(firing, ["alertname", "dev", "instance"])
    return kept.select("rule", "target", "tick", "severity")


def alert_digest(spark, tables_dir, ticks: S.TickGrid = TICKS):
    """Per rule and tick: firing and resolved replication alerts and their shared labels."""
    st = replication_states(spark, tables_dir, ticks=ticks)
    keys = ["rule", "target", "labels"]
    firing = st.where(F.col("state") == "firing").select(*keys, "tick", "severity", F.lit("firing").alias("status"))
    severity = F.create_map(*[F.lit(x) for rule, *_, sev in REPLICATION_RULES for x in (rule, sev)])
    resolved = A.resolved_rows(st, keys, ticks).select(
        *keys, "tick", severity[F.col("rule")].alias("severity"), F.lit("resolved").alias("status"))
    members = firing.unionByName(resolved).withColumn("instance", F.col("target"))
    counts = members.groupBy("rule", "tick").agg(F.count_if(F.col("status") == "firing").alias("firing"),
                                                 F.count_if(F.col("status") == "resolved").alias("resolved"))
    shared = A.common_labels(members, ["rule", "tick"], ["instance", "severity"])
    return counts.join(shared, ["rule", "tick"]).select("rule", "tick", "firing", "resolved", "common_labels")


def evaluate_alert_rules(spark, tables_dir, start: dt.datetime = EVAL_START, end: dt.datetime = EVAL_END):
    """All alert rules at every tick from ``start`` to ``end``."""
    from opslens.plans.alert_rules import evaluate_alert_rules as evaluate
    return evaluate(samples(spark, tables_dir), grid(start, end))


#: Rules that come with the library beside the shipped ones, as an example of rules that are data.
THRESHOLD_RULES = (
    ThresholdRule("user_cpu", "node_cpu_seconds_total", 0.3, 5 * MINUTE, {"mode": "user"}, rate_over=10 * MINUTE),
    ThresholdRule("lock_burst", "mysql_global_status_table_locks_waited", 10, MINUTE, rate_over=MINUTE),
    ThresholdRule("many_files", "mysql_global_status_open_files", 20_000, 2 * MINUTE),
)


def evaluate_threshold_rules_job(spark: SparkSession, tables_dir: str, rules=THRESHOLD_RULES, ticks: S.TickGrid = TICKS) -> DataFrame:
    """Every tick at which a series is above the limit of one of ``rules``, with its pending or firing state."""
    return evaluate_threshold_rules(samples(spark, tables_dir), rules, ticks)


def _rate_sql(metric: str, minutes: int) -> str:
    us = 60_000_000 * minutes
    ctes = _INCREASE_CTE.replace("300000000", str(us)).replace("CAST(value AS VARCHAR) <> 'nan'", f"CAST(value AS VARCHAR) <> 'nan' AND metric = '{metric}'")
    return f"(WITH {ctes} SELECT target, labels, tick, delta * (span + head + tail) / span / {60 * minutes} AS value FROM f)"


THRESHOLD_RULES_SQL = f"""
WITH v AS (
  SELECT 'user_cpu' AS rule, 300 AS hold, * FROM {_rate_sql("node_cpu_seconds_total", 10)}
  WHERE value > 0.3 AND list_contains(string_split(labels, ','), 'mode=user')
  UNION ALL SELECT 'lock_burst', 60, * FROM {_rate_sql("mysql_global_status_table_locks_waited", 1)} WHERE value > 10
  UNION ALL SELECT 'many_files', 120, target, labels, tick, value FROM ({SAMPLE_AT_TICKS_SQL})
  WHERE metric = 'mysql_global_status_open_files' AND value > 20000 AND NOT isnan(value)),
k AS (SELECT *, epoch_us(tick) // 15000000 AS k FROM v),
g AS (SELECT *, k - row_number() OVER (PARTITION BY rule, target, labels ORDER BY k) AS run FROM k),
h AS (SELECT *, k - min(k) OVER (PARTITION BY rule, target, labels, run) AS since FROM g)
SELECT rule, target, labels, tick, value, CASE WHEN since * 15 >= hold THEN 'firing' ELSE 'pending' END AS state FROM h
"""


def alert_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notifications that people get for the reported alerts, grouped by rule and throttled."""
    reports = read_table(spark, tables_dir, "alert_reports")
    last = reports.agg(F.max("ts")).first()[0]
    return throttled_notifications(alert_runs(reports), last)


def compact_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a five-minute history of every series, by month, for trends after the raw samples are gone."""
    history = S.condensed_history(samples(spark, tables_dir)).withColumnRenamed("bucket", "bucket_5m")
    out = write_partitioned_by_month(history, new_work_dir(spark, "metric_history"), "bucket_5m", ["target", "metric", "labels", "bucket_5m"])
    return out.select(*history.columns)


METRIC_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE CAST(value AS VARCHAR) <> 'nan')
SELECT target, metric, labels, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_5m, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_min(value, ts) AS first_value, arg_max(value, ts) AS last_value FROM s GROUP BY ALL
"""

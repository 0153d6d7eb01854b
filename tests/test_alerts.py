import datetime as dt

from pyspark.sql import functions as F
from opslens.operators import series as S
from opslens.plans.alert_rules import evaluate_alert_rules, rules
from opslens.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 30, 22, 0, tzinfo=UTC)


def _series(metric, target, values, labels=""):
    return [(target, metric, labels, T0 + dt.timedelta(seconds=15 * i), float(v)) for i, v in enumerate(values)]


def test_rules_fire_pend_and_stay_quiet(spark):
    n = 161  # 40 minutes of 15 s samples
    rows = []
    rows += _series("mysql_global_status_threads_connected", "fire:9104", [90] * n)
    rows += _series("mysql_global_variables_max_connections", "fire:9104", [100] * n)
    rows += _series("mysql_global_status_threads_connected", "pend:9104", [10] * (n - 10) + [80] * 10)
    rows += _series("mysql_global_variables_max_connections", "pend:9104", [100] * n)
    rows += _series("mysql_global_status_threads_connected", "quiet:9104", [10] * n)
    rows += _series("mysql_global_variables_max_connections", "quiet:9104", [100] * n)
    rows += _series("mysql_global_status_threads_connected", "zero:9104", [0] * n)
    rows += _series("mysql_global_variables_max_connections", "zero:9104", [0] * n)
    rows += _series("mysql_global_status_threads_connected", "inf:9104", [1] * n)
    rows += _series("mysql_global_variables_max_connections", "inf:9104", [0] * n)
    rows += _series("mysql_up", "down:9104", [0] * n)
    rows += _series("mysql_global_status_aborted_connects_total_unused", "x:1", [0] * 3)
    samples = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    grid = S.TickGrid(T0, T0 + dt.timedelta(minutes=40))
    out = evaluate_alert_rules(samples, grid)
    states = {(r["rule"], r["target"]): r["s"] for r in out.groupBy("rule", "target").agg(
        F.collect_set("state").alias("s")).collect()}
    assert set(states[("connections_75", "fire:9104")]) == {"pending", "firing"}
    assert set(states[("connections_75", "pend:9104")]) == {"pending"}
    assert ("connections_75", "quiet:9104") not in states
    assert ("connections_75", "zero:9104") not in states          # 0/0 is no breach
    assert set(states[("connections_75", "inf:9104")]) >= {"firing"}  # x/0 with x > 0 breaches
    assert set(states[("database_down", "down:9104")]) == {"pending", "firing"}


# For each rule: metric values per sample that breach it, and quiet ones. Names that start with "+" are counters, whose
# values are added up; "status:" and "var:" stand for the MySQL prefixes. The third entry is how many samples before the
# end the short breach starts: long enough to breach, too short to fire.
RULES = {
    "cpu_high": ({"+node_cpu_seconds_total{cpu=0,mode=idle}": 0}, {"+node_cpu_seconds_total{cpu=0,mode=idle}": 14}, 24),
    "memory_high": ({"node_memory_MemAvailable_bytes": 10, "node_memory_MemTotal_bytes": 100}, {"node_memory_MemAvailable_bytes": 60}, 3),
    "disk_high": ({"node_filesystem_free_bytes{fstype=xfs}": 10, "node_filesystem_size_bytes{fstype=xfs}": 100},
                  {"node_filesystem_free_bytes{fstype=xfs}": 60}, 3),
    "target_down": ({"up": 0}, {"up": 1}, 3),
    "threads_high": ({"status:threads_running": 3}, {"status:threads_running": 2}, 3),
    "query_rate_high": ({"+status:queries": 10**7}, {"+status:queries": 15}, 3),
    "database_down": ({"mysql_up": 0}, {"mysql_up": 1}, 3),
    "connections_75": ({"status:threads_connected": 80, "var:max_connections": 100}, {"status:threads_connected": 70}, 3),
    "connections_90": ({"status:threads_connected": 95, "var:max_connections": 100}, {"status:threads_connected": 70}, 3),
    "tmp_tables": ({"+status:created_tmp_tables": 10**6, "+status:queries": 150}, {"+status:created_tmp_tables": 1}, 3),
    "slow_queries": ({"+status:slow_queries": 10**6, "+status:queries": 150}, {"+status:slow_queries": 0}, 3),
    "open_files": ({"status:open_files": 90, "var:open_files_limit": 100}, {"status:open_files": 70}, 3),
    "table_cache_misses": ({"+status:table_open_cache_misses": 10**6, "+status:table_open_cache_hits": 15}, {"+status:table_open_cache_misses": 0}, 3),
    "lock_waits": ({"+status:table_locks_waited": 10**6, "+status:table_locks_immediate": 15}, {"+status:table_locks_waited": 0}, 3),
    "buffer_hit_low": ({"status:innodb_buffer_pool_reads": 10, "status:innodb_buffer_pool_read_requests": 90}, {"status:innodb_buffer_pool_reads": 1}, 3),
    "tmp_disk_tables": ({"+status:created_tmp_disk_tables": 10**6, "+status:created_tmp_tables": 150}, {"+status:created_tmp_disk_tables": 1}, 3),
    "lag_120": ({"mysql_replica_status_seconds_behind_source": 130}, {"mysql_replica_status_seconds_behind_source": 100}, 3),
    "lag_600": ({"mysql_replica_status_seconds_behind_source": 700}, {"mysql_replica_status_seconds_behind_source": 100}, 3),
    "aborted_connects": ({"+status:aborted_connects": 100}, {"+status:aborted_connects": 1}, 3),
    "dirty_pages": ({"status:innodb_buffer_pool_bytes_dirty": 40, "status:innodb_buffer_pool_bytes_data": 100},
                    {"status:innodb_buffer_pool_bytes_dirty": 20}, 3),
    "io_thread_down": ({"mysql_replica_status_replica_io_running": 0}, {"mysql_replica_status_replica_io_running": 1}, 3),
    "sql_thread_down": ({"mysql_replica_status_replica_sql_running": 0}, {"mysql_replica_status_replica_sql_running": 1}, 3),
}


def _rule_samples(rule, n):
    """Samples made up for three targets: one breaches all along, one at the end only, one never."""
    breach, quiet, last = RULES[rule]
    rows = []
    for kind, start in (("firing", 0), ("pending", n - last), ("quiet", n)):
        host = f"{rule}-{kind}"
        if not any("node_cpu" in m for m in breach):  # one core, for the rules that compare with the host's cores
            rows += _series("node_cpu_seconds_total", f"{host}:9100", [i * 14 for i in range(n)], "cpu=0,mode=idle")
        for name, value in breach.items():
            steps = [value if i >= start else (quiet | {k: v for k, v in breach.items() if k not in quiet})[name] for i in range(n)]
            metric, _, labels = name.removeprefix("+").rstrip("}").partition("{")
            metric = metric.replace("status:", "mysql_global_status_").replace("var:", "mysql_global_variables_")
            values = [sum(steps[:i + 1]) for i in range(n)] if name.startswith("+") else steps
            rows += _series(metric, f"{host}:9104", values, labels)
    return rows


def test_every_rule_fires_pends_and_stays_quiet(spark):
    n = 161
    samples = spark.createDataFrame([row for rule in RULES for row in _rule_samples(rule, n)], SCHEMAS["metric_samples"])
    out = evaluate_alert_rules(samples, S.TickGrid(T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=40))).collect()
    assert {r.name for r in rules()} == set(RULES)
    severity = {r.name: r.severity for r in rules()}
    for rule in RULES:
        states = {kind: {r["state"] for r in out if r["rule"] == rule and r["target"] == f"{rule}-{kind}:9104"} for kind in ("firing", "pending", "quiet")}
        assert states == {"firing": {"pending", "firing"}, "pending": {"pending"}, "quiet": set()}, rule
        assert {r["severity"] for r in out if r["rule"] == rule} == {severity[rule]}
    assert {r["labels"] for r in out if r["rule"] == "target_down"} == {"user=prometheus"}

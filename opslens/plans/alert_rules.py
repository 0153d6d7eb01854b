"""The shipped host and MySQL alert rules, evaluated over a sample history in one pass.

Values at ticks (stored once as a checkpoint), counter rates and increases
are computed for every metric the rules read, and pivoted into one wide row
per ``(target, labels, tick)``.  Each rule is then a column expression on
that row; breaches of all rules are exploded together and one window pass
assigns pending and firing states.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.labels import host_of_target, label_value, labels_to_map, map_to_labels, set_labels
from opslens.functions.numeric import float_div
from opslens.operators import alerts as A
from opslens.operators import series as S

M = dt.timedelta(minutes=1)
ST = "mysql_global_status_"
VAR = "mysql_global_variables_"

GAUGES = [
    "up", "mysql_up", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes",
    "node_filesystem_free_bytes", "node_filesystem_size_bytes", "node_cpu_seconds_total",
    ST + "threads_running", ST + "threads_connected", VAR + "max_connections", ST + "open_files",
    VAR + "open_files_limit", ST + "innodb_buffer_pool_reads", ST + "innodb_buffer_pool_read_requests",
    ST + "innodb_buffer_pool_bytes_dirty", ST + "innodb_buffer_pool_bytes_data",
] + [m for pair in S.REPLICATION_RECORDS.values() for m in pair]
RATED = [ST + m for m in ("queries", "slow_queries", "created_tmp_tables", "created_tmp_disk_tables",
                          "table_open_cache_hits", "table_open_cache_misses", "table_locks_immediate",
                          "table_locks_waited")]
INCREASED = [ST + "aborted_connects"]


def g(m: str) -> Column:
    return F.col(f"`g:{m}`")


def r(m: str) -> Column:
    return F.col(f"`r:{m}`")


def _gt(v: Column, x: float) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v > x)


def _lt(v: Column, x: float) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v < x)


def _eq(v: Column, x: float) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v == x)


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    hold: dt.timedelta
    value: Column
    breach: Column


def rules() -> list[Rule]:
    """The 22 shipped rules.  Denominators keep their ``+ 1``; comparisons never pass on NaN."""
    conn = float_div(g(ST + "threads_connected"), g(VAR + "max_connections"))
    mem = (F.lit(1.0) - float_div(g("node_memory_MemAvailable_bytes"), g("node_memory_MemTotal_bytes"))) * 100
    disk = F.lit(100.0) - F.lit(100.0) * float_div(g("node_filesystem_free_bytes"), g("node_filesystem_size_bytes"))
    real_fs = label_value("labels", "fstype").rlike("^(?:xfs|ext4)$")
    tmp = float_div(r(ST + "created_tmp_tables"), r(ST + "queries") + 1)
    slow = float_div(r(ST + "slow_queries"), r(ST + "queries") + 1)
    misses = float_div(r(ST + "table_open_cache_misses"),
                       r(ST + "table_open_cache_hits") + r(ST + "table_open_cache_misses") + 1)
    locks = float_div(r(ST + "table_locks_waited"), r(ST + "table_locks_waited") + r(ST + "table_locks_immediate") + 1)
    hit = F.lit(1.0) - float_div(g(ST + "innodb_buffer_pool_reads"),
                                 g(ST + "innodb_buffer_pool_read_requests") + g(ST + "innodb_buffer_pool_reads"))
    tmp_disk = float_div(r(ST + "created_tmp_disk_tables"), r(ST + "created_tmp_tables") + 1)
    dirty = float_div(g(ST + "innodb_buffer_pool_bytes_dirty"), g(ST + "innodb_buffer_pool_bytes_data"))
    files = float_div(g(ST + "open_files"), g(VAR + "open_files_limit"))
    threads = g(ST + "threads_running")
    qrate = r(ST + "queries")
    cores = F.col("cores")
    return [
        Rule("cpu_high", "warning", 5 * M, F.col("cpu_usage"), _gt(F.col("cpu_usage"), 80)),
        Rule("memory_high", "warning", 5 * M, mem, _gt(mem, 80)),
        Rule("disk_high", "warning", 10 * M, disk, real_fs & _gt(disk, 85)),
        Rule("target_down", "warning", M, g("up"), _eq(g("up"), 0)),
        Rule("threads_high", "low", 5 * M, threads, cores.isNotNull() & _gt(threads - cores * 2, 0)),
        Rule("query_rate_high", "low", 5 * M, qrate, cores.isNotNull() & _gt(qrate - cores * 2000, 0)),
        Rule("database_down", "critical", M, g("mysql_up"), _eq(g("mysql_up"), 0)),
        Rule("connections_75", "low", 5 * M, conn, _gt(conn, 0.75)),
        Rule("connections_90", "high", M, conn, _gt(conn, 0.9)),
        Rule("tmp_tables", "medium", 5 * M, tmp, _gt(tmp, 0.2)),
        Rule("slow_queries", "low", 10 * M, slow, _gt(slow, 0.01)),
        Rule("open_files", "low", 5 * M, files, _gt(files, 0.8)),
        Rule("table_cache_misses", "low", 10 * M, misses, _gt(misses, 0.1)),
        Rule("lock_waits", "medium", 5 * M, locks, _gt(locks, 0.05)),
        Rule("buffer_hit_low", "low", 30 * M, hit, _lt(hit, 0.97)),
        Rule("tmp_disk_tables", "medium", 10 * M, tmp_disk, _gt(tmp_disk, 0.2)),
        Rule("lag_120", "low", 5 * M, g("replication_lag"), _gt(g("replication_lag"), 120)),
        Rule("lag_600", "medium", 5 * M, g("replication_lag"), _gt(g("replication_lag"), 600)),
        Rule("aborted_connects", "medium", 5 * M, F.col("`i:" + ST + "aborted_connects`"),
             _gt(F.col("`i:" + ST + "aborted_connects`"), 20)),
        Rule("dirty_pages", "low", 10 * M, dirty, _gt(dirty, 0.3)),
        Rule("io_thread_down", "critical", M, g("replication_io_running"), _eq(g("replication_io_running"), 0)),
        Rule("sql_thread_down", "critical", M, g("replication_sql_running"), _eq(g("replication_sql_running"), 0)),
    ]


def gauges_at_ticks(samples: DataFrame, grid: S.TickGrid) -> DataFrame:
    """Values at ticks of every gauge the rules read."""
    return S.sample_at_ticks(samples.where(F.col("metric").isin(GAUGES)), grid)


def rule_inputs(samples: DataFrame, grid: S.TickGrid, at: DataFrame | None = None) -> DataFrame:
    """Long table ``(target, labels, tick, key, value)`` of everything the rules read, and cores per host and tick.

    ``at`` (gauge values at ticks) feeds both; pass it stored once so that it
    is not computed twice.
    """
    needed = list(dict.fromkeys(GAUGES + RATED + INCREASED))
    s = samples.where(F.col("metric").isin(needed))
    at = at if at is not None else gauges_at_ticks(s, grid)
    rec = S.record_replication_series(at)
    inc = S.counter_increase(s.where(F.col("metric").isin(RATED + INCREASED + ["node_cpu_seconds_total"])), grid)
    rng = S.RANGE.total_seconds()
    parts = [
        at.where(F.col("metric") != "node_cpu_seconds_total").select(
            "target", "labels", "tick", F.concat(F.lit("g:"), "metric").alias("key"), "value"),
        rec.select("target", "labels", "tick", F.concat(F.lit("g:"), "metric").alias("key"), "value"),
        inc.where(F.col("metric").isin(RATED)).select(
            "target", "labels", "tick", F.concat(F.lit("r:"), "metric").alias("key"), (F.col("increase") / rng).alias("value")),
        inc.where(F.col("metric").isin(INCREASED)).select(
            "target", "labels", "tick", F.concat(F.lit("i:"), "metric").alias("key"), F.col("increase").alias("value")),
        inc.where((F.col("metric") == "node_cpu_seconds_total") & (label_value("labels", "mode") == "idle"))
        .groupBy("target", "tick").agg((F.lit(100.0) - F.lit(100.0) * F.avg(F.col("increase") / rng)).alias("value"))
        .select("target", F.lit("").alias("labels"), "tick", F.lit("cpu_usage").alias("key"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cores = S.host_cpu_cores(at)
    return out, cores


RULE_KEYS = ["rule", "target", "labels"]
# Labels that a rule adds to its alerts.
EXTRA_LABELS = {"target_down": {"user": "prometheus"}}


def rule_states(samples: DataFrame, grid: S.TickGrid, rule_list: list[Rule] | None = None) -> DataFrame:
    """Every breaching tick of each rule with its state and the start of its run."""
    rule_list = rule_list or rules()
    # Gauge values at ticks feed the wide table and the core counts: stored once, which also cuts the lineage.
    at = gauges_at_ticks(samples, grid).checkpoint(eager=True)
    long, cores = rule_inputs(samples, grid, at)
    keys = ([f"g:{m}" for m in GAUGES if m != "node_cpu_seconds_total"] + [f"g:{k}" for k in S.REPLICATION_RECORDS]
            + [f"r:{m}" for m in RATED] + [f"i:{m}" for m in INCREASED] + ["cpu_usage"])
    wide = long.groupBy("target", "labels", "tick").pivot("key", keys).agg(F.first("value"))
    wide = wide.withColumn("host", host_of_target("target")).join(cores, ["host", "tick"], "left")
    cand = F.array(*[F.when(rl.breach, F.struct(F.lit(rl.name).alias("rule"), F.lit(rl.severity).alias("severity"),
                                                 F.lit(int(rl.hold.total_seconds())).alias("hold_s"),
                                                 rl.value.cast("double").alias("value"))) for rl in rule_list])
    hits = wide.select("target", "labels", "tick", F.explode(F.filter(cand, lambda x: x.isNotNull())).alias("h")) \
        .select("target", "labels", "tick", "h.*")
    return A.alert_states(hits, RULE_KEYS, "hold_s", grid)


def evaluate_alert_rules(samples: DataFrame, grid: S.TickGrid, rule_list: list[Rule] | None = None) -> DataFrame:
    """Rule, severity, target, labels, tick, value and state for every breaching tick."""
    out = rule_states(samples, grid, rule_list)
    labels = F.col("labels")
    for rule, extra in EXTRA_LABELS.items():
        more = set_labels(labels_to_map("labels"), {k: F.lit(v) for k, v in extra.items()})
        labels = F.when(F.col("rule") == rule, map_to_labels(more)).otherwise(labels)
    return out.select("rule", "severity", "target", labels.alias("labels"), "tick", "value", "state")


def rule_transitions(samples: DataFrame, grid: S.TickGrid, rule_list: list[Rule] | None = None) -> DataFrame:
    """Pending, firing and resolved transitions of every rule: ``rule, target, labels, tick, state``."""
    return A.alert_transitions(rule_states(samples, grid, rule_list), RULE_KEYS, grid)

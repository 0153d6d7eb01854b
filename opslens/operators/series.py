"""Metric series: selection, relabelling, values at evaluation ticks, counter rates.

A series is ``(target, metric, labels)`` with ``labels`` in canonical text
form.  Evaluation happens on a grid of ticks (default every 15 s).  The
as-of step (value at a tick) and the sliding counter range are both computed
with one window per series over samples merged with tick rows, so each
sample is shuffled once instead of being copied to every tick it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.functions.labels import labels_to_map, map_to_labels, set_labels, label_value, host_of_target
from opslens.functions.numeric import float_div, gt

SERIES = ["target", "metric", "labels"]
STEP = dt.timedelta(seconds=15)
LOOKBACK = dt.timedelta(minutes=5)
RANGE = dt.timedelta(minutes=5)

# MySQL status counters (names after the mysql_global_status_ prefix) that rules rate.
MYSQL_COUNTERS = [
    "queries", "slow_queries", "created_tmp_tables", "created_tmp_disk_tables",
    "table_open_cache_hits", "table_open_cache_misses", "table_locks_immediate", "table_locks_waited",
    "aborted_connects", "innodb_buffer_pool_reads", "innodb_buffer_pool_read_requests",
]
COUNTER_METRICS = ["mysql_global_status_" + m for m in MYSQL_COUNTERS]


def is_counter(metric: Column) -> Column:
    return metric.endswith("_total") | metric.isin(COUNTER_METRICS)


def _us(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Exact repeats (same series and time) are one sample."""
    return samples.dropDuplicates(["target", "metric", "labels", "ts"])


class TickGrid:
    """Ticks ``start, start+step, ..., end`` (both ends inclusive)."""

    def __init__(self, start: dt.datetime, end: dt.datetime, step: dt.timedelta = STEP):
        self.start, self.end, self.step = start, end, step
        self.start_us, self.step_us = _us(start), int(step.total_seconds() * 1_000_000)
        self.n = int((_us(end) - self.start_us) // self.step_us) + 1

    def index_at_or_after(self, us: Column) -> Column:
        """Index of the first tick at or after time ``us`` (may be out of range)."""
        return F.ceil((us - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")

    def index_at_or_before(self, us: Column) -> Column:
        return F.floor((us - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")

    def tick_us(self, idx: Column) -> Column:
        return F.lit(self.start_us) + idx * F.lit(self.step_us)

    def tick(self, idx: Column) -> Column:
        return F.timestamp_micros(self.tick_us(idx))

    def index_of(self, tick: Column) -> Column:
        return ((F.unix_micros(tick) - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")


def sample_at_ticks(samples: DataFrame, grid: TickGrid, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Each series' value at every tick: its latest sample with ``t - lookback < ts <= t``.

    A sample covers the ticks from its own time up to (not including) its
    successor's time or its lookback expiry, whichever is first; only
    samples that cover at least one tick are expanded.
    """
    lb_us = int(lookback.total_seconds() * 1_000_000)
    s = dedupe_samples(samples).where(
        (F.col("ts") > F.lit(grid.start - lookback)) & (F.col("ts") <= F.lit(grid.end)))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    us = F.unix_micros("ts")
    s = s.select(*SERIES, "value", us.alias("us"), F.lead(us).over(w).alias("next_us"))
    stop = F.least(F.coalesce(F.col("next_us"), F.col("us") + lb_us), F.col("us") + lb_us)
    lo = F.greatest(grid.index_at_or_after(F.col("us")), F.lit(0))
    hi = F.least(grid.index_at_or_before(stop - 1), F.lit(grid.n - 1))
    covered = s.select(*SERIES, "value", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    return covered.select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("k"), "value") \
        .select(*SERIES, grid.tick(F.col("k")).alias("tick"), "value")


def counter_increase(samples: DataFrame, grid: TickGrid, rng: dt.timedelta = RANGE,
                     counters_only: bool = True) -> DataFrame:
    """Increase of each counter series over ``[t - range, t]`` at every tick.

    Resets are corrected by adding the previous value at each drop inside
    the range, and the result is extrapolated towards the range edges: a gap
    of 1.1 mean sample intervals or more counts as half an interval, and the
    start gap is capped where a positive counter would reach zero.  Needs at
    least two distinct non-NaN samples in the range.
    """
    r_us = int(rng.total_seconds() * 1_000_000)
    s = samples
    if counters_only:
        s = s.where(is_counter(F.col("metric")))
    s = s.where(~F.isnan("value") & (F.col("ts") >= F.lit(grid.start - rng)) & (F.col("ts") <= F.lit(grid.end)))
    s = dedupe_samples(s)
    w = Window.partitionBy(*SERIES).orderBy("ts")
    prev = F.lag("value").over(w)
    s = s.select(*SERIES, F.unix_micros("ts").alias("t_us"), "value",
                 F.when(F.col("value") < prev, prev).otherwise(F.lit(0.0)).alias("reset_add"))
    # Tick rows for the stretch of ticks each series can answer.
    spans = s.groupBy(*SERIES).agg(F.min("t_us").alias("a"), F.max("t_us").alias("b"))
    lo = F.greatest(grid.index_at_or_after(F.col("a")), F.lit(0))
    hi = F.least(grid.index_at_or_before(F.col("b") + r_us), F.lit(grid.n - 1))
    ticks = spans.select(*SERIES, lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi")) \
        .select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("k")) \
        .select(*SERIES, grid.tick_us(F.col("k")).alias("t_us"),
                F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("reset_add"))
    both = s.unionByName(ticks).withColumn("is_tick", F.col("value").isNull())
    fw = Window.partitionBy(*SERIES).orderBy("t_us").rangeBetween(-r_us, 0)
    sample_us = F.when(~F.col("is_tick"), F.col("t_us"))
    agg = both.select(
        *SERIES, "t_us", "is_tick",
        F.count("value").over(fw).alias("n"),
        F.min(sample_us).over(fw).alias("first_us"), F.max(sample_us).over(fw).alias("last_us"),
        F.first("value", ignorenulls=True).over(fw).alias("first_v"),
        F.last("value", ignorenulls=True).over(fw).alias("last_v"),
        F.sum("reset_add").over(fw).alias("resets"),
        F.first("reset_add", ignorenulls=True).over(fw).alias("first_reset"),
    ).where(F.col("is_tick") & (F.col("n") >= 2))
    delta = F.col("last_v") - F.col("first_v") + F.col("resets") - F.col("first_reset")
    span = (F.col("last_us") - F.col("first_us")) / F.lit(1e6)
    mean = span / (F.col("n") - 1)
    head = (F.col("first_us") - (F.col("t_us") - r_us)) / F.lit(1e6)
    tail = (F.col("t_us") - F.col("last_us")) / F.lit(1e6)
    out = agg.select(*SERIES, F.timestamp_micros("t_us").alias("tick"), delta.alias("delta"), span.alias("span"),
                     mean.alias("mean"), head.alias("head"), tail.alias("tail"), F.col("first_v"))
    out = out.withColumn("head", F.when(F.col("head") >= F.col("mean") * 1.1, F.col("mean") / 2).otherwise(F.col("head")))
    out = out.withColumn("tail", F.when(F.col("tail") >= F.col("mean") * 1.1, F.col("mean") / 2).otherwise(F.col("tail")))
    cap = F.col("span") * F.col("first_v") / F.col("delta")
    out = out.withColumn("head", F.when((F.col("delta") > 0) & (F.col("first_v") >= 0),
                                        F.least(F.col("head"), cap)).otherwise(F.col("head")))
    inc = F.col("delta") * (F.col("span") + F.col("head") + F.col("tail")) / F.col("span")
    return out.select(*SERIES, "tick", inc.alias("increase"))


def counter_rate(samples: DataFrame, grid: TickGrid, rng: dt.timedelta = RANGE,
                 counters_only: bool = True) -> DataFrame:
    """Per-second rate: the increase divided by the range length."""
    inc = counter_increase(samples, grid, rng, counters_only)
    return inc.select(*SERIES, "tick", (F.col("increase") / F.lit(rng.total_seconds())).alias("rate"))


def select_series(samples: DataFrame, metric: str, eq: dict[str, str] | None = None,
                  regex: dict[str, str] | None = None, neq: dict[str, str] | None = None) -> DataFrame:
    """Samples of one metric whose labels match: equality, inequality and anchored regexes.

    A missing label reads as empty text.
    """
    cond = F.col("metric") == metric
    for k, v in (eq or {}).items():
        cond = cond & (label_value("labels", k) == v)
    for k, v in (neq or {}).items():
        cond = cond & (label_value("labels", k) != v)
    for k, rx in (regex or {}).items():
        cond = cond & label_value("labels", k).rlike(f"^(?:{rx})$")
    return samples.where(cond)


def relabel_from_target(samples: DataFrame, dst: str = "host", regex: str = r"^(.+):([0-9]+)$",
                        group: int = 1) -> DataFrame:
    """Sets label ``dst`` from a capture of the target; non-matching series stay unchanged."""
    m = labels_to_map("labels")
    matched = F.col("target").rlike(regex)
    new = set_labels(m, {dst: F.regexp_extract("target", regex, group)})
    return samples.withColumn("labels", F.when(matched, map_to_labels(new)).otherwise(F.col("labels")))


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds registry labels of each sample's scrape target; labels already present win.

    Repeated registrations are one.  MySQL targets get region, node, topology,
    cluster and replication set (the last two default to ``mysql<db_port>``);
    node targets get only job and instance; unregistered targets get instance.
    """
    from opslens.functions.joins import lookup_join
    reg = targets.dropDuplicates(["host", "port"])
    mysql = F.col("kind") == "mysql"
    dflt = F.concat(F.lit("mysql"), F.col("db_port").cast("string"))
    reg = reg.select(
        F.concat(F.col("host"), F.lit(":"), F.col("port").cast("string")).alias("target"),
        F.col("kind").alias("_job"),
        F.when(mysql, F.col("region")).alias("_region"), F.when(mysql, F.col("node_name")).alias("_node_name"),
        F.when(mysql, F.col("topology")).alias("_topology"),
        F.when(mysql, F.coalesce("cluster", dflt)).alias("_cluster"),
        F.when(mysql, F.coalesce("replication_set", dflt)).alias("_replication_set"))
    j = lookup_join(samples, reg, "target", "left")
    have = labels_to_map("labels")
    added = {"instance": F.col("target"), "job": F.col("_job"), "region": F.col("_region"),
             "node_name": F.col("_node_name"), "topology": F.col("_topology"), "cluster": F.col("_cluster"),
             "replication_set": F.col("_replication_set")}
    entries = [F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), v.alias("value"))) for k, v in added.items()]
    extra = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    extra = F.map_filter(extra, lambda k, v: ~F.array_contains(F.map_keys(have), k))
    merged = F.map_concat(have, extra)
    return j.select("target", "metric", map_to_labels(merged).alias("labels"), "ts", "value")


def host_cpu_cores(at_ticks: DataFrame) -> DataFrame:
    """CPU cores per host and tick: idle CPU series with a value at that tick."""
    idle = at_ticks.where((F.col("metric") == "node_cpu_seconds_total") & (label_value("labels", "mode") == "idle"))
    return idle.groupBy(host_of_target("target").alias("host"), "tick") \
        .agg(F.count_distinct("target", "labels").alias("cores"))


def ratio_at_ticks(at_ticks: DataFrame, num_metric: str, den_metric: str, keys=("target", "labels")) -> DataFrame:
    """``num / den`` per series and tick (one-to-one on target, labels and tick), floating division."""
    pivot = at_ticks.where(F.col("metric").isin(num_metric, den_metric)) \
        .groupBy(*keys, "tick") \
        .agg(F.max(F.when(F.col("metric") == num_metric, F.col("value"))).alias("num"),
             F.max(F.when(F.col("metric") == den_metric, F.col("value"))).alias("den"),
             F.count_if(F.col("metric") == num_metric).alias("has_num"),
             F.count_if(F.col("metric") == den_metric).alias("has_den"))
    return pivot.where((F.col("has_num") > 0) & (F.col("has_den") > 0)) \
        .select(*keys, "tick", "num", "den", float_div(F.col("num"), F.col("den")).alias("ratio"))


def threads_per_core_breach(at_ticks: DataFrame, factor: float = 2.0) -> DataFrame:
    """MySQL instances running more than ``factor`` threads per core of their host."""
    left = at_ticks.where(F.col("metric") == "mysql_global_status_threads_running") \
        .select("target", "tick", "value", host_of_target("target").alias("host"))
    cores = host_cpu_cores(at_ticks)
    j = left.join(cores, ["host", "tick"], "inner")
    return j.where(gt(F.col("value"), F.col("cores") * factor)).select("target", "tick", "value", "cores")


# Recorded replication series: the output name and its two sources, preferred first.
REPLICATION_RECORDS = {
    "replication_lag": ["mysql_slave_status_seconds_behind_master", "mysql_replica_status_seconds_behind_source"],
    "replication_io_running": ["mysql_replica_status_replica_io_running", "mysql_slave_status_slave_io_running"],
    "replication_sql_running": ["mysql_replica_status_replica_sql_running", "mysql_slave_status_slave_sql_running"],
}


def record_replication_series(at_ticks: DataFrame) -> DataFrame:
    """Unifies renamed replica metrics into three recorded series, per target, labels and tick."""
    name = None
    prio = None
    for out, (first, second) in REPLICATION_RECORDS.items():
        for p, src in ((0, first), (1, second)):
            c = F.col("metric") == src
            name = F.when(c, F.lit(out)) if name is None else name.when(c, F.lit(out))
            prio = F.when(c, F.lit(p)) if prio is None else prio.when(c, F.lit(p))
    srcs = [m for pair in REPLICATION_RECORDS.values() for m in pair]
    r = at_ticks.where(F.col("metric").isin(srcs)).select("target", name.alias("metric"), "labels", "tick",
                                                          "value", prio.alias("prio"))
    return r.groupBy("target", "metric", "labels", "tick").agg(F.min_by("value", "prio").alias("value"))


# ---------------------------------------------------------------- series algebra
#
# Frames below are values at ticks: ``(target, metric, labels, tick, value)``.
# Two series match when target, labels and tick are equal; the metric name is
# not part of the match, as in the rule language the rules come from.

MATCH = ["target", "labels", "tick"]

_ARITH = {
    "+": lambda a, b: a + b,
    "-": lambda a, b: a - b,
    "*": lambda a, b: a * b,
    "/": float_div,
}

_COMPARE = {
    ">": lambda a, b: gt(a, b),
    "<": lambda a, b: ~F.isnan(a) & (a < b),
    "==": lambda a, b: ~F.isnan(a) & (a == b),
    ">=": lambda a, b: ~F.isnan(a) & (a >= b),
    "<=": lambda a, b: ~F.isnan(a) & (a <= b),
    "!=": lambda a, b: ~F.isnan(a) & (a != b),
}


def series_threshold(series: DataFrame, op: str, scalar: float) -> DataFrame:
    """Keeps the samples whose value passes ``value <op> scalar``; NaN never passes."""
    return series.where(_COMPARE[op](F.col("value"), F.lit(float(scalar))))


def series_arithmetic(left: DataFrame | float, op: str, right: DataFrame | float,
                      metric: str | None = None) -> DataFrame:
    """``left <op> right`` one-to-one on target, labels and tick; either side may be a number.

    Series present on one side only drop out.  Division follows IEEE rules
    (x/0 is infinite, 0/0 is NaN) instead of raising.  The result carries
    ``metric`` as its name (null by default: a derived series has none).
    """
    fn = _ARITH[op]
    name = F.lit(metric).cast("string").alias("metric")
    if not isinstance(left, DataFrame) and not isinstance(right, DataFrame):
        raise ValueError("one side must be a series frame")
    if not isinstance(right, DataFrame):
        return left.select("target", name, "labels", "tick", fn(F.col("value"), F.lit(float(right))).alias("value"))
    if not isinstance(left, DataFrame):
        return right.select("target", name, "labels", "tick", fn(F.lit(float(left)), F.col("value")).alias("value"))
    a = left.select(*MATCH, F.col("value").alias("_a"))
    b = right.select(*MATCH, F.col("value").alias("_b"))
    return a.join(b, MATCH, "inner").select("target", name, "labels", "tick", fn(F.col("_a"), F.col("_b")).alias("value"))


def series_match_many(left: DataFrame, op: str, right: DataFrame, on: list[str]) -> DataFrame:
    """Compares each left sample with the one right value sharing its ``on`` columns and tick.

    Many left series may match one right series; left labels and values are
    kept.  A right side with two rows for one key and tick is an error, raised
    on the executors while the join runs.
    """
    keys = list(on) + ["tick"]
    n = F.count("*").over(Window.partitionBy(*keys))
    r = right.select(*keys, F.col("value").alias("_r"), n.alias("_n"))
    r = r.select(*keys, F.when(F.col("_n") > 1, F.raise_error(F.lit("many-to-one match: duplicate right key")))
                 .otherwise(F.col("_r")).alias("_r"))
    j = left.join(r, keys, "inner")
    return j.where(_COMPARE[op](F.col("value"), F.col("_r"))).drop("_r")


def series_aggregate(series: DataFrame, fn: str, by: list[str]) -> DataFrame:
    """``avg``, ``sum``, ``min``, ``max`` or ``count`` per tick over the chosen labels, dropping the rest.

    ``by`` may name ``target`` (kept as a column) and label keys (kept as
    labels); a label absent from a series groups as empty and is left out of
    the output labels.
    """
    aggs = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
    label_keys = [k for k in by if k != "target"]
    keep_target = "target" in by
    cols = [F.col("target")] if keep_target else [F.lit("").alias("target")]
    cols += [label_value("labels", k).alias(f"_l_{k}") for k in label_keys]
    g = series.select(*cols, "tick", "value").groupBy("target", *[f"_l_{k}" for k in label_keys], "tick") \
        .agg(aggs[fn]("value").cast("double").alias("value"))
    labels = map_to_labels(set_labels(F.create_map().cast("map<string,string>"),
                                      {k: F.when(F.col(f"_l_{k}") != "", F.col(f"_l_{k}")) for k in label_keys}))
    return g.select("target", F.lit(None).cast("string").alias("metric"), labels.alias("labels"), "tick", "value")


def series_or(left: DataFrame, right: DataFrame) -> DataFrame:
    """All left samples, plus right samples whose target and labels have no left sample at that tick."""
    extra = right.join(left.select(*MATCH), MATCH, "left_anti")
    return left.unionByName(extra.select(*left.columns))


def condensed_history(samples: DataFrame, width: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row per series and bucket of ``width``: the number of samples, their least, greatest and mean value, the first and the last.

    Buckets start at multiples of ``width`` since the epoch.  Repeated samples
    count once, and those without a value (NaN, null) do not.  Counters are
    taken as they are: a reset shows as a drop.
    """
    seconds = int(width.total_seconds())
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / seconds) * seconds)
    known = samples.select("target", "metric", "labels", "ts", "value").where(F.col("value").isNotNull() & ~F.isnan("value")).distinct()
    return known.groupBy("target", "metric", "labels", bucket.alias("bucket")).agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
        F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"))

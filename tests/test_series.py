import datetime as dt
import math
import os

import pytest
from opslens.operators import series as S
from opslens.plans import metrics as M
from opslens.sources.tables import SCHEMAS
from tests.oracle import assert_same

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 30, 22, 0, tzinfo=UTC)


def samples(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], T0 + dt.timedelta(seconds=r[3]), float(r[4])) for r in rows],
                                 SCHEMAS["metric_samples"])


@pytest.mark.parametrize("name,sql", [("sample_at_ticks", M.SAMPLE_AT_TICKS_SQL), ("counter_increase", M.COUNTER_INCREASE_SQL),
                                      ("counter_rate", M.COUNTER_RATE_SQL), ("host_cpu_cores", M.HOST_CPU_CORES_SQL),
                                      ("alert_states_connections", M.ALERT_STATES_CONNECTIONS_SQL)])
def test_matches_duckdb(spark, data_root, name, sql):
    tables = os.path.join(data_root, "sf0.001")
    assert_same(getattr(M, name)(spark, tables), sql, tables)


def _increase_at(spark, values, times, tick_s=300, metric="x_total"):
    grid = S.TickGrid(T0 + dt.timedelta(seconds=tick_s), T0 + dt.timedelta(seconds=tick_s))
    df = samples(spark, [("h:1", metric, "", t, v) for t, v in zip(times, values)])
    return [r["increase"] for r in S.counter_increase(df, grid).collect()]


def test_increase_with_reset_and_extrapolation(spark):
    # Range 0-300 s; 100, 160, 220, 10, 70 at 30..270 s: increase 237.5.
    assert _increase_at(spark, [100, 160, 220, 10, 70], [30, 90, 150, 210, 270]) == [pytest.approx(237.5)]
    rate = S.counter_rate(samples(spark, [("h:1", "x_total", "", t, v) for t, v in
                                          zip([30, 90, 150, 210, 270], [100, 160, 220, 10, 70])]),
                          S.TickGrid(T0 + dt.timedelta(seconds=300), T0 + dt.timedelta(seconds=300))).collect()
    assert rate[0]["rate"] == pytest.approx(0.791667, abs=1e-6)


def test_increase_head_capped_at_zero_crossing(spark):
    # Values 1, 31 at 240, 270 s: head capped at 1 s, tail 30 s, increase 61.
    assert _increase_at(spark, [1, 31], [240, 270]) == [pytest.approx(61.0)]


def test_increase_needs_two_samples_and_skips_nan(spark):
    assert _increase_at(spark, [5, float("nan")], [100, 200]) == []
    assert _increase_at(spark, [5], [100]) == []


def test_range_includes_both_ends(spark):
    # Samples exactly at t-300 and t both count.
    assert _increase_at(spark, [0, 10], [0, 300]) == [pytest.approx(10.0)]


def test_value_at_tick_lookback_is_open_at_the_far_end(spark):
    grid = S.TickGrid(T0 + dt.timedelta(seconds=300), T0 + dt.timedelta(seconds=315))
    df = samples(spark, [("h:1", "g", "", 0, 1.0), ("h:1", "g", "", 0, 1.0), ("h:1", "g", "", 14, 2.0)])
    got = sorted((r["tick"], r["value"]) for r in S.sample_at_ticks(df, grid).collect())
    # at 300 s the 0 s sample is exactly 5 minutes old (excluded); the 14 s one is used.
    assert [v for _, v in got] == [2.0]


def test_select_series_anchored_regex_and_missing_label(spark):
    df = samples(spark, [("h:1", "node_filesystem_free_bytes", "device=a,fstype=xfs,mountpoint=/data", 0, 1),
                         ("h:1", "node_filesystem_free_bytes", "device=b,fstype=xfs2,mountpoint=/x", 0, 1),
                         ("h:1", "node_filesystem_free_bytes", "device=c,mountpoint=/y", 0, 1),
                         ("h:1", "node_filesystem_free_bytes", "device=d,fstype=ext4,mountpoint=/run", 0, 1)])
    out = S.select_series(df, "node_filesystem_free_bytes", regex={"fstype": "xfs|ext4"}, neq={"mountpoint": "/run"})
    assert [r["labels"] for r in out.collect()] == ["device=a,fstype=xfs,mountpoint=/data"]


def test_relabel_and_target_labels(spark):
    df = samples(spark, [("10.0.0.1:9104", "m", "host=old,z=1", 0, 1), ("weird", "m", "", 0, 1),
                         ("10.0.0.9:9100", "m", "", 0, 1), ("10.0.0.2:9104", "m", "job=mine", 0, 1)])
    rel = {r["target"]: r["labels"] for r in S.relabel_from_target(df).collect()}
    assert rel == {"10.0.0.1:9104": "host=10.0.0.1,z=1", "weird": "", "10.0.0.9:9100": "host=10.0.0.9",
                   "10.0.0.2:9104": "host=10.0.0.2,job=mine"}
    targets = spark.createDataFrame(
        [("mysql", "10.0.0.1", 9104, 3306, "r1", None, None, "n1", "ms"), ("mysql", "10.0.0.1", 9104, 3306, "r1", None, None, "n1", "ms"),
         ("node", "10.0.0.9", 9100, None, "r1", None, None, "n9", None), ("mysql", "10.0.0.2", 9104, 3307, "r2", "c", "s", "n2", "gr")],
        SCHEMAS["scrape_targets"])
    lab = {r["target"]: r["labels"] for r in S.attach_target_labels(df, targets).collect()}
    assert lab["10.0.0.1:9104"] == ("cluster=mysql3306,host=old,instance=10.0.0.1:9104,job=mysql,node_name=n1,"
                                    "region=r1,replication_set=mysql3306,topology=ms,z=1")
    assert lab["weird"] == "instance=weird"
    assert lab["10.0.0.9:9100"] == "instance=10.0.0.9:9100,job=node"
    assert lab["10.0.0.2:9104"].startswith("cluster=c,instance=10.0.0.2:9104,job=mine,")

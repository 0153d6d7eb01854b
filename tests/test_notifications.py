import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from opslens.operators.notifications import alert_runs, throttled_notifications
from opslens.operators.threshold_rules import ThresholdRule, evaluate_threshold_rules, read_rules
from opslens.plans import metrics as PM
from opslens.sources.tables import read_table
from tests.oracle import assert_same

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
SECOND = dt.timedelta(seconds=1)


def followed(reports, until):
    """Each group's checks one after the other, from the reports up to each."""
    out, by_rule = [], defaultdict(list)
    for ts, rule, labels, status in sorted(set(reports), key=lambda r: (r[0], r[3] == "firing", r[2])):
        if status in ("firing", "resolved"):
            by_rule[rule].append((ts, labels, status))
    for rule, rows in by_rule.items():
        firing, began, i, check, told, sent = {}, {}, 0, None, {}, None
        while True:
            while i < len(rows) and (check is None or rows[i][0] <= check):
                ts, labels, status = rows[i]
                i += 1
                if status == "resolved":
                    firing.pop(labels, None)
                elif labels not in firing:
                    firing[labels] = began[labels] = ts
                    if check is None:
                        check, told, sent = ts + 30 * SECOND, set(), None
            if check is None or check > until:
                break
            if set(firing) != told or firing and check - sent >= 3600 * SECOND:
                out += [(rule, check, a, "firing", began[a]) for a in firing] + [(rule, check, a, "resolved", began[a]) for a in told - set(firing)]
                told, sent = set(firing), check
            check = check + 300 * SECOND if firing else None
    return sorted(out)


def notified(reports_df, until):
    rows = throttled_notifications(alert_runs(reports_df), until).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return sorted((r.rule, utc(r.notified_at), r.labels, r.status, utc(r.starts_at)) for r in rows)


@pytest.mark.parametrize("seed", range(3))
def test_notifications_follow_the_checks(spark, seed):
    # Made-up reports: short and long alerts, repeats, resolutions without a start, an unknown status.
    rng, reports = random.Random(seed), []
    for rule, gap, n in (("calm", 4000, 30), ("busy", 200, 300), ("short", 500, 60)):
        at = START
        for _ in range(n):
            at += rng.randint(0, gap) * SECOND
            reports.append((at, rule, f"instance=db{rng.randint(1, 4)}", rng.choice(("firing", "firing", "resolved", "resolved", "unknown"))))
    reports += reports[::7]
    rng.shuffle(reports)
    until = max(r[0] for r in reports)
    df = spark.createDataFrame(reports, "ts timestamp, rule string, labels string, status string")
    want = followed(reports, until)
    assert len(want) > 100 and notified(df, until) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reported_alerts(spark, data_root, scale):
    df = read_table(spark, os.path.join(data_root, scale), "alert_reports")
    utc = [(r.ts.astimezone(dt.timezone.utc), r.rule, r.labels, r.status) for r in df.collect()]
    until = max(r[0] for r in utc)
    assert notified(df, until) == followed(utc, until)


def test_no_reports(spark):
    df = spark.createDataFrame([], "ts timestamp, rule string, labels string, status string")
    assert throttled_notifications(alert_runs(df), None).collect() == []
    assert throttled_notifications(alert_runs(df), START).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_threshold_rules_match_duckdb(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same(PM.evaluate_threshold_rules_job(spark, tables), PM.THRESHOLD_RULES_SQL, tables)


def test_rule_on_a_metric_that_no_shipped_rule_reads(spark, tmp_path):
    rules = [{"name": "queue", "metric": "queue_length", "labels": {"topic": "a"}, "limit": 5, "hold_seconds": 30},
             {"name": "errors", "metric": "errors", "rate_seconds": 60, "limit": 0.5}]
    (tmp_path / "rules.json").write_text("\n".join(map(json.dumps, rules)))
    read = read_rules(spark, str(tmp_path))
    assert read == [ThresholdRule("errors", "errors", 0.5, 0 * SECOND, {}, 60 * SECOND), ThresholdRule("queue", "queue_length", 5, 30 * SECOND, {"topic": "a"})]
    ticks = PM.grid(START, START + 60 * SECOND)
    values = {"topic=a": [6, 7, 8, 5, float("nan")], "topic=b": [9] * 5}
    samples = [("h:1", "queue_length", k, START + 15 * i * SECOND, float(v)) for k, vs in values.items() for i, v in enumerate(vs)]
    samples += [("h:1", "errors", "", START + 15 * i * SECOND, float(i * 15)) for i in range(5)]
    df = spark.createDataFrame(samples, "target string, metric string, labels string, ts timestamp, value double")
    got = defaultdict(list)
    for r in evaluate_threshold_rules(df, read, ticks).orderBy("tick").collect():
        got[r.rule, r.labels].append(r.state)
    assert got[("queue", "topic=a")] == ["pending", "pending", "firing"]
    assert ("queue", "topic=b") not in got and set(got[("errors", "")]) == {"firing"}
    assert evaluate_threshold_rules(df, [], ticks).collect() == []
    with pytest.raises(ValueError):
        evaluate_threshold_rules(df, [read[0], read[0]], ticks)

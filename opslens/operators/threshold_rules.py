"""Alert rules as data: a metric, a limit and how long it has to be exceeded.

A rule says what it reads, so that a team can add one on any metric and range without new code.  Rules with the same range
share one pass over the samples of their metrics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.labels import label_value
from opslens.functions.numeric import gt
from opslens.operators import series as S
from opslens.operators.alerts import alert_states

RULE_FILE = "name string, metric string, labels map<string,string>, rate_seconds long, limit double, hold_seconds long"


@dataclass(frozen=True)
class ThresholdRule:
    """Fires for each series of ``metric`` with these ``labels`` that stays above ``limit`` for ``hold``.

    With ``rate_over`` the metric is a counter, and its rate over that range is compared instead of its value.
    """

    name: str
    metric: str
    limit: float
    hold: dt.timedelta
    labels: Mapping[str, str] = field(default_factory=dict)
    rate_over: dt.timedelta | None = None


def read_rules(spark: SparkSession, path: str) -> list[ThresholdRule]:
    """Rules from JSON files, one object per line with the fields of ``RULE_FILE``; ``labels`` and ``rate_seconds`` may be missing."""
    rules = []
    for r in spark.read.schema(RULE_FILE).json(path).orderBy("name").collect():  # as many rows as people wrote
        if r["name"] is None or r["metric"] is None or r["limit"] is None:
            raise ValueError(f"a rule needs a name, a metric and a limit: {r.asDict()}")
        rate = dt.timedelta(seconds=r["rate_seconds"]) if r["rate_seconds"] else None
        rules.append(ThresholdRule(r["name"], r["metric"], r["limit"], dt.timedelta(seconds=r["hold_seconds"] or 0), r["labels"] or {}, rate))
    return rules


def evaluate_threshold_rules(samples: DataFrame, rules: Sequence[ThresholdRule], grid: S.TickGrid) -> DataFrame:
    """One row per rule, series and tick above the limit: ``rule, target, labels, tick, value, state`` (pending or firing).

    NaN is above no limit.  Rule names must differ; no rules give no rows.
    """
    if len({r.name for r in rules}) < len(rules):
        raise ValueError("two rules have the same name")
    breaches = []
    for rate_over in dict.fromkeys(r.rate_over for r in rules):
        own = [r for r in rules if r.rate_over == rate_over]
        read = samples.where(F.col("metric").isin(sorted({r.metric for r in own})))
        values = S.sample_at_ticks(read, grid) if rate_over is None else \
            S.counter_rate(read, grid, rate_over, counters_only=False).withColumnRenamed("rate", "value")
        found = []
        for rule in own:
            fits = reduce(lambda a, b: a & b, [label_value("labels", k) == v for k, v in rule.labels.items()], F.col("metric") == rule.metric)
            found.append(F.when(fits & gt(F.col("value"), rule.limit), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.hold.total_seconds()).alias("hold_s"))))
        hits = F.explode(F.filter(F.array(*found), lambda r: r.isNotNull()))
        breaches.append(values.select("target", "labels", "tick", "value", hits.alias("r")).select("r.*", "target", "labels", "tick", "value"))
    if not breaches:
        return samples.sparkSession.createDataFrame([], "rule string, target string, labels string, tick timestamp, value double, state string")
    states = alert_states(reduce(DataFrame.unionByName, breaches), ["rule", "target", "labels"], "hold_s", grid)
    return states.select("rule", "target", "labels", "tick", "value", "state")

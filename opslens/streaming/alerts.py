"""Alert transitions and notification throttling from streams, exact for any arrival order.

Transitions: each micro-batch stores its samples and evaluates the rule again
at the ticks that they can change.  The newest evaluation of a tick counts,
and the transitions are read from those.  A late sample therefore corrects
the states around it, however late it is.

Throttling: per alert group, a first notification ``wait`` after the first
firing alert, then at most every ``interval`` when the group changed, and
again after ``repeat`` when it did not.  Resolved alerts appear in the next
notification once.  Where each group stands is stored for every hour.  A
micro-batch takes its groups up from the hour of their earliest new transition,
so its work does not grow with what came before, and a late transition corrects
the notifications after it.  Output rows are the notifications; nothing is sent.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.functions.numeric import gt
from opslens.operators import alerts as A
from opslens.operators import series as S
from opslens.sources.tables import SCHEMAS
from opslens.streaming.common import read_batches, read_stream, run_until_drained, write_batch
from opslens.streaming.rates import store_samples

CONNECTED, MAX_CONN = "mysql_global_status_threads_connected", "mysql_global_variables_max_connections"
EVALUATED = "target string, labels string, tick timestamp, value double"
TARGET = ["target", "labels"]


def connection_batch(grid: S.TickGrid, store: str, out: str, lookback: dt.timedelta = S.LOOKBACK):
    """Evaluates the share of used connections at all ticks that a batch's samples can change."""
    lookback_us = int(lookback.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("metric").isin(CONNECTED, MAX_CONN) & (F.col("ts") > F.lit(grid.start - lookback))
                          & (F.col("ts") <= F.lit(grid.end)))
        found = store_samples(new, store, batch_id, lookback)
        if found is None:
            return
        stored, touched = found
        spans = touched.groupBy(*TARGET).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        first = F.greatest(grid.index_at_or_after(F.unix_micros("lo")), F.lit(0))
        last = F.least(grid.index_at_or_before(F.unix_micros("hi") + lookback_us), F.lit(grid.n - 1))
        ticks = spans.select(*TARGET, first.alias("first"), last.alias("last")).where("first <= last") \
            .select(*TARGET, F.explode(F.sequence("first", "last")).alias("k")).select(*TARGET, grid.tick(F.col("k")).alias("tick"))
        near = stored.join(spans, TARGET).where(
            (F.unix_micros("ts") > F.unix_micros("lo") - lookback_us) & (F.unix_micros("ts") <= F.unix_micros("hi") + lookback_us))
        ratio = S.ratio_at_ticks(S.sample_at_ticks(near.select(*S.SERIES, "ts", "value"), grid, lookback), CONNECTED, MAX_CONN)
        # a tick without a value is written too: it replaces what an earlier batch found there
        write_batch(ticks.join(ratio.select(*TARGET, "tick", F.col("ratio").alias("value")), [*TARGET, "tick"], "left"), out, batch_id)
    return handle


def stream_connection_alerts(spark: SparkSession, landing: str, store: str, out: str, checkpoint: str, grid: S.TickGrid,
                             files_per_batch: int | None = None, stop_after_batches: int | None = None):
    """Keeps the evaluated ticks of the connection-usage rule current; :func:`connection_transitions` reads them."""
    s = read_stream(spark, landing, SCHEMAS["metric_samples"], files_per_batch)
    return run_until_drained(s.writeStream.foreachBatch(connection_batch(grid, store, out)), checkpoint, stop_after_batches)


def connection_transitions(spark: SparkSession, out: str, grid: S.TickGrid, limit: float = 0.75,
                           hold: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Pending, firing and resolved transitions per target: ``target, tick, state``."""
    newest = read_batches(spark, out, EVALUATED).groupBy(*TARGET, "tick").agg(
        F.max(F.struct("batch_id", "value"))["value"].alias("value"))
    states = A.alert_states(newest.where(gt(F.col("value"), limit)), TARGET, hold, grid)
    return A.alert_transitions(states, TARGET, grid).select("target", "tick", "state")


TRANSITIONS = "alert_group string, target string, tick timestamp, state string"
#: A row per group and hour with where it stood when the hour began, and a row per notification with no ``standing``.
HOURS = "alert_group string, hour long, standing string, notified_at timestamp, firing long, resolved long, alerts string"
HOUR, DAY = 3_600_000, 86_400_000


class Throttle:
    """Where one group stands: its alerts, what was last told and when, and the next time to look. Times are in milliseconds."""

    def __init__(self, wait: int, interval: int, repeat: int, standing: str | None = None):
        self.wait, self.interval, self.repeat = wait, interval, repeat
        self.alerts, self.told, self.sent, self.check = json.loads(standing) if standing else ({}, None, None, None)

    def standing(self) -> str:
        return json.dumps([self.alerts, self.told, self.sent, self.check])

    def _text(self) -> str:
        return ",".join(f"{k}={v}" for k, v in sorted(self.alerts.items()))

    def _take(self, at: int, alert: str, state: str) -> None:
        if state == "firing" or alert in self.alerts:
            self.alerts[alert] = state
            self.check = at + self.wait if self.check is None else self.check

    def until(self, end: int, events: list[tuple[int, str, str]]):
        """Takes up sorted ``events`` (time, alert, state) before ``end``; yields notifications: time, firing, resolved, alerts as text."""
        for at, alert, state in [*events, (end, None, None)]:
            while self.check is not None and self.check <= at and self.check < end:
                firing = sum(v == "firing" for v in self.alerts.values())
                if self._text() != self.told or firing and self.check - self.sent >= self.repeat:
                    yield self.check, firing, len(self.alerts) - firing, self._text()
                    self.alerts = {k: v for k, v in self.alerts.items() if v == "firing"}
                    self.told, self.sent = self._text(), self.check
                self.check = self.check + self.interval if self.alerts else None
            if alert is not None:
                self._take(at, alert, state)


def throttle_batch(store: str, out: str, until: dt.datetime, wait: dt.timedelta, interval: dt.timedelta, repeat: dt.timedelta):
    spans = [int(x.total_seconds() * 1000) for x in (wait, interval, repeat)]
    end = int(until.timestamp() * 1000)

    def follow(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """A group's hours from the first in ``frame`` on; a row without a target has where it stood then."""
        stood, frame = frame["standing"].dropna(), frame[frame["target"].notna()]
        events = sorted(zip(frame["at"].astype("int64").tolist(), frame["target"], frame["state"]))
        throttle, rows, i = Throttle(*spans, *stood), [], 0
        for hour in range(events[0][0] // HOUR, end // HOUR + 1):
            first = i
            while i < len(events) and events[i][0] < (hour + 1) * HOUR:
                i += 1
            rows.append((key[0], hour, throttle.standing(), None, None, None, None))
            told = throttle.until(min((hour + 1) * HOUR, end + 1), events[first:i])
            rows += [(key[0], hour, None, pd.Timestamp(t, unit="ms"), *rest) for t, *rest in told]
        out = pd.DataFrame(rows, columns=["alert_group", "hour", "standing", "notified_at", "firing", "resolved", "alerts"])
        return out.astype({"firing": "Int64", "resolved": "Int64", "notified_at": "datetime64[ns]"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, at = batch.sparkSession, F.unix_millis("tick")
        day = F.floor(at / DAY)
        write_batch(batch.where(F.col("state").isin("firing", "resolved") & (at <= end)).withColumn("day", day), store, batch_id, ["day"])
        days = range(int(batch.agg(F.min(day)).first()[0] or 0), end // DAY + 1) if not batch.isEmpty() else []
        stored = read_batches(spark, store, TRANSITIONS + ", day long", [f"day={d}" for d in days]).where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id).groupBy("alert_group").agg(F.floor(F.min(at) / HOUR).alias("hour"))
        hours = read_batches(spark, out, HOURS + ", day long", [f"day={d}" for d in days]).where((F.col("batch_id") < batch_id) & F.col("standing").isNotNull())
        stood = new.join(hours, ["alert_group", "hour"]).groupBy("alert_group").agg(F.max_by("standing", "batch_id").alias("standing"))
        events = stored.join(new, "alert_group").where(at >= F.col("hour") * HOUR).select("alert_group", "target", "state", at.alias("at")).distinct()
        found = events.unionByName(stood, allowMissingColumns=True).groupBy("alert_group").applyInPandas(follow, HOURS)
        write_batch(found.withColumn("day", F.floor(F.col("hour") * HOUR / DAY)), out, batch_id, ["day"])
    return handle


def throttle_alerts(spark: SparkSession, transitions_path: str, store: str, out: str, checkpoint: str, until: dt.datetime,
                    wait: dt.timedelta = dt.timedelta(seconds=30), interval: dt.timedelta = dt.timedelta(minutes=5),
                    repeat: dt.timedelta = dt.timedelta(hours=1), files_per_batch: int | None = None,
                    stop_after_batches: int | None = None):
    """Thins a stream of alert transitions into notifications up to ``until``, each group on its own.

    All runs with the same ``checkpoint`` need the same ``until``, as groups are only followed that far.
    """
    s = read_stream(spark, transitions_path, T.StructType.fromDDL(TRANSITIONS), files_per_batch)
    return run_until_drained(s.writeStream.foreachBatch(throttle_batch(store, out, until, wait, interval, repeat)), checkpoint,
                             stop_after_batches)


def current_notifications(spark: SparkSession, out: str) -> DataFrame:
    """Each group's notifications, every hour as the newest batch that followed the group through it found them."""
    rows = read_batches(spark, out, HOURS + ", day long")
    newest = rows.where("standing IS NOT NULL").groupBy("alert_group", "hour").agg(F.max("batch_id").alias("batch_id"))
    told = rows.where("standing IS NULL").join(newest, ["alert_group", "hour", "batch_id"])
    return told.select("alert_group", "notified_at", "firing", "resolved", "alerts")

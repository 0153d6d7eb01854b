"""Turns reported alerts into throttled notifications, one group per rule.

A group opens with its first firing alert, is checked ``wait`` later and then at every ``interval``, and closes at a check
that finds none firing.  A check notifies if the set of firing alerts is not the one last sent, or if that was sent
``repeat`` ago.  The last set sent is always that of the check before, so a change between two checks tells what to send,
and each alert can be looked at on its own.  Only when a group opens and closes depends on all its alerts; that is worked
out from the merged times in which any of them fires, of which there are few however many alerts a rule has.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.joins import lookup_join
from opslens.functions.ranges import merge_ranges

ALERT = ["rule", "labels"]
GROUP = ["rule", "opened"]
#: Checks that are matched with alerts at once.
BLOCK = 16
HOUR = 3_600_000_000
NOTIFICATIONS = "rule string, notified_at timestamp, labels string, status string, starts_at timestamp"


def alert_runs(reports: DataFrame) -> DataFrame:
    """When each alert fired: ``rule, labels, starts, ends`` in microseconds, ``ends`` null while it still does.

    A run goes from the first report ``firing`` to the next ``resolved``.  Other statuses, repeated reports and the order
    of rows do not matter; of two reports at the same time, ``resolved`` comes first.
    """
    known = reports.where(F.col("status").isin("firing", "resolved") & F.col("ts").isNotNull()).select(
        *ALERT, F.unix_micros("ts").alias("at"), (F.col("status") == "firing").alias("fires")).distinct()
    order = Window.partitionBy(*ALERT).orderBy("at", "fires")
    turns = known.withColumn("before", F.coalesce(F.lag("fires").over(order), F.lit(False))).where("fires <> before")
    return turns.withColumn("ends", F.lead("at").over(order)).where("fires").select(*ALERT, F.col("at").alias("starts"), "ends")


def _openings(busy: DataFrame, until: int, wait: int, interval: int) -> DataFrame:
    """When each rule's group was open: ``rule, opened, last`` with the number of its last check, -1 if it had none by ``until``."""
    def follow(key: tuple, periods: pd.DataFrame) -> pd.DataFrame:
        out, opened, check = [], None, None
        for start, end in periods.sort_values("lo")[["lo", "hi"]].itertuples(index=False):
            # Checks up to here find nothing firing, if the group is still open.
            if opened is not None and check < start:
                out.append((key[0], opened, (check - opened - wait) // interval))
                opened = None
            if opened is None:
                opened, check = start, start + wait
            if check <= end:
                check += ((end - check) // interval + 1) * interval
        out.append((key[0], opened, (min(check, until) - opened - wait) // interval))
        return pd.DataFrame(out, columns=["rule", "opened", "last"])

    return busy.groupBy("rule").applyInPandas(follow, "rule string, opened long, last long")


def _blocks(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK)))


def throttled_notifications(runs: DataFrame, until: dt.datetime | None, wait: dt.timedelta = dt.timedelta(seconds=30),
                            interval: dt.timedelta = dt.timedelta(minutes=5), repeat: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per notification up to ``until`` and alert in it: ``rule, notified_at, labels, status, starts_at``.

    ``runs`` are those of :func:`alert_runs`.  An alert is ``firing``, or ``resolved`` once after the last notification that
    had it firing; ``starts_at`` is when its latest run began.  No runs give no rows.
    """
    if until is None:
        return runs.sparkSession.createDataFrame([], NOTIFICATIONS)
    end, wait_us, step, again = int(until.timestamp()) * 1_000_000 + until.microsecond, *(int(x.total_seconds() * 1e6) for x in (wait, interval, repeat))
    runs = runs.where(F.col("starts") <= end).withColumn("stops", F.coalesce(F.col("ends") - 1, F.lit(end)))  # the last microsecond in which it fires
    # Runs that touch count as one busy time.
    opened = _openings(merge_ranges(runs, ["rule"], "starts", "stops", bucket=HOUR), end, wait_us, step)
    until_check = F.col("opened") + wait_us + F.greatest("last", F.lit(0)) * step
    hours = F.explode(F.sequence(F.floor(F.col("opened") / HOUR), F.floor(until_check / HOUR)))
    opened = opened.select(*GROUP, "last", until_check.alias("closed"), hours.alias("hour"))
    own = lookup_join(runs.withColumn("hour", F.floor(F.col("starts") / HOUR)), opened, ["rule", "hour"], "inner").where("starts BETWEEN opened AND closed")
    # The checks that find each run firing, numbered from 0; one that ends before the next check has none.
    first = F.greatest(F.ceil((F.col("starts") - F.col("opened") - wait_us) / step), F.lit(0))
    until_stop = F.floor((F.col("stops") - F.col("opened") - wait_us) / step)
    found = own.select(*GROUP, "labels", "starts", "last", first.alias("first"), F.least(until_stop, F.col("last")).alias("final")).where("first <= last")
    seen = found.where("first <= final")

    alert = [*GROUP, "labels"]
    present = merge_ranges(seen, [*alert, "last"], "first", "final", bucket=1 << 40)
    gone = present.where("hi < last").select(*alert, (F.col("hi") + 1).alias("check"))
    changes = present.select(*GROUP, "last", F.col("lo").alias("check")).unionByName(
        present.where("hi < last").select(*GROUP, "last", (F.col("hi") + 1).alias("check"))).distinct()
    after = F.lead("check").over(Window.partitionBy(*GROUP).orderBy("check"))
    every = -(-again // step)
    # A group that closes has its last change at its last check, so nothing is repeated after that.
    sent = changes.withColumn("next", F.coalesce(after, F.col("last") + 1)).select(
        *GROUP, F.explode(F.sequence("check", F.greatest("check", F.col("next") - 1), F.lit(every).cast("long"))).alias("check"))

    firing = seen.select(*GROUP, "labels", "starts", "first", "final", _blocks(F.col("first"), F.col("final")).alias("block")).join(
        sent.withColumn("block", F.floor(F.col("check") / BLOCK)), [*GROUP, "block"]).where("check BETWEEN first AND final")
    # A resolved alert may have fired again for a moment since the check before.
    began = found.select(*alert, "starts", F.when(F.col("first") <= F.col("final"), F.col("final") + 1).otherwise(F.col("first")).alias("check")) \
        .groupBy(*alert, "check").agg(F.max("starts").alias("starts"))
    resolved = gone.join(began, [*alert, "check"])
    rows = firing.select(*GROUP, "check", "labels", F.lit("firing").alias("status"), "starts").unionByName(
        resolved.select(*GROUP, "check", "labels", F.lit("resolved").alias("status"), "starts"))
    at = F.timestamp_micros(F.col("opened") + wait_us + F.col("check") * step)
    return rows.select("rule", at.alias("notified_at"), "labels", "status", F.timestamp_micros("starts").alias("starts_at"))

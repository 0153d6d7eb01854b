"""Change-log analysis: segment catalogue, executed GTID sets, time-to-GTID, replay and archiving.

Events are binlog headers ``(instance, segment, pos, ts, event_type, event_size,
source_uuid, gno)``; log order is (segment name, pos).  Per-segment work is
grouped by ``(instance, segment)``, which bounds every group by one segment
file; per-instance results are then built from one row per segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.functions.joins import lookup_join
from opslens.functions.ranges import merge_ranges, points_to_ranges, subtract_ranges

GTID_EVENT = 33
ROTATE_EVENT = 4
SEG = ["instance", "segment"]


def gtid_points(events: DataFrame) -> DataFrame:
    """Distinct ``(instance, source_uuid, gno)`` of GTID events, UUIDs lower-cased.

    A GTID event without a source or a sequence number names no transaction
    and is skipped.
    """
    return events.where((F.col("event_type") == GTID_EVENT) & F.col("source_uuid").isNotNull() & F.col("gno").isNotNull()) \
        .select("instance", F.lower("source_uuid").alias("source_uuid"), "gno").dropDuplicates()


def segment_catalog(events: DataFrame) -> DataFrame:
    """Per segment: events, GTID events, bytes, time range, and whether it was closed (rotated)."""
    return events.groupBy(*SEG).agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == GTID_EVENT).alias("gtid_events"),
        F.sum("event_size").alias("bytes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.col("event_type") == ROTATE_EVENT).alias("closed"))


def gtid_executed(events: DataFrame) -> DataFrame:
    """The minimal executed GTID set per instance: merged ranges per source."""
    return points_to_ranges(gtid_points(events), ["instance", "source_uuid"], "gno") \
        .select("instance", "source_uuid", "lo", "hi")


def gtid_union(intervals: DataFrame, keys: tuple[str, ...] = ("instance", "source_uuid")) -> DataFrame:
    """Merges GTID ranges ``(keys..., lo, hi)`` into the minimal set per key; adjacent ranges join."""
    return merge_ranges(intervals, list(keys)).select(*keys, "lo", "hi")


def gtid_subtract(a: DataFrame, b: DataFrame, keys: tuple[str, ...] = ("instance", "source_uuid")) -> DataFrame:
    """GTID ranges in ``a`` and not in ``b``, per key: for example the transactions a replica lacks."""
    return subtract_ranges(a, b, list(keys)).select(*keys, "lo", "hi")


def gtid_subset(target: DataFrame, executed: DataFrame, by: str = "instance") -> DataFrame:
    """Per ``by`` value of ``target``: whether every target transaction is in ``executed``.

    Both frames hold ranges ``(by, source_uuid, lo, hi)``.  A target with no
    range (null bounds, an empty set) is not contained.
    """
    keys = [by, "source_uuid"]
    valid = target.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    missing = subtract_ranges(valid, executed, keys).groupBy(by).agg(
        F.sum(F.col("hi") - F.col("lo") + 1).alias("missing"))
    sizes = target.groupBy(by).agg(F.count(F.when(F.col("lo").isNotNull() & F.col("hi").isNotNull()
                                                  & (F.col("lo") <= F.col("hi")), 1)).alias("ranges"))
    m = F.coalesce(F.col("missing"), F.lit(0)).cast("bigint")
    return sizes.join(missing, by, "left").select(by, ((F.col("ranges") > 0) & (m == 0)).alias("contained"),
                                                  m.alias("missing"))


def gtid_holes(events: DataFrame) -> DataFrame:
    """Per instance and source: transaction numbers from 1 to the highest executed one that the log never executed.

    Holes mean transactions that were skipped, purged before archiving, or
    never replicated; a replica rebuilt from this log would lack them.
    """
    executed = gtid_executed(events)
    full = executed.groupBy("instance", "source_uuid").agg(F.lit(1).cast("long").alias("lo"), F.max("hi").alias("hi"))
    return gtid_subtract(full, executed)


def change_gtids(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("source_uuid").isNotNull() & F.col("gno").isNotNull()).select("instance", F.lower("source_uuid").alias("source_uuid"), "gno").dropDuplicates()


def undecoded_transactions(events: DataFrame, changes: DataFrame) -> DataFrame:
    """GTIDs in the log with no decoded row change, as merged ranges per instance and source."""
    missing = gtid_points(events).join(change_gtids(changes), ["instance", "source_uuid", "gno"], "left_anti")
    return points_to_ranges(missing, ["instance", "source_uuid"], "gno").select("instance", "source_uuid", "lo", "hi")


def changes_within_log(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Per instance with changes: whether every change GTID was executed per the log, and how many were not.

    The executed set is exactly the union of the log's GTID points, so
    membership is an anti join on the points (no range join needed).
    """
    cg = change_gtids(changes)
    outside = cg.join(gtid_points(events), ["instance", "source_uuid", "gno"], "left_anti")
    per = cg.select("instance").distinct()
    miss = outside.groupBy("instance").agg(F.count("*").alias("missing"))
    return per.join(miss, "instance", "left").select(
        "instance", (F.coalesce("missing", F.lit(0)) == 0).alias("contained"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def midpoint_targets(events: DataFrame) -> DataFrame:
    """Per instance: its first GTID event time (log order) plus half the time to its last event, to the second."""
    per = events.groupBy("instance").agg(
        F.min_by(F.when(F.col("event_type") == GTID_EVENT, F.col("ts")),
                 F.when(F.col("event_type") == GTID_EVENT, F.struct("segment", "pos"))).alias("first_gtid_ts"),
        F.max_by("ts", F.struct("segment", "pos")).alias("last_ts"))
    half = (F.unix_micros("last_ts") - F.unix_micros("first_gtid_ts")) / 2
    mid = F.floor((F.unix_micros("first_gtid_ts") + half) / 1_000_000)
    return per.select("instance", F.timestamp_seconds(mid).alias("target"))


def gtid_at_time(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Per instance, the last transaction committed before the log first passes its target time.

    Segments are taken in name order.  A segment without a GTID, or whose
    first GTID is after the target, neither answers nor stops the search.
    Otherwise it stops at its first later event with ``ts > target``, and its
    candidate is the last GTID before that stop (or its last GTID).  The
    answer is the last candidate up to the first segment that stops.
    """
    ev = lookup_join(events, targets.select("instance", "target"), "instance", "inner")
    g = (F.col("event_type") == GTID_EVENT) & F.col("source_uuid").isNotNull() & F.col("gno").isNotNull()
    whole_segment = Window.partitionBy(*SEG)
    ev = ev.withColumn("first_pos", F.min(F.when(g, F.col("pos"))).over(whole_segment))
    after = (F.col("pos") > F.col("first_pos")) & (F.col("ts") > F.col("target"))
    ev3 = ev.withColumn("first_ts", F.min(F.when(F.col("pos") == F.col("first_pos"), F.col("ts"))).over(whole_segment)) \
        .withColumn("stop_pos", F.min(F.when(after, F.col("pos"))).over(whole_segment))
    eligible = F.col("first_pos").isNotNull() & (F.col("first_ts") <= F.col("target"))
    before = g & (F.col("stop_pos").isNull() | (F.col("pos") < F.col("stop_pos")))
    seg = ev3.where(eligible).groupBy(*SEG).agg(
        F.first("stop_pos").alias("stop_pos"),
        F.max_by(F.struct(F.lower("source_uuid").alias("source_uuid"), F.col("gno"), F.col("pos")),
                 F.when(before, F.col("pos"))).alias("cand"))
    first_stop = seg.where(F.col("stop_pos").isNotNull()).groupBy("instance").agg(F.min("segment").alias("stop_seg"))
    upto = seg.join(first_stop, "instance", "left").where(F.col("stop_seg").isNull() | (F.col("segment") <= F.col("stop_seg")))
    ans = upto.groupBy("instance").agg(F.max_by(F.struct("segment", "cand"), "segment").alias("a"))
    return targets.select("instance", "target").join(ans, "instance", "left").select(
        "instance", "target", F.col("a.cand.source_uuid").alias("source_uuid"), F.col("a.cand.gno").alias("gno"),
        F.col("a.segment").alias("segment"), F.col("a.cand.pos").alias("pos"))


def table_as_of(changes: DataFrame, keys: list[str], cut: DataFrame | None = None,
                events: DataFrame | None = None) -> DataFrame:
    """Replays decoded row changes into a table, per instance, up to an optional cut.

    ``cut`` has ``(instance, segment, pos)`` of the last transaction's GTID
    event (null for none: nothing applies).  Transactions apply whole: a
    change belongs to the transaction whose GTID event precedes it in its
    segment, so the cut keeps changes before the next GTID event after the
    cut.  Re-delivered rows are one; the last change per key in log order
    wins and deletes drop the key.  The per-key fold is a partial
    aggregation, so hot keys do not concentrate in one task.
    """
    # Re-delivered rows share a log position, and the fold below takes one row for each key.
    ch = changes
    if cut is not None:
        g = events.where(F.col("event_type") == GTID_EVENT).select("instance", "segment", "pos")
        c = cut.select("instance", F.col("segment").alias("cut_seg"), F.col("pos").alias("cut_pos"))
        nxt = lookup_join(g, c, "instance", "inner").where(
            (F.col("segment") == F.col("cut_seg")) & (F.col("pos") > F.col("cut_pos"))) \
            .groupBy("instance").agg(F.min("pos").alias("next_pos"))
        bounds = c.join(nxt, "instance", "left")
        ch = lookup_join(ch, bounds, "instance", "inner").where(
            F.col("cut_seg").isNotNull() & ((F.col("segment") < F.col("cut_seg")) | (
                (F.col("segment") == F.col("cut_seg")) & (F.col("next_pos").isNull() | (F.col("pos") < F.col("next_pos"))))))
    value_cols = [c for c in changes.columns if c not in ("instance", "segment", "pos", "row_no", "ts", "source_uuid",
                                                          "gno", "op", *keys)]
    last = ch.groupBy("instance", *keys).agg(
        F.max_by(F.struct("op", *value_cols), F.struct("segment", "pos", "row_no")).alias("w"))
    return last.where(F.col("w.op") != "delete").select("instance", *keys, *[F.col("w")[c].alias(c) for c in value_cols])


def replay_range(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Segments to replay after each instance's snapshot, and gaps in the segment numbering.

    ``snapshots`` has ``(instance, start_segment)``.  Every segment named at
    or after the start is replayed (kind ``replay`` with its event count);
    every number between an instance's lowest and highest segment that has
    no rows is reported (kind ``missing``, count 0).
    """
    counts = events.groupBy(*SEG).agg(F.count("*").alias("events"))
    replay = lookup_join(counts, snapshots, "instance", "inner") \
        .where(F.col("segment") >= F.col("start_segment")) \
        .select(*SEG, F.lit("replay").alias("kind"), "events")
    named = counts.select("instance", "segment",
                          F.regexp_extract("segment", r"^(.*?)([0-9]+)$", 1).alias("prefix"),
                          F.regexp_extract("segment", r"^(.*?)([0-9]+)$", 2).alias("num"))
    span = named.groupBy("instance", "prefix").agg(
        F.min(F.col("num").cast("long")).alias("lo"), F.max(F.col("num").cast("long")).alias("hi"),
        F.max(F.length("num")).alias("width"))
    every = span.select("instance", "prefix", "width", F.explode(F.sequence("lo", "hi")).alias("n")) \
        .select("instance", F.concat("prefix", F.lpad(F.col("n").cast("string"), F.col("width"), "0")).alias("segment"))
    missing = every.join(counts, SEG, "left_anti").select(*SEG, F.lit("missing").alias("kind"),
                                                          F.lit(0).cast("bigint").alias("events"))
    return replay.unionByName(missing)


def closed_segments(events: DataFrame) -> DataFrame:
    """Every segment except the highest-named (active) one of each instance."""
    segs = events.select(*SEG).distinct()
    active = segs.groupBy("instance").agg(F.max("segment").alias("active"))
    return segs.join(active, "instance").where(F.col("segment") < F.col("active")).select(*SEG)


def archive_new_segments(events: DataFrame, archive: DataFrame, run_id: str) -> DataFrame:
    """Events of closed segments not yet in the archive, tagged with ``run_id`` (what a run appends)."""
    todo = closed_segments(events).join(archive.select(*SEG).distinct(), SEG, "left_anti")
    return events.join(todo, SEG, "left_semi").withColumn("run_id", F.lit(run_id))


def _age_days(as_of: dt.datetime) -> Column:
    age = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("last_ts")) / F.lit(86_400_000_000)
    return F.floor(age).cast("int")


def expire_segments(events: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    """Segments kept by age: age is ``as_of`` minus the segment's last event, in days;
    a segment expires when the whole days of its age exceed ``days``."""
    last = events.groupBy(*SEG).agg(F.max("ts").alias("last_ts"))
    return last.select(*SEG, _age_days(as_of).alias("age_days")).where(F.col("age_days") <= days)


def purge_actions(index: DataFrame, archive: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    """What a purge does with each entry ``(instance, segment)`` of the archive's index: ``action`` and ``age_days``.

    ``lost``: the archive has no such segment; ``expired``: its whole days of age exceed ``days``; else ``keep``.  Repeated
    entries are one.
    """
    last = archive.groupBy(*SEG).agg(F.max("ts").alias("last_ts"))
    age = _age_days(as_of)
    entries = index.select(*SEG).distinct().join(last, SEG, "left")
    action = F.when(F.col("last_ts").isNull(), "lost").when(age > days, "expired").otherwise("keep")
    return entries.select(*SEG, action.alias("action"), age.alias("age_days"))


POLL = ["replica", "source", "ts"]
MINUTE_US = 60_000_000


def executed_at(events: DataFrame, times: DataFrame) -> DataFrame:
    """The executed set of each instance at given times, as ranges: ``instance, ts, source_uuid, lo, hi``.

    A transaction opens a range from its own time until its predecessor's,
    and closes one until its successor's.  Both are mostly short spells
    without any of the ``times`` (``instance, ts``), so a join by minute leaves
    about as many rows as there are ranges.
    """
    keys = ["instance", "source_uuid"]
    named = events.where((F.col("event_type") == GTID_EVENT) & F.col("source_uuid").isNotNull() & F.col("gno").isNotNull())
    own = named.groupBy("instance", F.lower("source_uuid").alias("source_uuid"), "gno").agg(F.min(F.unix_micros("ts")).alias("since"))
    last = F.lit(times.agg(F.max(F.unix_micros("ts"))).first()[0] or 0)
    at = times.distinct().select("instance", "ts", F.unix_micros("ts").alias("us"), F.floor(F.unix_micros("ts") / MINUTE_US).alias("minute"))

    def edges(step: int, name: str) -> DataFrame:
        beside = own.select(*keys, (F.col("gno") + step).alias("gno"), F.col("since").alias("until"))
        spells = own.join(beside, [*keys, "gno"], "left").withColumn("until", F.least(F.coalesce("until", last + 1), last + 1)).where("since < until")
        minutes = F.sequence(F.floor(F.col("since") / MINUTE_US), F.floor((F.col("until") - 1) / MINUTE_US))
        spells = spells.select(*keys, "gno", "since", "until", F.explode(minutes).alias("minute"))
        found = spells.join(at, ["instance", "minute"]).where("us >= since AND us < until")
        return found.select("instance", "ts", "source_uuid", F.col("gno").alias(name),
                            F.row_number().over(Window.partitionBy("instance", "ts", "source_uuid").orderBy("gno")).alias("no"))

    return edges(1, "lo").join(edges(-1, "hi"), ["instance", "ts", "source_uuid", "no"]).drop("no")


def replica_missing_transactions(polls: DataFrame, parsed: DataFrame, events: DataFrame) -> DataFrame:
    """Per replica and poll, the ranges that its source had executed and the replica had not.

    ``parsed`` holds the polls' set texts as ranges, with a reason for each
    text that has none (see ``parse_gtid_sets``).  An empty text means that
    nothing was executed; polls with a malformed text give no rows.
    """
    bad = parsed.where("reason <> 'empty'").select(*POLL)
    sound = polls.select(*POLL).distinct().join(bad, POLL, "left_anti")
    source = executed_at(events, sound.select(F.col("source").alias("instance"), "ts")).withColumnRenamed("instance", "source")
    had = sound.join(source, ["source", "ts"])
    missing = subtract_ranges(had, parsed.where("reason IS NULL"), [*POLL, "source_uuid"])
    return missing.select("replica", "ts", "source", "source_uuid", "lo", "hi")


def failover_loss(polls: DataFrame, parsed: DataFrame, events: DataFrame) -> DataFrame:
    """Per source and minute, the replica that would lose fewest transactions if the source failed, and how many.

    Each replica stands for a minute with its latest poll whose set text is
    valid; without one it is no candidate.  ``parsed`` is as for
    :func:`replica_missing_transactions`.  Equal losses go to the smaller
    name.  Returns ``source, minute, replica, lost_transactions, candidates``.
    """
    bad = parsed.where("reason <> 'empty'").select(*POLL)
    minute = F.date_trunc("minute", "ts").alias("minute")
    latest = polls.select(*POLL).distinct().join(bad, POLL, "left_anti").groupBy("source", "replica", minute).agg(F.max("ts").alias("ts"))
    missing = replica_missing_transactions(latest, parsed.join(latest.select(*POLL), POLL, "left_semi"), events)
    loss = missing.groupBy(*POLL).agg(F.sum(F.col("hi") - F.col("lo") + 1).alias("loss"))
    candidates = latest.join(loss, POLL, "left").withColumn("loss", F.coalesce("loss", F.lit(0)).cast("long"))
    best = candidates.groupBy("source", "minute").agg(F.min(F.struct("loss", "replica")).alias("best"), F.count("*").alias("candidates"))
    return best.select("source", "minute", "best.replica", F.col("best.loss").alias("lost_transactions"), "candidates")

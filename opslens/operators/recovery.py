"""Point-in-time recovery: a stored table snapshot brought forward by replaying the change log up to a transaction.

Log order is (segment name, position).  A row change belongs to the last named transaction before it, also where that
began in an earlier segment.  Per-segment work is grouped by segment, so no task holds the log of a whole instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslens.functions.joins import lookup_join
from opslens.functions.ranges import covered_points, points_to_ranges
from opslens.operators.changelog import GTID_EVENT, SEG

GTID = ["source_uuid", "gno"]
LOG_COLUMNS = [*SEG, "pos", "row_no", "ts", *GTID, "op"]


def transactions(events: DataFrame) -> DataFrame:
    """The named transactions of each instance's log, numbered from 1 in log order: ``instance, segment, pos, source_uuid, gno, number``."""
    named = events.where((F.col("event_type") == GTID_EVENT) & F.col("source_uuid").isNotNull() & F.col("gno").isNotNull()) \
        .select(*SEG, "pos", F.lower("source_uuid").alias("source_uuid"), "gno")
    in_segment = named.withColumn("no", F.row_number().over(Window.partitionBy(*SEG).orderBy("pos")))
    earlier = Window.partitionBy("instance").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row per segment
    before = named.groupBy(*SEG).agg(F.count("*").alias("n")).select(*SEG, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lookup_join(in_segment, before, SEG, "inner").select(*SEG, "pos", *GTID, (F.col("before") + F.col("no")).alias("number"))


def with_transaction(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Adds ``tx`` to each row change: the transaction of ``log`` (see :func:`transactions`) that it belongs to.

    Changes before an instance's first transaction belong to none and are left out.
    """
    tx = F.struct("number", *GTID)
    marks = log.select(*SEG, "pos", F.lit(0).alias("is_change"), tx.alias("mark"))
    rows = changes.select(*SEG, "pos", F.lit(1).alias("is_change"), F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"),
                          F.struct(*changes.columns).alias("change"))
    so_far = Window.partitionBy(*SEG).orderBy("pos", "is_change").rowsBetween(Window.unboundedPreceding, 0)
    owned = marks.unionByName(rows, allowMissingColumns=True).withColumn("tx", F.last("mark", ignorenulls=True).over(so_far)).where("is_change = 1")
    # One row per segment: what was the last transaction when it began?
    last = marks.groupBy(*SEG).agg(F.max("mark").alias("mark")).unionByName(changes.select(*SEG).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("instance").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.groupBy(*SEG).agg(F.max("mark").alias("mark")).select(*SEG, F.last("mark", ignorenulls=True).over(earlier).alias("carried"))
    return lookup_join(owned, carried, SEG).withColumn("tx", F.coalesce("tx", "carried")).where("tx IS NOT NULL").select("change.*", "tx")


def apply_changes(changes: DataFrame, keys: list[str], base: DataFrame | None = None) -> DataFrame:
    """The table after all of ``changes``, on top of ``base`` (rows of the same table) if given.

    The last change of a key in log order counts; a delete removes the key.  Repeated rows change nothing.
    """
    values = [c for c in changes.columns if c not in {*LOG_COLUMNS, *keys, "tx"}]
    rows = changes.select("instance", *keys, F.struct(F.struct("segment", "pos", "row_no").alias("at"), "op", *values).alias("row"))
    if base is not None:
        nowhere = F.lit(None).cast(rows.schema["row"].dataType["at"].dataType)  # null sorts before every place in the log
        rows = rows.unionByName(base.select("instance", *keys, F.struct(nowhere.alias("at"), F.lit("upsert").alias("op"), *values).alias("row")))
    last = rows.groupBy("instance", *keys).agg(F.max_by("row", F.struct(F.col("row.at").isNotNull(), "row.at")).alias("row"))
    return last.where("row.op <> 'delete'").select("instance", *keys, *(F.col("row")[c].alias(c) for c in values))


def _up_to(rows: DataFrame, number: Column, log: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of transactions up to each instance's target ``(instance, source_uuid, gno)``; an unknown target gives none."""
    wanted = targets.select("instance", F.lower("source_uuid").alias("source_uuid"), "gno")
    last = log.join(wanted, ["instance", *GTID]).groupBy("instance").agg(F.min("number").alias("last_number"))
    return lookup_join(rows, last, "instance", "inner").where(number <= F.col("last_number")).drop("last_number")


def write_table_snapshot(changes: DataFrame, events: DataFrame, keys: list[str], targets: DataFrame, path: str) -> None:
    """Stores each instance's table as it was after its target transaction, with the set of transactions that it contains."""
    log = transactions(events)
    apply_changes(_up_to(with_transaction(changes, log), F.col("tx.number"), log, targets), keys).write.parquet(f"{path}/table")
    contained = _up_to(log, F.col("number"), log, targets).select("instance", *GTID).distinct()
    points_to_ranges(contained, ["instance", "source_uuid"], "gno").write.parquet(f"{path}/gtid_executed")


def restore_to_transaction(spark: SparkSession, path: str, changes: DataFrame, events: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """Each instance's table up to and including its target transaction ``(instance, source_uuid, gno)``.

    Starts from the snapshot that :func:`write_table_snapshot` stored under ``path`` and applies, in log order, the
    transactions that its set does not contain.  The result is the same wherever before the target the snapshot was taken.
    A target that the log does not have leaves the snapshot as it is.
    """
    table, contained = spark.read.parquet(f"{path}/table"), spark.read.parquet(f"{path}/gtid_executed")
    log = transactions(events)
    wanted = _up_to(log, F.col("number"), log, targets).select("instance", *GTID, "number")
    missing = covered_points(wanted, contained, ["instance", "source_uuid"], "gno").where("NOT covered").select("instance", "number")
    owned = with_transaction(changes, log).withColumn("number", F.col("tx.number"))
    return apply_changes(owned.join(missing, ["instance", "number"], "left_semi").drop("number"), keys, table)


def recovery_readiness(snapshots: DataFrame, index: DataFrame, archive: DataFrame) -> DataFrame:
    """Whether the log archive can bring each snapshot up to date, and if not, how far it reaches.

    ``snapshots`` has ``(instance, start_segment)``, ``index`` the segments
    ``(instance, segment)`` that the archive should hold, and ``archive`` the
    events of those that it does hold.  A snapshot needs the indexed segments
    named at or after its start.  Its verdict is ``start_not_indexed`` if its
    own start is not among them (what lies between is then unknown),
    ``segments_missing`` if one of them is not in the archive, else ``ready``.

    Returns also ``needed``, ``missing``, ``first_missing`` and
    ``recoverable_to``, the time of the last event before the first missing
    segment.  Segments that the archive holds but the index does not list are
    never used.  Work goes by one row per segment.
    """
    held = archive.groupBy(*SEG).agg(F.max("ts").alias("last_ts"))
    listed = index.select(*SEG).distinct().join(held.withColumn("held", F.lit(True)), SEG, "left").withColumn("listed", F.lit(True))
    starts = snapshots.select("instance", F.col("start_segment").alias("segment")).distinct().withColumn("start", F.lit(True))
    onwards = Window.partitionBy("instance").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
    gone = F.col("listed") & F.col("held").isNull()
    segments = starts.join(listed, SEG, "full").select(
        *SEG, "start", "listed", "last_ts", F.count("listed").over(onwards).alias("needed"), F.count_if(gone).over(onwards).alias("missing"),
        F.min(F.when(gone, F.col("segment"))).over(onwards).alias("first_missing"))
    # Between two missing segments, those from a start up to the next gap have the same one ahead.
    unbroken = Window.partitionBy("instance", "first_missing").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
    reached = segments.withColumn("reached", F.max("last_ts").over(unbroken)).where("start")
    verdict = F.when(F.col("listed").isNull(), "start_not_indexed").when(F.col("missing") > 0, "segments_missing").otherwise("ready")
    return reached.select("instance", F.col("segment").alias("start_segment"), verdict.alias("verdict"), "needed", "missing", "first_missing",
                          F.when(F.col("listed"), F.col("reached")).alias("recoverable_to"))

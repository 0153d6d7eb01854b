import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from opslens.operators import storage as ST
from opslens.plans import commerce as PC
from opslens.plans import metrics as PM
from opslens.plans import snapshots as SN
from opslens.session import new_work_dir
from opslens.sources.tables import read_table
from tests.oracle import assert_same

UTC = dt.timezone.utc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_layout_prunes_months_and_keeps_rows(spark, sf_dir):
    src = read_table(spark, sf_dir, "order_lines")
    out = ST.write_monthly(src, new_work_dir(spark, "t_monthly"))
    assert out.count() == src.count()
    one = out.where((F.col("yyyymm") == 202612) & (F.col("order_date") == dt.date(2026, 12, 3)))
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "202612" in plan
    # Within each written file, rows follow the compound key.
    rows = out.select(F.col("_metadata.file_path").alias("f"), "order_date", "shop_id", "sku_id", "order_id", "line_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["f"], []).append(tuple(r)[1:])
    assert all(v == sorted(v) for v in by_file.values())


def test_sharding_is_a_function_of_the_key(spark, sf_dir):
    out = ST.write_sharded(read_table(spark, sf_dir, "user_actions"), new_work_dir(spark, "t_sharded"), "user_id", 3)
    per_user = out.groupBy("user_id").agg(F.count_distinct("shard").alias("n"))
    assert per_user.where(F.col("n") > 1).count() == 0
    assert {r["shard"] for r in out.select("shard").distinct().collect()} <= {1, 2, 3}


def test_hot_key_is_written_by_several_tasks(spark):
    # One user holds a third of the rows; its shard folder must not be written by a single task.
    n = 30_000
    df = spark.range(n).select(F.col("id").alias("event_id"),
                               F.when(F.col("id") % 3 == 0, F.lit(17)).otherwise(F.col("id")).alias("user_id"),
                               (F.col("id") * 7).alias("v")).repartition(8)
    out = ST.write_sharded(df, new_work_dir(spark, "t_hot"), "user_id", 3)
    hot_shard = out.where("user_id = 17").select("shard").distinct().collect()
    assert len(hot_shard) == 1
    files = out.where(F.col("shard") == hot_shard[0]["shard"]).select(F.input_file_name()).distinct().count()
    assert files > 1
    assert out.count() == n and out.select("event_id").distinct().count() == n


def test_ttl_rewrites_only_months_with_expired_rows(spark, sf_dir):
    table = new_work_dir(spark, "t_slow")
    ST.write_partitioned_by_month(read_table(spark, sf_dir, "slow_queries"), table, "log_date")
    out_path = new_work_dir(spark, "t_slow_exp")
    as_of = dt.datetime(2026, 12, 31, tzinfo=UTC)
    res = ST.expire_month_partitions(spark, table, "log_time", dt.timedelta(days=15), as_of, out_path)
    expected = read_table(spark, sf_dir, "slow_queries").where(F.col("log_time") > F.lit(as_of - dt.timedelta(days=15)))
    assert res.count() == expected.count()
    rewritten = {r["yyyymm"] for r in spark.read.parquet(out_path).select("yyyymm").distinct().collect()}
    assert rewritten <= {202612}   # November is wholly expired and December partly; no untouched month is copied


def test_trailing_report_pushes_time_filter_to_scan(spark, sf_dir):
    plan = plan_of(PC.top_shops(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in plan_of(PC.recent_shop_rollup(spark, sf_dir))


def test_metric_scans_read_only_needed_metrics_and_columns(spark, sf_dir):
    plan = plan_of(PM.memory_used_ratio(spark, sf_dir))
    assert "In(metric, [node_memory_MemAvailable_bytes,node_memory_MemTotal_bytes]" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_python_in_batch_rule_evaluation(spark, sf_dir):
    plan = plan_of(PM.evaluate_alert_rules(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in plan


def test_full_then_incremental_restore_equals_source(spark, sf_dir):
    lines = read_table(spark, sf_dir, "order_lines")
    dest = new_work_dir(spark, "t_snap")
    early = lines.where(F.col("order_date") < dt.date(2026, 12, 1))
    SN.snapshot_tables(spark, {"order_lines": (early, "order_date", "user_id", "ingest_time")}, dest, "s_1")
    inc = SN.snapshot_tables(spark, {"order_lines": (lines, "order_date", "user_id", "ingest_time")}, dest, "s_2",
                             base_id="s_1")
    parts = {(r["yyyymm"], r["action"]) for r in spark.read.parquet(f"{dest}/s_2/_partitions/*").collect()}
    assert parts == {(202611, "unchanged"), (202612, "copied")}
    assert {r["backup_mode"] for r in inc.collect()} == {"incremental"}
    restored = SN.restore_tables(spark, dest, ["s_1", "s_2"], new_work_dir(spark, "t_restored"), ["order_lines"])
    got = restored["order_lines"].drop("yyyymm", "shard")
    assert got.count() == lines.count()
    assert got.exceptAll(lines.select(*got.columns)).count() == 0


def test_restore_refuses_missing_manifest_and_non_empty_target(spark, sf_dir, tmp_path):
    lines = read_table(spark, sf_dir, "order_lines")
    dest = new_work_dir(spark, "t_snap2")
    SN.snapshot_tables(spark, {"order_lines": (lines, "order_date", "user_id", "ingest_time")}, dest, "s_1")
    with pytest.raises(SN.SnapshotError):
        SN.restore_tables(spark, dest, ["s_1", "missing"], new_work_dir(spark, "t_r2"))
    busy = tmp_path / "busy"
    busy.mkdir()
    (busy / "x").write_text("not empty")
    with pytest.raises(SN.SnapshotError):
        SN.restore_tables(spark, dest, ["s_1"], str(busy))


def _snapshot(spark, rows, dest, batch, **options):
    df = spark.createDataFrame(rows, "id long, day date, at timestamp, note string")
    SN.snapshot_tables(spark, {"notes": (df, "day", "id", "at")}, dest, batch, **options)
    return df


# Made-up rows: a repeated one, nulls that stand in different columns, and two months.
DAY, LATER_DAY = dt.date(2026, 11, 30), dt.date(2026, 12, 1)
NOON = dt.datetime(2026, 12, 1, 12, tzinfo=UTC)
NOTES = [(1, DAY, NOON, "a"), (1, DAY, NOON, "a"), (2, LATER_DAY, NOON, None), (None, LATER_DAY, NOON + dt.timedelta(hours=1), "b")]


def test_restore_into_existing_tables(spark):
    dest = new_work_dir(spark, "t_snap")
    df = _snapshot(spark, NOTES, dest, "s_1")
    targets = {"absent": None, "empty": df.limit(0).select(*reversed(df.columns)), "filled": df, "different": df.limit(0).drop("note"),
               "retyped": df.limit(0).withColumn("id", F.col("id").cast("int"))}
    want = {"absent": (None, 4, None, 0), "empty": (None, 4, None, 0), "filled": ("not_empty", 4, None, 4),
            "different": ("different_schema", 0, "different_schema", 0), "retyped": ("different_schema", 0, "different_schema", 0)}
    for kind, table in targets.items():
        got = []
        for schema_only in (False, True):
            path = new_work_dir(spark, "t_target")
            if table is not None:
                table.write.parquet(path)
            files = set(spark.read.parquet(path).inputFiles()) if table is not None else set()
            reason = SN.restore_into(spark, dest, ["s_1"], "notes", path, schema_only)
            after = spark.read.parquet(path)
            got += [reason, after.count()]
            assert reason is None or set(after.inputFiles()) == files
            if reason is None:
                assert dict(after.dtypes) == dict(df.dtypes)
                if not schema_only:
                    assert after.select(*df.columns).exceptAll(df).isEmpty()
        assert tuple(got) == want[kind], kind


def test_table_without_rows_is_restored(spark):
    dest = new_work_dir(spark, "t_snap")
    _snapshot(spark, [], dest, "s_1")
    df = _snapshot(spark, [], dest, "s_2", base_id="s_1")
    out = SN.restore_tables(spark, dest, ["s_1", "s_2"], new_work_dir(spark, "t_restored"))["notes"]
    assert out.count() == 0 and out.columns == [*df.columns, "yyyymm", "shard"]


def test_snapshot_is_cut_at_a_common_time(spark):
    dest = new_work_dir(spark, "t_snap")
    _snapshot(spark, NOTES, dest, "s_1", safe_ts=NOON)
    got = SN.snapshot_contents(spark, dest, ["s_1"])["notes"]
    assert sorted(r.note or "" for r in got.collect()) == ["", "a", "a"]


def test_moved_null_is_a_change(spark):
    dest = new_work_dir(spark, "t_snap")
    spark.createDataFrame([("x", None, DAY, NOON)], "a string, b string, day date, at timestamp").createOrReplaceTempView("t_moved")
    for batch, base, columns in (("s_1", None, "a, b"), ("s_2", "s_1", "b AS a, a AS b"), ("s_3", "s_2", "b AS a, a AS b")):
        df = spark.sql(f"SELECT {columns}, day, at FROM t_moved")
        SN.snapshot_tables(spark, {"moved": (df, "day", "at", "at")}, dest, batch, base_id=base)
    actions = [spark.read.parquet(f"{dest}/{b}/_partitions/*").first()["action"] for b in ("s_1", "s_2", "s_3")]
    assert actions == ["copied", "copied", "unchanged"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_at_safe_time_matches_duckdb(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same(SN.snapshot_at_safe_time(spark, tables), SN.SNAPSHOT_AT_SAFE_TIME_SQL, tables)


def test_a_restore_writes_its_rows_without_shuffling_them(spark, tmp_path):
    rows = spark.range(200).selectExpr("id", "date_add(DATE '2026-11-01', CAST(id % 60 AS int)) AS day", "timestamp_seconds(id) AS at")
    SN.snapshot_tables(spark, {"t": (rows, "day", "id", "at")}, f"{tmp_path}/s", "full")
    spark.sparkContext.setJobGroup("restore", "")
    restored = SN.restore_tables(spark, f"{tmp_path}/s", ["full"], f"{tmp_path}/r")["t"]
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup("restore"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobInfo(last).stageIds) == 1  # the write reads the snapshot's files itself
    assert restored.drop("yyyymm", "shard").exceptAll(rows).isEmpty() and restored.count() == 200


def test_incremental_snapshot_reads_only_months_that_changed(spark, tmp_path, monkeypatch):
    columns = "id", "date_add(DATE '2025-11-15', CAST(id AS int)) AS day", "timestamp_seconds(id) AS at"
    spark.range(0, 200, numPartitions=1).selectExpr(*columns).write.parquet(f"{tmp_path}/t")
    old = spark.read.parquet(f"{tmp_path}/t")
    SN.snapshot_tables(spark, {"t": (old, "day", "id", "at")}, f"{tmp_path}/s", "s_1")
    for first in (30, 200):  # a late row of December 2025, and one of June 2026
        spark.range(first, first + 1, numPartitions=1).selectExpr(*columns).write.mode("append").parquet(f"{tmp_path}/t")
    copied, copy = [], SN._copy
    monkeypatch.setattr(SN, "_copy", lambda df, *a: copied.append(df) or copy(df, *a))
    new = spark.read.parquet(f"{tmp_path}/t")
    SN.snapshot_tables(spark, {"t": (new, "day", "id", "at")}, f"{tmp_path}/s", "s_2", base_id="s_1")
    plan = plan_of(copied[0])
    assert "GreaterThanOrEqual(day,2025-12-01)" in plan.split("PushedFilters: ")[1] and "Join" not in plan
    assert {(r.day.year, r.day.month) for r in copied[0].collect()} == {(2025, 12), (2026, 6)}
    restored = SN.restore_tables(spark, f"{tmp_path}/s", ["s_1", "s_2"], f"{tmp_path}/r")["t"].drop("yyyymm", "shard")
    assert restored.count() == 202 and restored.exceptAll(new).isEmpty()


def test_months_are_matched_as_ranges_of_dates(spark):
    days = spark.sql("SELECT explode(sequence(DATE '2025-10-01', DATE '2026-04-30')) AS day UNION ALL SELECT NULL")
    for months in ([], [202512], [202601, 202512, 202603]):
        for column in ("day", "CAST(day AS timestamp) + INTERVAL 23 HOURS AS day"):
            found = days.selectExpr(column).where(SN._in_months("day", months)).selectExpr("year(day) * 100 + month(day) AS m")
            assert {r.m: r["count"] for r in found.groupBy("m").count().collect()} == {m: 31 for m in months}


def test_manifest_counts_files_without_reading_the_copy(spark, tmp_path):
    _snapshot(spark, NOTES, f"{tmp_path}/s", "s_1")
    _snapshot(spark, NOTES[1:], f"{tmp_path}/s", "s_2", base_id="s_1")
    for batch, rows in (("s_1", 4), ("s_2", 1)):  # a repeated row counts twice, and one without an id has a shard too
        stored = spark.read.parquet(f"{tmp_path}/s/{batch}/notes").select("shard", "_metadata.file_path", "_metadata.file_size")
        want = stored.groupBy("shard", "file_path", "file_size").count().groupBy("shard").agg(
            F.count("*").alias("num_files"), F.sum("file_size").alias("bytes"), F.sum("count").alias("rows"))
        found = spark.read.json(f"{tmp_path}/s/{batch}/_manifest", schema=SN.MANIFEST_SCHEMA).select(*want.columns)
        assert found.count() == 3 and found.agg(F.sum("rows")).first()[0] == rows
        assert sorted(found.where("rows > 0").collect()) == sorted(want.collect())
    plan = plan_of(SN._files_of(spark, f"{tmp_path}/s/s_1/notes", spark.range(1, 4).selectExpr("CAST(id AS int) AS shard", "id AS rows"), 3))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<length:bigint>" in plan

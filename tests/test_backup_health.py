import datetime as dt
import os

import pytest
from opslens.operators import health as H
from opslens.plans import fleet as PF
from opslens.sources.manifests import flatten_manifests
from opslens.sources.tables import SCHEMAS
from tests.oracle import assert_same

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 1, tzinfo=UTC)


@pytest.mark.parametrize("name,sql,mod", [
    
    
    ("replica_health", PF.REPLICA_HEALTH_SQL, PF),
    ("lag_episodes", PF.LAG_EPISODES_SQL, PF)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, sql, mod, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(mod, name)(spark, tables), sql, tables)


def _results(spark, rows):
    return spark.createDataFrame([("run", side, "c", shard, 1, 9000, host, "ip", v) for side, shard, host, v in rows],
                                 SCHEMAS["check_results"])


def test_first_failure_wins(spark):
    st = spark.createDataFrame([("h", T0, "src", "src", "No", "Yes", "NULL"), ("h", T0, " ", "src", "Yes", "Yes", "1"),
                                ("h", T0, "src", "src", "Yes", "Yes", "n/a"), ("h", T0, "src", "src", "Yes", "Yes", "0")],
                               SCHEMAS["replica_status"])
    got = sorted((r["verdict"], r["polls"]) for r in H.replica_health(st).collect())
    assert got == [("io_stopped", 1), ("lag_not_numeric", 1), ("no_source", 1), ("ok", 1)]


def test_manifest_flags_and_local_times(spark):
    good = ('[{"host":"h","shard":" 1","replica":"1","target_rel_path":"p","status":"BACKUP_CREATED","error":"",'
            '"num_files":"3 ","compressed_size":"10","uncompressed_size":"20","start_time":"2026-12-01 08:00:00",'
            '"end_time":"2026-12-01 09:00:00"}]')
    m = spark.createDataFrame([("ck_backup_manifest", 1, "b1", "c", "full", "x", good),
                               ("other", 1, "b2", "c", "full", "x", good), ("ck_backup_manifest", 2, "b3", "c", "full", "x", "[]"),
                               ("ck_backup_manifest", 1, "b4", "c", "full", "x", "[]")], SCHEMAS["backup_manifests"])
    out = {r["batch_id"]: r for r in flatten_manifests(m).collect()}
    assert out["b1"]["problem"] is None and out["b1"]["shard"] == 1 and out["b1"]["num_files"] == 3
    assert out["b1"]["start_time"].replace(tzinfo=UTC) == dt.datetime(2026, 12, 1, 0, 0, tzinfo=UTC)
    assert out["b2"]["problem"] == "format" and out["b3"]["problem"] == "version"
    assert out["b4"]["problem"] == "empty" and out["b4"]["shard"] is None


def test_manifest_with_unreadable_numbers_and_times_reads_as_nulls(spark):
    # A made-up manifest entry whose numbers and times are not readable.
    bad = ('[{"host":"h","shard":"one","replica":"","target_rel_path":"p","status":"BACKUP_FAILED","error":"disk",'
           '"num_files":"n/a","compressed_size":" 7 ","uncompressed_size":"x","start_time":"yesterday",'
           '"end_time":""}]')
    m = spark.createDataFrame([("ck_backup_manifest", 1, "b5", "c", "full", "x", bad)], SCHEMAS["backup_manifests"])
    r = flatten_manifests(m).collect()[0]
    assert (r["shard"], r["replica"], r["num_files"], r["compressed_size"], r["uncompressed_size"]) == \
        (None, None, None, 7, None)
    assert r["start_time"] is None and r["end_time"] is None and r["status"] == "BACKUP_FAILED"
    assert r["problem"] is None

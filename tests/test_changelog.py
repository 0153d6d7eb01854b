import datetime as dt
import os
import random
import struct
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from opslens.functions.gtid import parse_gtid_sets
from opslens.functions.ranges import merge_ranges
from opslens.operators import changelog as L
from opslens.plans import changelog as P
from opslens.plans.segment_index import purge_index, read_index, write_index
from opslens.session import new_work_dir
from opslens.sources.snapshot_metadata import metadata_file_name, read_snapshot_metadata
from opslens.sources.tables import SCHEMAS
from tests.oracle import assert_same

UTC = dt.timezone.utc
UUID = "3e11fa47-71ca-11e1-9e33-c80aa9429562"
T0 = dt.datetime(2026, 12, 28, tzinfo=UTC)


@pytest.mark.parametrize("name,sql", [("segment_catalog", P.SEGMENT_CATALOG_SQL), ("gtid_executed", P.GTID_EXECUTED_SQL),
                                      ("undecoded_transactions", P.UNDECODED_TRANSACTIONS_SQL),
                                      ("changes_within_log", P.CHANGES_WITHIN_LOG_SQL),
                                      ("expire_segments", P.EXPIRE_SEGMENTS_SQL),
                                      ("gtid_holes", P.GTID_HOLES_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, sql, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(P, name)(spark, tables), sql, tables)


def _ranges(df):
    return sorted((r["lo"], r["hi"]) for r in df.collect())


def test_holes_of_a_log_with_gaps(spark):
    uuid2 = "00000000-0000-0000-0000-00000000000b"
    rows = [("i1", "s1", p, T0, 33, 10, UUID, g) for p, g in enumerate([1, 2, 5, 9, 10, 11, 15])]
    rows += [("i1", "s1", 100 + p, T0, 33, 10, uuid2.upper(), g) for p, g in enumerate([3, 4])]
    rows += [("i1", "s1", 200, T0, 2, 10, None, None), ("i2", "s1", 0, T0, 33, 10, UUID, 1)]
    ev = spark.createDataFrame(rows, SCHEMAS["binlog_events"])
    got = sorted(tuple(r) for r in L.gtid_holes(ev).collect())
    assert got == [("i1", uuid2, 1, 2), ("i1", UUID, 3, 4), ("i1", UUID, 6, 8), ("i1", UUID, 12, 14)]


def test_union_joins_adjacent_and_overlapping(spark):
    df = spark.createDataFrame([("k", 1, 3), ("k", 4, 6), ("k", 5, 5), ("k", 9, 9)], "k string, lo long, hi long")
    assert _ranges(merge_ranges(df, ["k"])) == [(1, 6), (9, 9)]


def test_union_across_bucket_edges_equals_python_sets(spark):
    rnd = random.Random(7)
    rows, points = [], set()
    for _ in range(300):
        lo = rnd.randrange(0, 200)
        hi = lo + rnd.randrange(0, 25)
        rows.append(("k", lo, hi))
        points.update(range(lo, hi + 1))
    got = _ranges(merge_ranges(spark.createDataFrame(rows, "k string, lo long, hi long"), ["k"], bucket=16))
    covered = set()
    for lo, hi in got:
        covered.update(range(lo, hi + 1))
    assert covered == points
    assert all(b[0] > a[1] + 1 for a, b in zip(got, got[1:]))  # minimal: no touching ranges


def test_parse_gtid_sets(spark):
    texts = [(1, f"{UUID}:1-3:7"), (2, f"{UUID}:5-2"), (3, "  "), (4, "not-a-uuid:1-2"), (5, f"{UUID.upper()}:1-x"),
             (6, f"{UUID}:1-2,\n  {UUID.replace('3e', '4f')}:10"), (7, f"{UUID}:1-99999999999999999999")]
    out = parse_gtid_sets(spark.createDataFrame(texts, "id int, s string"), "s", ["id"]).collect()
    by = {}
    for r in out:
        by.setdefault(r["id"], []).append((r["source_uuid"], r["lo"], r["hi"], r["reason"]))
    assert sorted(by[1]) == [(UUID, 1, 3, None), (UUID, 7, 7, None)]
    assert by[2] == [(None, None, None, "bad_range")]
    assert by[3] == [(None, None, None, "empty")]
    assert by[4] == [(None, None, None, "bad_uuid")]
    assert by[5] == [(None, None, None, "bad_range")]
    assert sorted(by[6]) == [(UUID, 1, 2, None), (UUID.replace("3e", "4f"), 10, 10, None)]
    assert by[7] == [(None, None, None, "bad_range")]


def _events(spark, rows):
    """rows: (segment, pos, seconds, type, gno)"""
    out = [("db1", seg, pos, T0 + dt.timedelta(seconds=s), typ, 50, UUID if typ == 33 else None,
            gno if typ == 33 else None) for seg, pos, s, typ, gno in rows]
    return spark.createDataFrame(out, SCHEMAS["binlog_events"])


def _answer(spark, events, target_s):
    targets = spark.createDataFrame([("db1", T0 + dt.timedelta(seconds=target_s))], "instance string, target timestamp")
    return L.gtid_at_time(events, targets).collect()[0]["gno"]


def test_time_to_gtid_one_segment(spark):
    ev = _events(spark, [("b.1", 4, 10, 33, 1), ("b.1", 100, 30, 33, 2), ("b.1", 200, 20, 33, 3)])
    assert _answer(spark, ev, 25) == 1


def test_time_to_gtid_one_per_segment(spark):
    ev = _events(spark, [("b.1", 4, 10, 33, 1), ("b.2", 4, 30, 33, 2), ("b.3", 4, 20, 33, 3)])
    assert _answer(spark, ev, 25) == 3


def test_time_to_gtid_none_before_target(spark):
    ev = _events(spark, [("b.1", 4, 10, 33, 1), ("b.1", 100, 30, 33, 2), ("b.1", 200, 20, 33, 3)])
    assert _answer(spark, ev, 5) is None


def test_table_as_of_applies_whole_transactions(spark):
    ev = _events(spark, [("b.1", 4, 10, 33, 1), ("b.1", 40, 10, 30, None), ("b.1", 100, 20, 33, 2),
                         ("b.1", 140, 20, 31, None), ("b.1", 200, 30, 33, 3), ("b.1", 240, 30, 32, None)])
    ch = spark.createDataFrame([
        ("db1", "b.1", 40, 0, T0, UUID, 1, "upsert", 1, D(10), "a", "x", T0),
        ("db1", "b.1", 40, 1, T0, UUID, 1, "upsert", 2, D(20), "a", "y", T0),
        ("db1", "b.1", 140, 0, T0, UUID, 2, "upsert", 1, D(11), "b", "x", T0),
        ("db1", "b.1", 140, 0, T0, UUID, 2, "upsert", 1, D(11), "b", "x", T0),
        ("db1", "b.1", 240, 0, T0, UUID, 3, "delete", 2, None, None, None, None)], SCHEMAS["row_changes"])
    cut = spark.createDataFrame([("db1", "b.1", 100)], "instance string, segment string, pos long")
    at2 = {r["account_id"]: r["balance"] for r in L.table_as_of(ch, ["account_id"], cut, ev).collect()}
    assert at2 == {1: 11, 2: 20}
    final = {r["account_id"]: r["balance"] for r in L.table_as_of(ch, ["account_id"]).collect()}
    assert final == {1: 11}
    none = spark.createDataFrame([("db1", None, None)], "instance string, segment string, pos long")
    assert L.table_as_of(ch, ["account_id"], none, ev).count() == 0


def _segment_file(events):
    buf = bytearray(b"\xfe\x62\x69\x6e")
    for ts, typ, size, uuid, gno in events:
        body = bytearray(size - 19)
        if typ == 33:
            body[1:17] = bytes.fromhex(uuid.replace("-", ""))
            body[17:25] = struct.pack("<Q", gno)
        buf += struct.pack("<IBIIIH", ts, typ, 0, size, 0, 0) + body
    return bytes(buf)


def test_replay_range_and_gaps(spark):
    ev = _events(spark, [("binlog.000007", 4, 1, 15, None), ("binlog.000008", 4, 1, 15, None),
                         ("binlog.000010", 4, 1, 15, None), ("binlog.000010", 9, 1, 4, None)])
    snaps = spark.createDataFrame([("db1", "binlog.000008")], "instance string, start_segment string")
    got = sorted((r["segment"], r["kind"], r["events"]) for r in L.replay_range(ev, snaps).collect())
    assert got == [("binlog.000008", "replay", 1), ("binlog.000009", "missing", 0), ("binlog.000010", "replay", 2)]


def test_archive_is_idempotent_and_skips_active(spark):
    ev = _events(spark, [("b.1", 4, 1, 15, None), ("b.2", 4, 1, 15, None), ("b.3", 4, 1, 15, None)])
    archive = ev.where(F.col("segment") == "b.1")
    first = L.archive_new_segments(ev, archive, "r1")
    assert sorted(r["segment"] for r in first.collect()) == ["b.2"]
    again = L.archive_new_segments(ev, archive.unionByName(first.drop("run_id")), "r2")
    assert again.count() == 0


def test_segment_expiry_uses_whole_days(spark):
    as_of = T0 + dt.timedelta(days=10)
    ev = spark.createDataFrame([("db1", "a", 4, as_of - dt.timedelta(days=7.9), 15, 1, None, None),
                                ("db1", "b", 4, as_of - dt.timedelta(days=8.0), 15, 1, None, None)],
                               SCHEMAS["binlog_events"])
    assert [(r["segment"], r["age_days"]) for r in L.expire_segments(ev, 7, as_of).collect()] == [("a", 7)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_missing_transactions_match_duckdb(spark, data_root, scale):
    from opslens.plans import changelog as P
    tables = os.path.join(data_root, scale)
    assert_same(P.replica_missing_transactions(spark, tables), P.REPLICA_MISSING_TRANSACTIONS_SQL, tables)
    assert {r.reason for r in P.malformed_gtid_polls(spark, tables).collect()} <= {"bad_uuid", "bad_range"}


def test_index_purge_is_done_once(spark):
    as_of = dt.datetime(2027, 1, 10, tzinfo=UTC)
    ages = {"b.1": 8.0, "b.2": 7.9, "b.4": 1.0}
    archive = spark.createDataFrame([("db", s, as_of - dt.timedelta(days=a)) for s, a in ages.items()], "instance string, segment string, ts timestamp")
    path = new_work_dir(spark, "t_index")
    assert read_index(spark, path).count() == 0
    write_index(spark.createDataFrame([("db", s) for s in ("b.1", "b.2", "b.3", "b.4", "b.4")], "instance string, segment string"), path)
    done = {r.segment: (r.action, r.age_days) for r in purge_index(spark, path, archive, 7, as_of).collect()}
    assert done == {"b.1": ("expired", 8), "b.2": ("keep", 7), "b.3": ("lost", None), "b.4": ("keep", 1)}
    assert sorted(r.segment for r in read_index(spark, path).collect()) == ["b.2", "b.4"]
    assert {r.action for r in purge_index(spark, path, archive, 7, as_of).collect()} == {"keep"}


def test_snapshot_metadata_files(spark, tmp_path):
    # Made-up files: repeated keys, values with an equals sign, escaped line breaks, missing keys.
    texts = {"db-1": " hostname = old\nno pair\n\nhostname=db-1\nmysql_version=8.4.3-lts\nclone_dir = /b/day=1/c \r\ngtid_executed= a:1-2, \\n b:3\\r\n",
             "db__2": "mysql_version=next\ngtid_executed=\n=no key\n", "db-3": ""}
    for i, (host, text) in enumerate(texts.items()):
        (tmp_path / metadata_file_name(host, i * 1_000_000 + 5)).write_text(text)
    got = {r.ts.microsecond + r.ts.second * 1_000_000: tuple(r)[:1] + tuple(r)[2:] for r in read_snapshot_metadata(spark, str(tmp_path)).collect()}
    assert got == {5: ("db-1", "8.4.3", "/b/day=1/c", "a:1-2,b:3"), 1_000_005: (None, "", None, "")}


def test_best_replica_per_minute_matches_sql(spark, sf_dir):
    assert_same(P.failover_loss(spark, sf_dir), P.FAILOVER_LOSS_SQL, sf_dir)

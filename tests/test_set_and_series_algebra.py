"""Range difference and containment, series arithmetic and matching, and small table helpers,
each checked against a brute-force model built in Python."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.functions.frames import latest_by_key, trailing_window
from opslens.functions.ranges import subtract_ranges
from opslens.operators import changelog as L
from opslens.operators import series as S
from opslens.operators.commerce import order_amounts
from opslens.operators.storage import append_rows, expire_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 30, 22, 0, tzinfo=UTC)
RANGES = "instance string, source_uuid string, lo long, hi long"


def _points(rows):
    out = {}
    for inst, src, lo, hi in rows:
        if lo is None or hi is None or lo > hi:
            continue
        out.setdefault((inst, src), set()).update(range(lo, hi + 1))
    return out


def _as_points(df):
    return _points([tuple(r) for r in df.select("instance", "source_uuid", "lo", "hi").collect()])


def test_subtract_equals_python_sets(spark):
    rnd = random.Random(7)
    a, b = [], []
    for inst in ("i1", "i2"):
        for src in ("u1", "u2"):
            for _ in range(12):
                lo = rnd.randint(1, 300)
                a.append((inst, src, lo, lo + rnd.randint(0, 40)))
                lo = rnd.randint(1, 300)
                b.append((inst, src, lo, lo + rnd.randint(0, 25)))
    # Odd rows: a null bound, an inverted range, a key only on one side.
    a += [("i1", "u1", None, 5), ("i1", "u1", 9, 3), ("i3", "u9", 1, 4)]
    b += [("i4", "u1", 1, 100)]
    got = L.gtid_subtract(spark.createDataFrame(a, RANGES), spark.createDataFrame(b, RANGES))
    pa, pb = _points(a), _points(b)
    exp = {k: v - pb.get(k, set()) for k, v in pa.items()}
    assert _as_points(got) == {k: v for k, v in exp.items() if v}
    # Minimal: no two output ranges of one key touch or overlap.
    rows = sorted((r["instance"], r["source_uuid"], r["lo"], r["hi"]) for r in got.collect())
    for x, y in zip(rows, rows[1:]):
        if x[:2] == y[:2]:
            assert y[2] > x[3] + 1


def test_subtract_across_bucket_edges(spark):
    a = spark.createDataFrame([("i", "u", 1, 50)], RANGES)
    b = spark.createDataFrame([("i", "u", 10, 12), ("i", "u", 31, 33)], RANGES)
    got = subtract_ranges(a, b, ["instance", "source_uuid"], bucket=8)
    assert sorted((r["lo"], r["hi"]) for r in got.collect()) == [(1, 9), (13, 30), (34, 50)]


def test_union_merges_per_key(spark):
    df = spark.createDataFrame([("i", "u", 1, 3), ("i", "u", 4, 4), ("i", "v", 7, 9), ("i", "u", 6, 8)], RANGES)
    got = sorted(tuple(r) for r in L.gtid_union(df).collect())
    assert got == [("i", "u", 1, 4), ("i", "u", 6, 8), ("i", "v", 7, 9)]


def test_subset(spark):
    executed = spark.createDataFrame([("i1", "u", 1, 100), ("i2", "u", 1, 10)], RANGES)
    target = spark.createDataFrame([("i1", "u", 5, 50), ("i2", "u", 5, 12), ("i3", "u", None, None)], RANGES)
    got = {r["instance"]: (r["contained"], r["missing"]) for r in L.gtid_subset(target, executed).collect()}
    assert got == {"i1": (True, 0), "i2": (False, 2), "i3": (False, 0)}


AT_TICKS = "target string, metric string, labels string, tick timestamp, value double"


def _tick(i):
    return T0 + dt.timedelta(seconds=15 * i)


def test_arithmetic_is_one_to_one_and_ieee(spark):
    left = spark.createDataFrame([("h:1", "a", "x=1", _tick(0), 3.0), ("h:1", "a", "x=1", _tick(1), 0.0),
                                  ("h:1", "a", "x=2", _tick(0), 1.0), ("h:2", "a", "", _tick(0), -2.0)], AT_TICKS)
    right = spark.createDataFrame([("h:1", "b", "x=1", _tick(0), 0.0), ("h:1", "b", "x=1", _tick(1), 0.0),
                                   ("h:2", "b", "", _tick(0), 4.0)], AT_TICKS)
    got = {(r["target"], r["labels"], r["tick"].replace(tzinfo=UTC)): r["value"]
           for r in S.series_arithmetic(left, "/", right).collect()}
    assert got[("h:1", "x=1", _tick(0))] == math.inf
    assert math.isnan(got[("h:1", "x=1", _tick(1))])
    assert got[("h:2", "", _tick(0))] == -0.5
    assert len(got) == 3
    scaled = {r["target"]: r["value"] for r in S.series_arithmetic(100.0, "-", right.where("target = 'h:2'")).collect()}
    assert scaled == {"h:2": 96.0}


def test_threshold_never_passes_nan(spark):
    df = spark.createDataFrame([("h:1", "m", "", _tick(0), float("nan")), ("h:1", "m", "", _tick(1), 90.0),
                                ("h:1", "m", "", _tick(2), 80.0)], AT_TICKS)
    assert [r["value"] for r in S.series_threshold(df, ">", 80).collect()] == [90.0]
    assert sorted(r["value"] for r in S.series_threshold(df, "<=", 80).collect()) == [80.0]


def test_match_many_keeps_left_and_rejects_duplicate_right(spark):
    left = spark.createDataFrame([("h:3306", "threads", "", _tick(0), 9.0), ("h:3307", "threads", "", _tick(0), 3.0)],
                                 AT_TICKS).withColumn("host", F.lit("h"))
    cores = spark.createDataFrame([("h", _tick(0), 2.0)], "host string, tick timestamp, value double")
    got = S.series_match_many(left, ">", cores.withColumn("value", F.col("value") * 2), ["host"])
    assert [(r["target"], r["value"]) for r in got.collect()] == [("h:3306", 9.0)]
    dup = cores.unionByName(cores)
    with pytest.raises(Exception):
        S.series_match_many(left, ">", dup, ["host"]).collect()


def test_aggregate_by_label(spark):
    df = spark.createDataFrame([("h:1", "cpu", "cpu=0,mode=idle", _tick(0), 0.5),
                                ("h:1", "cpu", "cpu=1,mode=idle", _tick(0), 0.7),
                                ("h:1", "cpu", "cpu=0,mode=user", _tick(0), 0.2),
                                ("h:1", "cpu", "cpu=0", _tick(0), 0.1)], AT_TICKS)
    got = {(r["target"], r["labels"]): r["value"] for r in S.series_aggregate(df, "avg", ["target", "mode"]).collect()}
    assert got[("h:1", "mode=idle")] == pytest.approx(0.6)
    assert got[("h:1", "mode=user")] == pytest.approx(0.2)
    assert got[("h:1", "")] == pytest.approx(0.1)
    counts = {r["labels"]: r["value"] for r in S.series_aggregate(df, "count", ["mode"]).collect()}
    assert counts == {"mode=idle": 2.0, "mode=user": 1.0, "": 1.0}


def test_or_prefers_left(spark):
    left = spark.createDataFrame([("h:1", "new", "", _tick(0), 1.0)], AT_TICKS)
    right = spark.createDataFrame([("h:1", "old", "", _tick(0), 5.0), ("h:1", "old", "", _tick(1), 6.0),
                                   ("h:2", "old", "", _tick(0), 7.0)], AT_TICKS)
    got = sorted((r["target"], r["metric"], r["value"]) for r in S.series_or(left, right).collect())
    assert got == [("h:1", "new", 1.0), ("h:1", "old", 6.0), ("h:2", "old", 7.0)]


def test_latest_by_key_with_tiebreak(spark):
    df = spark.createDataFrame([(1, 1, "a", 0), (1, 2, "b", 1), (1, 2, "c", 2), (2, 5, "d", 0), (2, 5, "d", 0)],
                               "k int, v int, name string, seq int")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], "v", ["seq"]).collect())
    assert got == [(1, 2, "c", 2), (2, 5, "d", 0)]


def test_trailing_window_is_inclusive_without_upper_bound(spark):
    df = spark.createDataFrame([(_tick(0),), (_tick(20),), (_tick(40),), (_tick(41),)], "ts timestamp")
    got = trailing_window(df, "ts", dt.timedelta(minutes=5), _tick(40))
    assert sorted(r["ts"].replace(tzinfo=UTC) for r in got.collect()) == [_tick(20), _tick(40), _tick(41)]


def test_order_amounts_round_each_part(spark):
    df = spark.createDataFrame([(3, D("19.99"), D("0.125"), _tick(0))],
                               "qty short, unit_price decimal(18,2), discount_ratio decimal(10,6), order_ts timestamp")
    r = order_amounts(df).collect()[0]
    assert (r["gross_amount"], r["discount_amount"], r["pay_amount"]) == (D("59.97"), D("7.50"), D("52.47"))
    assert r["order_date"] == dt.date(2026, 12, 31)


def test_append_rows_casts_and_defaults(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("qty", T.ShortType()), T.StructField("ingest_time", T.TimestampType())])
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, 7), (2, 8)], "id int, qty int")
    assert append_rows(df, schema, path, {"name": "x"}) == 2
    assert append_rows(df.limit(1), schema, path) == 1
    back = spark.read.parquet(path)
    assert back.schema == schema
    rows = sorted((r["id"], r["name"] or "", r["qty"], r["ingest_time"] is not None) for r in back.collect())
    assert rows == [(1, "", 7, True), (1, "x", 7, True), (2, "x", 8, True)]


def test_expire_rows_keeps_rows_younger_than_ttl(spark):
    df = spark.createDataFrame([(_tick(0) - dt.timedelta(days=16), 202612), (_tick(0) - dt.timedelta(days=15), 202612),
                                (_tick(0) - dt.timedelta(days=14), 202612), (_tick(0), 202612)],
                               "ts timestamp, yyyymm int")
    got = expire_rows(df, "ts", dt.timedelta(days=15), _tick(0))
    assert got.count() == 2


def test_lookup_join_broadcasts_by_stored_size(spark):
    from opslens.functions.joins import lookup_join
    big = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    small = spark.range(10).select(F.col("id").alias("k"), F.lit("x" * 50).alias("name"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(lookup_join(big, small, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan(lookup_join(big, small, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert lookup_join(big, small, "k", "inner").count() == 10


def test_wide_ranges_stay_few_rows(spark):
    from opslens.functions.ranges import merge_ranges, subtract_ranges
    top = 2**62
    a = spark.createDataFrame([("i", "u", 1, top), ("i", "u", top + 1, top + 5), ("i", "u", 7, 9)], RANGES)
    keys = ["instance", "source_uuid"]
    assert [tuple(r) for r in merge_ranges(a, keys).collect()] == [("i", "u", 1, top + 5)]
    b = spark.createDataFrame([("i", "u", 5, 5), ("i", "u", 10**15, 10**16)], RANGES)
    got = sorted((r.lo, r.hi) for r in subtract_ranges(a, b, keys).collect())
    assert got == [(1, 4), (6, 10**15 - 1), (10**16 + 1, top + 5)]


def test_nineteen_digit_numbers_are_valid(spark):
    from opslens.functions.gtid import parse_gtid_sets
    u = "3e11fa47-71ca-11e1-9e33-c80aa9429562"
    rows = [("a", f"{u}:1-{2**63 - 1}"), ("b", f"{u}:{2**63}")]
    got = {r.i: (r.lo, r.hi, r.reason) for r in parse_gtid_sets(spark.createDataFrame(rows, "i string, t string"), "t", ["i"]).collect()}
    assert got == {"a": (1, 2**63 - 1, None), "b": (None, None, "bad_range")}

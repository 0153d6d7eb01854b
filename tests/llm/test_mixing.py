import math
from collections import Counter

from opslens.llm.mixing import _poisson, mix_sources
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, copy string"


def test_sources_reach_their_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else None, "x") for i in range(20_000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df, {"big": 1, None: 1}, seed=3)
    assert got.columns == [*df.columns, "_copy"]
    n = Counter(r.source for r in got.collect())
    assert abs(n["big"] - 10_000) < 400 and abs(n[None] - 10_000) < 800
    again = mix_sources(df.repartition(7), {"big": 1, None: 1}, seed=3)
    assert again.exceptAll(got).isEmpty() and got.exceptAll(again).isEmpty()


def test_order_is_random(spark):
    df = spark.createDataFrame([(i, "t", "s", "x") for i in range(2000)], SCHEMA).coalesce(1)
    ids = [r.doc_id for r in mix_sources(df).collect()]
    assert ids != sorted(ids)
    neighbours = sum(abs(a - b) for a, b in zip(ids, ids[1:])) / len(ids)
    assert neighbours > 300


def test_inverse_is_poisson(spark):
    for rate in (0.0, 0.3, 4.0, 900.0, 1_000_000.0):
        least, cdf = spark.range(1).select(_poisson(F.lit(rate)).alias("c")).first().c
        mean = least + sum(1 - c for c in cdf)
        assert math.isclose(mean, rate, rel_tol=1e-9, abs_tol=1e-9)
        p, total = math.exp(-rate), 0.0
        for k in range(least, min(30, len(cdf)) if p else 0):  # term by term where the first one is no zero
            total += p
            assert math.isclose(cdf[k], total, rel_tol=1e-12)
            p *= rate / (k + 1)


def test_a_tiny_source_with_a_large_weight(spark):
    df = spark.createDataFrame([(i, "t", "small" if i < 2 else "big", None) for i in range(40_000)], SCHEMA)
    n = Counter(r.doc_id for r in mix_sources(df, {"small": 1, "big": 0}, size=2.0).select("doc_id").collect())
    assert set(n) == {0, 1} and all(abs(times - 40_000) < 6 * 200 for times in n.values())


def test_copies_follow_the_distribution(spark):
    df = spark.createDataFrame([(i, f"t{i}", "s", None) for i in range(20_000)], SCHEMA)
    times = Counter(Counter(r.doc_id for r in mix_sources(df, size=2.0, seed=8).collect()).values())
    times[0] = 20_000 - sum(times.values())
    for k in range(6):
        p = math.exp(-2.0) * 2.0 ** k / math.factorial(k)
        assert abs(times[k] - 20_000 * p) < 5 * math.sqrt(20_000 * p)


def test_nulls_and_empty_table(spark):
    df = spark.createDataFrame([(None, None, None, None), (None, None, None, None), (1, "", "", None)], SCHEMA)
    got = Counter(mix_sources(df, size=5.0).select("doc_id").collect())
    assert all(r.doc_id in (None, 1) for r in got)
    assert mix_sources(df.limit(0)).collect() == []

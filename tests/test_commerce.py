import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from opslens.operators import commerce as C
from opslens.plans import commerce as P
from opslens.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc
ORACLES = [
    ("orders_per_minute", P.ORDERS_PER_MINUTE_SQL), ("funnel_counts", P.FUNNEL_COUNTS_SQL),
    ("top_shops", P.TOP_SHOPS_SQL), ("top_slow_digests", P.TOP_SLOW_DIGESTS_SQL),
    ("shop_minute_rollup", P.SHOP_MINUTE_ROLLUP_SQL), ("sku_day_rollup", P.SKU_DAY_ROLLUP_SQL),
    ("slow_digest_5m", P.SLOW_DIGEST_5M_SQL), ("recent_shop_rollup", P.RECENT_SHOP_ROLLUP_SQL),
    ("latest_skus", P.LATEST_SKUS_SQL), ("category_day_gmv", P.CATEGORY_DAY_GMV_SQL),
    ("dedupe_order_lines", P.DEDUPE_ORDER_LINES_SQL), ("validate_order_amounts", P.VALIDATE_ORDER_AMOUNTS_SQL),
    ("late_rows_by_day", P.LATE_ROWS_BY_DAY_SQL), ("table_row_counts", P.TABLE_ROW_COUNTS_SQL),
    ("ingest_freshness", P.INGEST_FRESHNESS_SQL), ("redact_sql", P.REDACT_SQL_SQL),
    ("slow_digest_report", P.SLOW_DIGEST_REPORT_SQL), ("slow_digest_1m", P.SLOW_DIGEST_1M_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, sql, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(P, name)(spark, tables), sql, tables)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_stock_matches_duckdb(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same(P.daily_stock(spark, tables), P.DAILY_STOCK_SQL, tables)


def _lines(spark, rows):
    base = dict(line_id=1, order_id=1, user_id=1, shop_id=1, sku_id=1, category_id=1,
                order_ts=dt.datetime(2026, 12, 1, 0, 0, tzinfo=UTC), order_date=dt.date(2026, 12, 1), qty=1,
                unit_price=D("10.05"), gross_amount=D("10.05"), discount_amount=D("1.01"), pay_amount=D("9.05"),
                pay_channel="card", order_status="paid", ingest_time=dt.datetime(2026, 12, 1, 0, 1, tzinfo=UTC))
    return spark.createDataFrame([{**base, **r} for r in rows], SCHEMAS["order_lines"])


def test_trailing_window_keeps_bound_and_later_rows(spark):
    as_of = dt.datetime(2026, 12, 1, 0, 10, tzinfo=UTC)
    lines = _lines(spark, [
        dict(line_id=1, order_ts=as_of - dt.timedelta(minutes=5)),       # exactly on the bound: kept
        dict(line_id=2, order_ts=as_of + dt.timedelta(minutes=1)),       # after as_of: kept
        dict(line_id=3, order_ts=as_of - dt.timedelta(minutes=5, microseconds=1)),  # just before: dropped
        dict(line_id=1, order_ts=as_of - dt.timedelta(minutes=5)),       # a re-delivery counts once
    ])
    top = C.top_shops(lines, as_of=as_of).collect()
    assert [(r["rank"], r["shop_id"], r["order_lines"], r["pay_gmv"]) for r in top] == [(1, 1, 2, D("18.10"))]


def test_refund_only_group_has_zero_paid_gmv(spark):
    lines = _lines(spark, [dict(line_id=1, order_status="refund"), dict(line_id=2, order_status="refund")])
    r = C.sku_day_rollup(lines).collect()[0]
    assert r["paid_gmv"] == D("0.00") and r["order_lines"] == 2 and r["gmv"] == D("20.10")


def test_amount_split_may_miss_by_a_cent(spark):
    # Worked case: qty 1, price 10.05, ratio 0.10 gives discount 1.01 and pay 9.05 (sum 10.06): not flagged.
    ok = _lines(spark, [dict(line_id=1)])
    assert C.validate_order_amounts(ok).count() == 0
    bad = _lines(spark, [dict(line_id=2, gross_amount=D("10.00")), dict(line_id=3, pay_amount=D("8.00"))])
    assert {(r["line_id"], r["reason"]) for r in C.validate_order_amounts(bad).collect()} == {(2, "gross"), (3, "split")}


def test_merge_rollup_sums_and_maxes(spark):
    p = spark.createDataFrame([("k", 2, 900), ("k", 3, 400)], "key string, cnt long, max_query_ms long")
    r = C.merge_rollup(p, ["key"], sums=["cnt"], maxes=["max_query_ms"]).collect()[0]
    assert (r["cnt"], r["max_query_ms"]) == (5, 900)


def test_funnel_counts_steps_independently(spark):
    schema = SCHEMAS["user_actions"]
    t = dt.datetime(2026, 12, 1, tzinfo=UTC)
    base = dict(event_ts=t, event_date=t.date(), session_id="s", shop_id=1, sku_id=1, page="p", referer=None,
                device="d", latency_ms=1, ingest_time=t)
    rows = [dict(base, event_id=1, user_id=7, event_type="pay_success"),  # pays without viewing
            dict(base, event_id=2, user_id=8, event_type="view"),
            dict(base, event_id=2, user_id=8, event_type="view"),         # re-delivery
            dict(base, event_id=3, user_id=8, event_type="View")]         # other case: not a step
    out = {r["event_type"]: (r["events"], r["uv"]) for r in C.funnel_counts(spark.createDataFrame(rows, schema), as_of=t).collect()}
    assert out == {"pay_success": (1, 1), "view": (1, 1)}


def test_redaction_is_idempotent_and_case_sensitive(spark):
    # Made-up statements with fake secrets, for the test only.
    texts = ["ALTER USER u IDENTIFIED BY PASSWORD='s3cr3t' , x", "CHANGE SOURCE TO SOURCE_PASSWORD='a b' ;",
             "set password='keep'", "PASSWORD='' and PASSWORD='两'"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "log_id long, sample_sql string")
    once = C.redact_sql(df)
    twice = C.redact_sql(once)
    got = [r["sample_sql"] for r in once.orderBy("log_id").collect()]
    assert got == ["ALTER USER u IDENTIFIED BY PASSWORD='***' , x", "CHANGE SOURCE TO SOURCE_PASSWORD='***' ;",
                   "set password='keep'", "PASSWORD='***' and PASSWORD='***'"]
    assert got == [r["sample_sql"] for r in twice.orderBy("log_id").collect()]


def test_daily_funnel_estimate_accuracy(spark, sf_dir):
    approx = P.funnel_counts_daily_approx(spark, sf_dir)
    _, exact = duck("""SELECT event_date, shop_id, event_type, count(DISTINCT user_id) AS uv FROM user_actions
                    WHERE event_type IN ('view','add_cart','checkout','pay_success') GROUP BY ALL""", sf_dir)
    got = {(r["event_date"], r["shop_id"], r["event_type"]): r["uv_approx"] for r in approx.collect()}
    assert len(got) == len(exact)
    within, n = 0, 0
    for *key, true in exact:
        est = got[tuple(key)]
        if true <= 20:
            assert est == true, (key, true, est)
        n += 1
        within += abs(est - true) <= 0.05 * true
    assert within >= 0.95 * n


def test_latest_sku_tie_goes_to_later_row(spark, tmp_path):
    t = dt.datetime(2026, 12, 1, tzinfo=UTC)
    rows = [(1, 1, 1, "b", "first", D("1.00"), "on_sale", t), (1, 1, 1, "b", "second", D("2.00"), "on_sale", t),
            (2, 1, 1, "b", "old", D("1.00"), "on_sale", t), (2, 1, 1, "b", "new", D("1.00"), "deleted",
                                                                t + dt.timedelta(days=1))]
    path = str(tmp_path / "skus")
    spark.createDataFrame(rows, SCHEMAS["skus"]).coalesce(1).write.parquet(path)
    out = {r["sku_id"]: r["sku_name"] for r in C.latest_skus(spark.read.schema(SCHEMAS["skus"]).parquet(path)).collect()}
    assert out == {1: "second", 2: "new"}


def test_latest_sku_tie_between_files_written_in_parallel(spark, tmp_path):
    t = dt.datetime(2026, 12, 1, tzinfo=UTC)
    path = tmp_path / "skus"
    rows = [(1, 1, 1, "b", name, D("1.00"), "on_sale", t) for name in ("first", "second")]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), SCHEMAS["skus"]).write.parquet(str(path))
    files = sorted(path.glob("part-*"))
    assert len(files) == 2
    os.utime(files[1], (1, 1))  # the second file was finished first
    assert C.latest_skus(spark.read.schema(SCHEMAS["skus"]).parquet(str(path))).first()["sku_name"] == "second"

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pytest

from opslens.operators.commerce import order_amounts
from opslens.operators.versions import key_history, sku_version_sales
from opslens.operators.visits import STEPS, session_funnel
from opslens.plans import changelog as PL
from opslens.plans import commerce as PC
from opslens.plans import metrics as PM
from opslens.session import new_work_dir
from opslens.sources.tables import SCHEMAS
from tests.oracle import assert_same

START = dt.datetime(2026, 12, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(PL.account_history, PL.ACCOUNT_HISTORY_SQL), (PC.sku_version_sales, PC.SKU_VERSION_SALES_SQL),
                                     (PC.session_funnel, PC.SESSION_FUNNEL_SQL), (PM.compact_metric_history, PM.METRIC_HISTORY_SQL)])
def test_jobs_match_their_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), sql, folder)


def test_versions_are_numbered_across_segments_and_deletes(spark):
    def change(segment, pos, gno, op, balance):
        return ("db", segment, pos, 0, START + dt.timedelta(seconds=pos), "u", gno, op, 1, balance)

    rows = [change("s1", 1, 1, "upsert", 10), change("s1", 2, 1, "upsert", 11),  # one transaction: only 11 was visible
            change("s1", 3, 2, "delete", None), change("s2", 4, 3, "upsert", 12), change("s2", 4, 3, "upsert", 12),
            change("s3", 5, 4, "upsert", 12)]
    changes = spark.createDataFrame(rows, "instance string, segment string, pos long, row_no int, ts timestamp, source_uuid string, gno long, "
                                          "op string, account_id long, balance int")
    got = key_history(changes, ["account_id"]).orderBy("version").select("version", "gno", "balance", "valid_from", "valid_to", "deleted").collect()
    at = [START + dt.timedelta(seconds=s) for s in range(6)]
    assert [tuple(r) for r in got] == [(1, 1, 11, at[2], at[3], True), (2, 3, 12, at[4], at[5], False), (3, 4, 12, at[5], None, False)]


def test_lines_belong_to_the_version_of_their_time(spark):
    path = new_work_dir(spark, "skus")
    day = dt.timedelta(days=1)
    skus = [(1, START, Decimal(5), "on"), (1, START, Decimal(6), "on"), (1, START + 3 * day, Decimal(7), "off"), (2, START, Decimal(1), "on")]
    spark.createDataFrame(skus, "sku_id long, updated_at timestamp, list_price decimal(18,2), status string").coalesce(1).write.parquet(path)
    lines = [(1, 1, START - day, 1), (2, 1, START, 2), (3, 1, START + 2 * day, 4), (3, 1, START + 2 * day, 4), (4, 1, START + 5 * day, 8), (5, 9, START, 16)]
    lines = spark.createDataFrame([(*r, Decimal(r[3]), Decimal(r[3]), "paid" if r[0] % 2 else "created") for r in lines],
                                  "line_id long, sku_id long, order_ts timestamp, qty short, gross_amount decimal(18,2), pay_amount decimal(18,2), order_status string")
    got = {(r.sku_id, r.valid_from): (r.valid_to, r.list_price, r.order_lines, r.units, r.paid_gmv)
           for r in sku_version_sales(lines, spark.read.parquet(path)).collect()}
    assert got == {(1, None): (START, None, 1, 1, 1), (1, START): (START + 3 * day, 6, 2, 6, 4), (1, START + 3 * day): (None, 7, 1, 8, 0),
                   (2, START): (None, 1, 0, 0, 0), (9, None): (None, None, 1, 16, 16)}


def test_funnel_finds_every_ordered_chain(spark):
    rng, rows, expected = random.Random(5), [], [0, 0, 0, 0]
    for session in range(300):
        visit = [(rng.choice((*STEPS, "search")), rng.randint(0, 5)) for _ in range(rng.randint(1, 9))]
        rows += [(f"s{session}", 1, START.date(), START + dt.timedelta(seconds=t), step) for step, t in visit]
        times = [[t for step, t in visit if step == wanted] for wanted in STEPS]
        for n in range(1, 5):
            expected[n - 1] += any(list(chain) == sorted(chain) for chain in itertools.product(*times[:n]))
    actions = spark.createDataFrame(rows, "session_id string, shop_id long, event_date date, event_ts timestamp, event_type string")
    assert [tuple(r)[2:] for r in session_funnel(actions).collect()] == [tuple(expected)]
    assert session_funnel(actions.limit(0)).count() == 0


def test_amounts_of_raw_orders_are_rounded_on_their_own(spark):
    raw = spark.createDataFrame([(1, dt.datetime(2026, 11, 30, 17), 1, Decimal("9.10"), Decimal("0.05"))],
                                "line_id long, order_ts timestamp, qty short, unit_price decimal(18,2), discount_ratio decimal(10,2)")
    r = order_amounts(raw).first()
    assert (r.order_date, r.gross_amount, r.discount_amount, r.pay_amount) == (dt.date(2026, 12, 1), Decimal("9.10"), Decimal("0.46"), Decimal("8.65"))
    path = new_work_dir(spark, "raw_orders")
    assert PC.append_raw_orders(raw, path) == 1 and PC.append_raw_orders(raw, path) == 1
    stored = spark.read.schema(SCHEMAS["order_lines"]).parquet(path).collect()
    assert len(stored) == 2 and all(s.ingest_time and s.pay_amount == r.pay_amount for s in stored)


def test_metric_jobs_take_other_times(spark, sf_dir):
    start = PM.EVAL_START + dt.timedelta(minutes=30)
    ticks = PM.grid(start, start + dt.timedelta(minutes=1))
    whole = {tuple(r) for r in PM.counter_rate(spark, sf_dir).where(f"tick between timestamp'{start}' and timestamp'{start + dt.timedelta(minutes=1)}'").collect()}
    assert whole and {tuple(r) for r in PM.counter_rate(spark, sf_dir, ticks=ticks).collect()} == whole
    assert PM.memory_used_ratio(spark, sf_dir, ticks=ticks).select("tick").distinct().count() == 5

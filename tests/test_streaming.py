import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from opslens.operators import series as S
from opslens.operators.changelog import table_as_of
from opslens.session import new_work_dir
from opslens.sources.tables import SCHEMAS, read_table
from opslens.streaming import alerts as SA
from opslens.streaming import changes as SC
from opslens.streaming import ingest as I
from opslens.streaming import rollups as R
from opslens.plans.metrics import CONNECTED, MAX_CONN

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 30, 22, 0, tzinfo=UTC)


def land(df, path, parts):
    """Writes ``df`` as ``parts`` consecutive files (one write each, so file times follow the order)."""
    n = df.count()
    ordered = df.withColumn("_n", F.monotonically_increasing_id())  # keeps the order of df
    size = -(-n // parts)
    rows = ordered.orderBy("_n").collect()
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, ordered.schema).drop("_n").coalesce(1).write.mode("append").parquet(path)


def test_ingest_once_per_id_across_restart(spark, sf_dir):
    src = read_table(spark, sf_dir, "order_lines")
    # A copy of the first rows arrives again in the last file (a re-delivery across batches).
    landing = new_work_dir(spark, "s_land")
    land(src.unionByName(src.limit(50)), landing, 4)
    table, quarantine, ck = (new_work_dir(spark, n) for n in ("s_t", "s_q", "s_c"))
    spec = I.order_lines_spec()
    I.ingest_stream(spark, spec, landing, table, quarantine, ck, files_per_batch=1, stop_after_batches=2)
    I.ingest_stream(spark, spec, landing, table, quarantine, ck, files_per_batch=1)
    out = I.read_fact_table(spark, spec, table)
    assert out.count() == out.select("line_id").distinct().count() == src.select("line_id").distinct().count()
    months = {r["yyyymm"] for r in spark.read.parquet(table).select("yyyymm").distinct().collect()}
    assert months == {202611, 202612}


def test_invalid_rows_go_to_quarantine(spark, sf_dir):
    src = read_table(spark, sf_dir, "order_lines").limit(20)
    bad = src.limit(2).withColumn("line_id", F.col("line_id") + 10**12).withColumn("gross_amount", F.lit(0).cast("decimal(18,2)"))
    landing = new_work_dir(spark, "q_land")
    land(src.unionByName(bad), landing, 1)
    table, quarantine, ck = (new_work_dir(spark, n) for n in ("q_t", "q_q", "q_c"))
    I.ingest_stream(spark, I.order_lines_spec(), landing, table, quarantine, ck)
    assert spark.read.parquet(quarantine).count() == 2
    assert I.read_fact_table(spark, I.order_lines_spec(), table).count() == src.select("line_id").distinct().count()


def test_rollup_partials_equal_batch_rollup(spark, sf_dir):
    from opslens.operators.commerce import shop_minute_rollup
    src = read_table(spark, sf_dir, "order_lines")
    landing = new_work_dir(spark, "r_land")
    land(src, landing, 5)
    table, quarantine, ck, partials = (new_work_dir(spark, n) for n in ("r_t", "r_q", "r_c", "r_p"))
    spec = I.order_lines_rollup_spec()
    w = R.partials_writer(partials, R.shop_minute_partials)
    I.ingest_stream(spark, spec, landing, table, quarantine, ck, files_per_batch=2, stop_after_batches=1, extra=w)
    I.ingest_stream(spark, spec, landing, table, quarantine, ck, files_per_batch=2, extra=w)
    got = R.merged_shop_minute(spark, partials)
    exp = shop_minute_rollup(src)
    assert got.count() == exp.count() and got.exceptAll(exp.select(*got.columns)).count() == 0


def _conn_samples(spark):
    # Made-up connection metrics: target a breaches long enough to fire, then stops sending; b breaches briefly.
    rows = []
    for i in range(0, 41):
        t = T0 + dt.timedelta(seconds=15 * i, milliseconds=200)
        rows.append(("a:9104", CONNECTED, "", t, 90.0 if i < 30 else 10.0))
        rows.append(("a:9104", MAX_CONN, "", t, 100.0))
        if i < 60:
            rows.append(("b:9104", CONNECTED, "", t, 80.0 if 5 <= i < 8 else 1.0))
            rows.append(("b:9104", MAX_CONN, "", t, 100.0))
    rows.append(("c:9104", CONNECTED, "", T0 + dt.timedelta(seconds=1), 99.0))
    rows.append(("c:9104", MAX_CONN, "", T0 + dt.timedelta(seconds=1), 100.0))
    return spark.createDataFrame(rows, SCHEMAS["metric_samples"])


@pytest.mark.parametrize("order", ["ts", "backwards", "shuffled"])
def test_stream_alert_transitions_equal_batch_states(spark, order):
    grid = S.TickGrid(T0, T0 + dt.timedelta(minutes=15))
    samples = _conn_samples(spark)
    landing = new_work_dir(spark, "a_land")
    land(samples.orderBy({"ts": F.col("ts"), "backwards": F.desc("ts"), "shuffled": F.xxhash64("ts", "metric")}[order]), landing, 4)
    store, out, ck = (new_work_dir(spark, n) for n in ("a_store", "a_out", "a_ck"))
    SA.stream_connection_alerts(spark, landing, store, out, ck, grid, files_per_batch=1, stop_after_batches=2)
    SA.stream_connection_alerts(spark, landing, store, out, ck, grid, files_per_batch=1)
    got = {(r["target"], r["tick"].replace(tzinfo=UTC), r["state"]) for r in SA.connection_transitions(spark, out, grid).collect()}
    # a: 90% from the first tick with a sample to the last before the drop; b: three ticks; c: one sample, valid for five minutes
    s15 = dt.timedelta(seconds=15)
    assert got == {("a:9104", T0 + s15, "pending"), ("a:9104", T0 + 21 * s15, "firing"), ("a:9104", T0 + 31 * s15, "resolved"),
                   ("b:9104", T0 + 6 * s15, "pending"), ("c:9104", T0 + s15, "pending")}


def test_alert_stream_without_samples_in_the_first_batch(spark):
    grid = S.TickGrid(T0, T0 + dt.timedelta(minutes=15))
    samples = _conn_samples(spark)
    landing = new_work_dir(spark, "e_land")
    early = samples.withColumn("ts", F.col("ts") - F.expr("INTERVAL 5 HOURS")).limit(3)
    early.coalesce(1).write.parquet(landing)
    samples.coalesce(1).write.mode("append").parquet(landing)
    store, out, ck = (new_work_dir(spark, n) for n in ("e_store", "e_out", "e_ck"))
    SA.stream_connection_alerts(spark, landing, store, out, ck, grid, files_per_batch=1)
    assert SA.connection_transitions(spark, out, grid).count() == 5


def test_throttle_first_wait_then_interval(spark):
    tr = new_work_dir(spark, "th_in")
    rows = [("g", "a", T0, "firing"), ("g", "b", T0 + dt.timedelta(seconds=10), "firing"),
            ("g", "a", T0 + dt.timedelta(minutes=2), "resolved"), ("g", "b", T0 + dt.timedelta(hours=3), "resolved")]
    rows += [("h", "a", t + dt.timedelta(minutes=1), s) for _, _, t, s in rows[:1]] + [("h", "c", T0, "pending")]
    land(spark.createDataFrame(rows[::-1], SA.TRANSITIONS), tr, 3)  # the newest arrive first
    store, out, ck = (new_work_dir(spark, n) for n in ("th_st", "th_out", "th_ck"))
    SA.throttle_alerts(spark, tr, store, out, ck, T0 + dt.timedelta(hours=4), files_per_batch=1, stop_after_batches=1)
    SA.throttle_alerts(spark, tr, store, out, ck, T0 + dt.timedelta(hours=4), files_per_batch=1)
    found = SA.current_notifications(spark, out).orderBy("notified_at").collect()
    at = {g: [(r["notified_at"].replace(tzinfo=UTC) - T0, r["firing"], r["resolved"]) for r in found if r["alert_group"] == g] for g in "gh"}
    minutes = lambda x: dt.timedelta(minutes=x)
    # group wait; the change at the next interval; unchanged, so again after an hour each; the end at the next interval
    assert at["g"] == [(minutes(0.5), 2, 0), (minutes(5.5), 1, 1), (minutes(65.5), 1, 0), (minutes(125.5), 1, 0), (minutes(180.5), 0, 1)]
    assert at["h"] == [(minutes(1.5 + 60 * i), 1, 0) for i in range(4)]


def test_throttling_takes_up_groups_where_they_stood(spark):
    rng, rows = random.Random(3), []  # made-up transitions over nine hours
    for group in ("g", "h"):
        rows += [(group, f"t{rng.randint(1, 3)}", T0 + dt.timedelta(seconds=rng.randint(0, 32_000)), rng.choice(("firing", "resolved"))) for _ in range(60)]
    until, results = T0 + dt.timedelta(hours=10), []
    late = rows[::15]
    in_order = sorted((r for r in rows if r not in late), key=lambda r: r[2])
    for batches in ([rows], [in_order[:40], in_order[40:80], late, in_order[80:]]):
        landing, store, out, ck = (new_work_dir(spark, n) for n in ("tu_in", "tu_st", "tu_out", "tu_ck"))
        for batch in batches:
            spark.createDataFrame(batch, SA.TRANSITIONS).coalesce(1).write.mode("append").parquet(landing)
            SA.throttle_alerts(spark, landing, store, out, ck, until)
        results.append(sorted(map(tuple, SA.current_notifications(spark, out).collect())))
    assert len(results[0]) > 40 and results[0] == results[1]
    # The last batch held transitions of the end only and followed its groups from there.
    last = spark.read.parquet(out).where("batch_id = 3").agg(F.min("hour")).first()[0]
    assert last >= min(r[2] for r in in_order[80:]).timestamp() // 3600 > T0.timestamp() // 3600


def _lines(spark, sf_dir, rows):
    """Order lines made up from a real one: (line id, minutes after T0)."""
    one = read_table(spark, sf_dir, "order_lines").limit(1).drop("line_id", "order_ts").withColumn("shop_id", F.lit(1).cast("long"))
    made = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=m)) for i, m in rows], "line_id long, order_ts timestamp")
    return made.coalesce(1).crossJoin(one).select(*SCHEMAS["order_lines"].fieldNames())


def test_late_lines_count_while_their_minute_is_open(spark, sf_dir):
    batches = [[(1, 0.1), (2, 10.5)],            # watermark becomes 0.5
               [(3, 0.7), (4, 0.2), (1, 0.1)],   # older than the watermark, but minute 0 ends at 1
               [(5, 11.2)],                      # watermark becomes 1.2: minute 0 closes
               [(6, 0.9), (7, 1.1)],             # too late; still open
               [(8, 25.0)]]
    landing, store, out, ck = (new_work_dir(spark, n) for n in ("w_land", "w_store", "w_out", "w_ck"))
    for rows in batches:
        _lines(spark, sf_dir, rows).coalesce(1).write.mode("append").parquet(landing)
    R.watermarked_shop_minute(spark, landing, store, out, ck, stop_after_batches=2)
    R.watermarked_shop_minute(spark, landing, store, out, ck)
    got = {(r["bucket_1m"].replace(tzinfo=UTC) - T0).total_seconds() / 60: r["order_lines"] for r in R.closed_minutes(spark, out).collect()}
    assert got == {0: 3, 1: 1, 10: 1, 11: 1}
    assert R.closed_minutes(spark, out).count() == 4


def test_the_watermark_moves_with_every_file_of_a_batch(spark, sf_dir):
    files = [[(1, 0.1), (2, 12.0)],            # watermark becomes 2
             [(3, 0.5), (4, 2.5), (1, 0.1)],   # too late; still open; too late
             [(5, 25.0)]]
    landing, store, out, ck = (new_work_dir(spark, n) for n in ("wf_land", "wf_store", "wf_out", "wf_ck"))
    for rows in files:
        _lines(spark, sf_dir, rows).write.mode("append").parquet(landing)
    R.watermarked_shop_minute(spark, landing, store, out, ck, files_per_batch=3)
    got = {(r["bucket_1m"].replace(tzinfo=UTC) - T0).total_seconds() / 60: r["order_lines"] for r in R.closed_minutes(spark, out).collect()}
    assert got == {0: 1, 2: 1, 12: 1}
    assert [r["line_id"] for r in spark.read.parquet(store).collect()] == [5]  # only lines of open minutes are kept


def test_streams_survive_a_first_batch_that_stores_nothing(spark, sf_dir):
    src = read_table(spark, sf_dir, "order_lines").limit(30)
    landing, table, quarantine, ck = (new_work_dir(spark, n) for n in ("f_land", "f_t", "f_q", "f_c"))
    src.limit(5).withColumn("gross_amount", F.lit(0).cast("decimal(18,2)")).withColumn("ingest_time", F.lit(None).cast("timestamp")) \
        .coalesce(1).write.parquet(landing)
    src.coalesce(1).write.mode("append").parquet(landing)
    I.ingest_stream(spark, I.order_lines_spec(), landing, table, quarantine, ck, files_per_batch=1)
    assert I.read_fact_table(spark, I.order_lines_spec(), table).count() == src.select("line_id").distinct().count()
    assert spark.read.parquet(quarantine).where("ingest_time IS NULL").count() == 5  # unchanged, so not stamped

    from opslens.streaming import rates
    counter = "mysql_global_status_queries"
    rows = [("a", counter, "", T0 + dt.timedelta(seconds=s), float(s)) for s in range(0, 900, 15)]
    samples = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    landing, store, out, ck = (new_work_dir(spark, n) for n in ("g_land", "g_s", "g_o", "g_c"))
    samples.limit(2).withColumn("metric", F.lit("up")).coalesce(1).write.parquet(landing)
    samples.coalesce(1).write.mode("append").parquet(landing)
    grid = S.TickGrid(T0, T0 + dt.timedelta(minutes=15))
    rates.stream_counter_rate(spark, landing, grid, store, out, ck, files_per_batch=1)
    assert rates.current_rates(spark, out).exceptAll(S.counter_rate(samples, grid).select(*rates.current_rates(spark, out).columns)).isEmpty()
    assert rates.current_rates(spark, out).count() > 50


def test_a_batch_lists_only_the_months_it_touches(spark, sf_dir):
    src = read_table(spark, sf_dir, "order_lines")
    table = new_work_dir(spark, "m_t")
    spec = I.order_lines_spec()
    handle = I.ingest_batch(spec, table, new_work_dir(spark, "m_q"))
    handle(src, 0)
    december = src.where("order_date >= '2026-12-01'").limit(10)
    files = I.new_rows(spark, december, spec, table, 1).inputFiles()
    assert any("yyyymm=202612" in f for f in files) and not any("yyyymm=202611" in f for f in files)


def test_apply_changes_is_order_independent(spark, sf_dir):
    ch = read_table(spark, sf_dir, "row_changes")
    landing = new_work_dir(spark, "c_land")
    # Arrival order reversed against log order, with every row delivered twice.
    land(ch.unionByName(ch).orderBy(F.desc("segment"), F.desc("pos")), landing, 3)
    applied, copy, ck = (new_work_dir(spark, n) for n in ("c_a", "c_copy", "c_ck"))
    SC.stream_apply_changes(spark, landing, applied, copy, ck, ["account_id"], files_per_batch=1, stop_after_batches=1)
    SC.stream_apply_changes(spark, landing, applied, copy, ck, ["account_id"], files_per_batch=1)
    got = {tuple(r) for r in SC.current_copy(spark, copy, ["account_id"]).collect()}
    exp = {tuple(r) for r in table_as_of(ch, ["account_id"]).collect()}
    assert got == exp


def test_applied_changes_of_many_segments_stay_in_few_files(spark, sf_dir):
    one = read_table(spark, sf_dir, "row_changes").limit(1)
    # made up: 300 segments of one hour, all delivered twice
    many = spark.range(300).select(F.format_string("binlog.%06d", "id").alias("segment"), F.lit(T0).alias("ts"), F.col("id").alias("account_id"))
    changes = many.crossJoin(one.drop("segment", "ts", "account_id")).select(*SCHEMAS["row_changes"].fieldNames())
    applied, copy = new_work_dir(spark, "cf_a"), new_work_dir(spark, "cf_copy")
    handle = SC.apply_batch(applied, copy, ["account_id"])
    for batch_id in (0, 1):
        handle(changes, batch_id)
    record = spark.read.parquet(applied)
    assert record.count() == record.select("segment").distinct().count() == 300
    assert len(record.inputFiles()) <= 10
    assert SC.current_copy(spark, copy, ["account_id"]).count() == 300

"""Shop and slow-query analytics: trailing-window reports, rollups, dimension views.

Fact tables arrive with exact re-deliveries, so every measure that counts lines,
events or log rows first collapses copies (a hash ``distinct`` of the projected
columns, id included, so hot shops or digests spread evenly); the grouping
after it aggregates partially on the map side, so a hot key costs one row per
task before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.frames import MONEY_SUM, add_rank, max_value, one_per_id, since
from opslens.functions.redact import redact_sql_text

PAID_STATUSES = ["paid", "shipped", "completed"]
FUNNEL_STEPS = ["view", "add_cart", "pay_success"]
DAILY_FUNNEL_STEPS = ["view", "add_cart", "checkout", "pay_success"]


def _money_sum(col):
    return F.sum(col).cast(MONEY_SUM)


def _paid(col: str = "pay_amount"):
    return F.when(F.col("order_status").isin(PAID_STATUSES), F.col(col)).otherwise(F.lit(0))


# ---------------------------------------------------------------- reports


def orders_per_minute(lines: DataFrame, as_of: dt.datetime | None = None,
                      span: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per minute over the trailing span: distinct lines and paid amount (every status)."""
    as_of = as_of or max_value(lines, "order_ts")
    recent = one_per_id(lines.where(since("order_ts", as_of, span)).select("line_id", "order_ts", "pay_amount"),
                        "line_id")
    return (recent.groupBy(F.date_trunc("minute", "order_ts").alias("minute"))
            .agg(F.count("*").alias("order_rows"), F.round(_money_sum("pay_amount"), 2).cast(MONEY_SUM).alias("pay_amount"))
            .orderBy("minute"))


def funnel_counts(actions: DataFrame, as_of: dt.datetime | None = None,
                  span: dt.timedelta = dt.timedelta(minutes=30), steps=tuple(FUNNEL_STEPS)) -> DataFrame:
    """Events and exact distinct users per step; steps are counted independently."""
    as_of = as_of or max_value(actions, "event_ts")
    recent = actions.where(since("event_ts", as_of, span) & F.col("event_type").isin(list(steps)))
    recent = one_per_id(recent.select("event_id", "event_type", "user_id"), "event_id")
    return (recent.groupBy("event_type")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("uv"))
            .orderBy(F.desc("events"), "event_type"))


def funnel_counts_daily_approx(actions: DataFrame, steps=tuple(DAILY_FUNNEL_STEPS), lg_k: int = 12) -> DataFrame:
    """Daily funnel per shop with HLL distinct users.

    The sketch keeps exact coupons while a group is small, so small counts are
    exact; large groups have about 1.6% standard error at ``lg_k`` 12.  Sketch
    aggregation merges map-side, so a hot shop is no hot task.
    """
    act = one_per_id(actions.where(F.col("event_type").isin(list(steps)))
                     .select("event_id", "event_date", "shop_id", "event_type", "user_id"), "event_id")
    return (act.groupBy("event_date", "shop_id", "event_type")
            .agg(F.count("*").alias("events"), F.hll_sketch_agg("user_id", lg_k).alias("sk"))
            .select("event_date", "shop_id", "event_type", "events",
                    F.hll_sketch_estimate("sk").cast("bigint").alias("uv_approx")))


def top_shops(lines: DataFrame, as_of: dt.datetime | None = None,
              span: dt.timedelta = dt.timedelta(minutes=5), k: int = 20) -> DataFrame:
    """Shops ranked by paid amount (refunds included) over the trailing span."""
    as_of = as_of or max_value(lines, "order_ts")
    recent = one_per_id(lines.where(since("order_ts", as_of, span)).select("line_id", "shop_id", "pay_amount"),
                        "line_id")
    per_shop = recent.groupBy("shop_id").agg(
        F.round(_money_sum("pay_amount"), 2).cast(MONEY_SUM).alias("pay_gmv"), F.count("*").alias("order_lines"))
    ranked = add_rank(per_shop, [F.desc("pay_gmv"), F.asc("shop_id")], k)
    return ranked.select("rank", "shop_id", "pay_gmv", "order_lines")


def top_slow_digests(slowlog: DataFrame, as_of: dt.datetime | None = None,
                     span: dt.timedelta = dt.timedelta(minutes=30), k: int = 20) -> DataFrame:
    """Digests ranked by count over the trailing span, fleet-wide."""
    as_of = as_of or max_value(slowlog, "log_time")
    recent = one_per_id(slowlog.where(since("log_time", as_of, span))
                        .select("log_id", "digest", "query_time_ms", "rows_examined"), "log_id")
    per = recent.groupBy("digest").agg(
        F.count("*").alias("cnt"), F.round(F.avg("query_time_ms"), 2).alias("avg_ms"),
        F.max("query_time_ms").alias("pmax_ms"), F.sum("rows_examined").alias("rows_examined_sum"))
    return add_rank(per, [F.desc("cnt"), F.asc("digest")], k).select(
        "rank", "digest", "cnt", "avg_ms", "pmax_ms", "rows_examined_sum")


#: How far the newest rows of the shop-minute rollup reach back.
RECENT = dt.timedelta(minutes=10)


def recent_shop_rollup(rollup: DataFrame, as_of: dt.datetime, span: dt.timedelta = RECENT,
                       k: int = 50) -> DataFrame:
    """Newest merged shop-minute rows: bucket desc, paid_gmv desc, shop asc."""
    merged = merge_rollup(rollup.where(since("bucket_1m", as_of, span)), ["bucket_1m", "shop_id"],
                          sums=["order_lines", "gmv", "paid_gmv"])
    ranked = add_rank(merged, [F.desc("bucket_1m"), F.desc("paid_gmv"), F.asc("shop_id")], k)
    return ranked.select("rank", "bucket_1m", "shop_id", "order_lines", "gmv", "paid_gmv")


# ---------------------------------------------------------------- rollups


def sku_day_rollup(lines: DataFrame) -> DataFrame:
    """Per (dt, shop, sku): distinct lines, units, gross and paid GMV."""
    one = one_per_id(lines.select("line_id", "order_date", "shop_id", "sku_id", "qty", "gross_amount",
                                  "pay_amount", "order_status"), "line_id")
    return sku_day_partials(one)


def sku_day_partials(lines: DataFrame) -> DataFrame:
    """The daily SKU measures of lines already free of copies (also a streaming partial)."""
    return (lines.groupBy(F.col("order_date").alias("dt"), "shop_id", "sku_id")
            .agg(F.count("*").alias("order_lines"), F.sum("qty").cast("bigint").alias("units"),
                 _money_sum("gross_amount").alias("gmv"), _money_sum(_paid()).alias("paid_gmv")))


def shop_minute_rollup(lines: DataFrame) -> DataFrame:
    """Per (minute, shop): distinct lines, gross and paid GMV."""
    one = one_per_id(lines.select("line_id", "order_ts", "shop_id", "gross_amount", "pay_amount",
                                  "order_status"), "line_id")
    return shop_minute_partials(one)


def shop_minute_partials(lines: DataFrame) -> DataFrame:
    """The shop-minute measures of lines already free of copies (also a streaming partial)."""
    return (lines.groupBy(F.date_trunc("minute", "order_ts").alias("bucket_1m"), "shop_id")
            .agg(F.count("*").alias("order_lines"), _money_sum("gross_amount").alias("gmv"),
                 _money_sum(_paid()).alias("paid_gmv")))


def slow_digest_partials(slowlog: DataFrame, bucket: str = "5m") -> DataFrame:
    """Digest measures per bucket of rows already free of copies."""
    if bucket == "5m":
        b = F.timestamp_seconds(F.floor(F.unix_seconds("log_time") / 300) * 300).alias("bucket_5m")
    else:
        b = F.date_trunc("minute", "log_time").alias("bucket_1m")
    aggs = [F.count("*").alias("cnt"), F.sum("query_time_ms").alias("total_query_ms")]
    if bucket == "5m":
        aggs += [F.max("query_time_ms").alias("max_query_ms"), F.sum("rows_examined").alias("rows_examined_sum"),
                 F.count_if(F.col("tmp_disk_tables") > 0).alias("tmp_disk_cnt"),
                 F.count_if(F.col("is_full_scan") == 1).alias("full_scan_cnt")]
    else:
        aggs += [F.count_if(F.col("is_full_scan") == 1).alias("full_scan_cnt"),
                 F.count_if(F.col("tmp_disk_tables") > 0).alias("tmp_disk_cnt")]
    return slowlog.groupBy(b, "instance_name", "db_name", "digest").agg(*aggs)


def slow_digest_5m(slowlog: DataFrame) -> DataFrame:
    """Five-minute statistics per instance, database and digest."""
    one = one_per_id(slowlog.select("log_id", "log_time", "instance_name", "db_name", "digest", "query_time_ms",
                                    "rows_examined", "tmp_disk_tables", "is_full_scan"), "log_id")
    return slow_digest_partials(one, "5m")


def slow_digest_1m(slowlog: DataFrame) -> DataFrame:
    """One-minute digest counters per instance, database and digest."""
    one = one_per_id(slowlog.select("log_id", "log_time", "instance_name", "db_name", "digest", "query_time_ms",
                                    "tmp_disk_tables", "is_full_scan"), "log_id")
    return slow_digest_partials(one, "1m")


def merge_rollup(partials: DataFrame, keys: list[str], sums: list[str], maxes: list[str] = ()) -> DataFrame:
    """Folds partial rollup rows into one row per key: sums add, maxima take the max."""
    aggs = [F.sum(c).cast(partials.schema[c].dataType).alias(c) for c in sums]
    aggs += [F.max(c).alias(c) for c in maxes]
    cols = keys + [c for c in partials.columns if c in set(sums) | set(maxes)]
    return partials.groupBy(*keys).agg(*aggs).select(*cols)


def daily_stock(stock: DataFrame, lines: DataFrame, days: int = 7) -> DataFrame:
    """Stock per SKU and day with the units sold that day and in the ``days`` up to it, and the days that stock will last.

    Sales are first summed per SKU and day.  Each such sum then counts for the
    days that it is recent on, so the join is one of equal SKU and day.
    """
    one = one_per_id(lines.select("line_id", "order_date", "sku_id", "qty"), "line_id")
    sold = one.groupBy("sku_id", "order_date").agg(F.sum("qty").cast("bigint").alias("units"))
    recent = sold.select("sku_id", "units", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago"),
                         "order_date").select("sku_id", F.date_add("order_date", F.col("ago")).alias("snapshot_date"), "units", "ago")
    per_day = recent.groupBy("sku_id", "snapshot_date").agg(
        F.sum(F.when(F.col("ago") == 0, F.col("units"))).alias("today"), F.sum("units").alias("recent"))
    out = stock.distinct().join(per_day, ["sku_id", "snapshot_date"], "left")
    recently = F.coalesce("recent", F.lit(0)).cast("bigint")
    return out.select("snapshot_date", "sku_id", "shop_id", "onhand", "reserved", "in_transit", "safety_stock",
                      F.coalesce("today", F.lit(0)).cast("bigint").alias("sold_units"), recently.alias("sold_units_7d"),
                      F.when(recently > 0, F.col("onhand") * F.lit(float(days)) / recently).alias("days_of_cover"))


# ---------------------------------------------------------------- dimensions


def latest_skus(skus: DataFrame) -> DataFrame:
    """Newest version of each SKU; on equal ``updated_at`` the later stored row wins.

    Stored order is (file path, row index in file), read from Parquet's hidden
    ``_metadata``; files of one write are numbered in the order of its rows, whichever was finished first.  ``max`` over a struct keeps this a
    partial aggregation rather than a full sort per key.
    """
    cols = ["sku_id", "shop_id", "category_id", "brand", "sku_name", "list_price", "status", "updated_at"]
    order = skus.select(*cols, F.col("_metadata.file_path").alias("_fp"), F.col("_metadata.row_index").alias("_ri"))
    rest = [c for c in cols if c not in ("sku_id", "updated_at")]
    best = order.groupBy("sku_id").agg(F.max(F.struct("updated_at", "_fp", "_ri", *rest)).alias("w"))
    return best.select("sku_id", *[F.col("w")[c].alias(c) for c in cols if c != "sku_id"])


def category_day_gmv(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Daily GMV per category and brand, from the SKU rollup and the current SKU dimension.

    The current dimension has one row per SKU and is joined on ``sku_id``; the
    rollup is already reduced to one row per (dt, shop, sku), so the join
    input is small relative to the facts.
    """
    roll = sku_day_rollup(lines)
    dim = latest_skus(skus).select("sku_id", F.col("category_id").alias("dim_category"),
                                   F.trim(F.col("brand")).alias("dim_brand"))
    j = roll.join(dim, "sku_id", "left")
    return (j.groupBy("dt", F.coalesce("dim_category", F.lit(-1)).cast("int").alias("category_id"),
                      F.coalesce("dim_brand", F.lit("unknown")).alias("brand"))
            .agg(F.sum("order_lines").alias("order_lines"), F.sum("units").cast("bigint").alias("units"),
                 _money_sum("gmv").alias("gmv"), _money_sum("paid_gmv").alias("paid_gmv"),
                 F.count_distinct("sku_id").alias("skus")))


# ---------------------------------------------------------------- data quality


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id with the number of deliveries (``copies``)."""
    return lines.groupBy("line_id").agg(
        F.first("order_id").alias("order_id"), F.first("shop_id").alias("shop_id"),
        F.first("order_ts").alias("order_ts"), F.first("pay_amount").alias("pay_amount"),
        F.count("*").alias("copies"))


def order_amounts(lines: DataFrame, ratio_col: str = "discount_ratio", tz: str = "+08:00") -> DataFrame:
    """Derives a line's amounts from quantity, unit price and discount ratio, each rounded to cents on its own.

    gross = qty x price, discount = gross x ratio, pay = gross x (1 - ratio);
    ``order_date`` is the local calendar day of ``order_ts`` in ``tz``.
    Rounding is half-up on decimals, so sums do not depend on row order.
    """
    gross = F.round(F.col("qty").cast("decimal(10,0)") * F.col("unit_price"), 2)
    ratio = F.col(ratio_col).cast("decimal(10,6)")
    return lines.withColumns({
        "order_date": F.to_date(F.from_utc_timestamp("order_ts", tz)),
        "gross_amount": gross.cast("decimal(18,2)"),
        "discount_amount": F.round(gross * ratio, 2).cast("decimal(18,2)"),
        "pay_amount": F.round(gross * (F.lit(1) - ratio), 2).cast("decimal(18,2)"),
    })


def validate_order_amounts(lines: DataFrame) -> DataFrame:
    """Lines whose gross differs from qty x price ('gross') or whose parts miss by over a cent ('split')."""
    one = one_per_id(lines.select("line_id", "qty", "unit_price", "gross_amount", "discount_amount", "pay_amount"),
                     "line_id")
    exp = (F.col("qty").cast("decimal(10,0)") * F.col("unit_price")).cast(MONEY_SUM)
    checked = one.select("line_id", exp.alias("expected_gross"), "gross_amount",
                         F.when(F.col("gross_amount") != exp, F.lit("gross"))
                         .when(F.abs(F.col("discount_amount") + F.col("pay_amount") - F.col("gross_amount"))
                               > F.lit(0.01).cast("decimal(4,2)"), F.lit("split")).alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def late_rows_by_day(tables: dict[str, DataFrame], late_after: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Lateness (ingest minus event time) per table and local day, each id once."""
    from opslens.sources.tables import FACT_TABLES
    parts = []
    limit_us = int(late_after.total_seconds() * 1_000_000)
    for name, df in tables.items():
        spec = FACT_TABLES[name]
        one = one_per_id(df.select(spec["id"], spec["ts"], spec["day"], "ingest_time"), spec["id"])
        lat = F.unix_micros("ingest_time") - F.unix_micros(spec["ts"])
        parts.append(one.select(F.lit(name).alias("table_name"), F.col(spec["day"]).alias("day"), lat.alias("lat"))
                     .groupBy("table_name", "day")
                     .agg(F.count("*").alias("rows"), F.count_if(F.col("lat") > limit_us).alias("late_rows"),
                          F.floor(F.max("lat") / F.lit(1_000_000)).cast("bigint").alias("max_lateness_s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table (copies count): the baseline around a restore."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_freshness(tables: dict[str, DataFrame], as_of: dt.datetime | None = None,
                     span: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Rows ingested in the trailing span per table; an idle table reports 0."""
    if as_of is None:
        as_of = max(m for m in (max_value(df, "ingest_time") for df in tables.values()) if m is not None)
    parts = [df.where(since("ingest_time", as_of, span)).agg(F.count("*").alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- slow log


def redact_sql(slowlog: DataFrame, col: str = "sample_sql") -> DataFrame:
    """Masks clear-text passwords in statement samples, keeping every row."""
    return slowlog.withColumn(col, redact_sql_text(F.col(col)))


def slow_digest_report(slowlog: DataFrame) -> DataFrame:
    """Per day, instance and digest: counts, times, failures and the slowest
    statement (ties to the smallest log_id), redacted."""
    one = one_per_id(slowlog.select("log_id", "log_date", "instance_name", "digest", "query_time_ms",
                                    "is_full_scan", "success", "sample_sql"), "log_id")
    rep = one.groupBy("log_date", "instance_name", "digest").agg(
        F.count("*").alias("cnt"), F.sum("query_time_ms").alias("total_query_ms"),
        F.max("query_time_ms").alias("max_query_ms"), F.count_if(F.col("is_full_scan") == 1).alias("full_scan_cnt"),
        F.count_if(F.col("success") == 0).alias("fail_cnt"),
        F.max_by("sample_sql", F.struct(F.col("query_time_ms"), -F.col("log_id"))).alias("sample_sql"))
    return rep.withColumn("sample_sql", redact_sql_text(F.col("sample_sql")))

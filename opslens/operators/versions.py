"""Histories of things that change: which version held when, and what happened while it did.

A key's versions are numbered and matched within one log segment or day first, and then across those by one row for each.
A key that holds a large part of all rows is therefore worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.frames import MONEY_SUM, one_per_id
from opslens.operators.commerce import PAID_STATUSES

DAY_S = 86_400


def key_history(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Every version of every key that a change log wrote, per instance.

    Log order is segment, position, row number.  Of a transaction's changes to
    one key only the last was ever visible, so only that one counts.  Each
    upsert starts a version, which lasts until the key's next change that
    counts; a delete starts none.

    Returns ``instance``, the keys, ``version`` (1, 2, ... also after a delete),
    the transaction that wrote it (``source_uuid``, ``gno``), its values,
    ``valid_from``, ``valid_to`` (null: it still holds) and ``deleted``
    (whether a delete ended it).  Repeated rows count once.
    """
    by, transaction, order = ["instance", *keys], ["source_uuid", "gno"], ["segment", "pos", "row_no"]
    values = [c for c in changes.columns if c not in {*by, *transaction, *order, "ts", "op"}]
    visible = changes.groupBy(*by, *transaction).agg(F.max(F.struct(*order, "ts", "op", *values)).alias("w")).select(*by, *transaction, "w.*")
    upsert, end = F.col("op") != "delete", F.struct("ts", "op")

    within = Window.partitionBy(*by, "segment").orderBy("pos", "row_no")
    numbered = visible.withColumn("no", F.count_if(upsert).over(within.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("next", F.lead(end).over(within))
    across = Window.partitionBy(*by).orderBy("segment")
    segments = visible.groupBy(*by, "segment").agg(F.count_if(upsert).alias("n"), F.min(F.struct("pos", "row_no", end.alias("end"))).alias("first"))
    segments = segments.select(*by, "segment", F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                               F.lead("first.end").over(across).alias("following"))
    end = F.coalesce("next", "following")
    return numbered.where(upsert).join(segments, [*by, "segment"]).select(
        *by, (F.col("before") + F.col("no")).alias("version"), *transaction, *values, F.col("ts").alias("valid_from"),
        end["ts"].alias("valid_to"), F.coalesce(end["op"] == "delete", F.lit(False)).alias("deleted"))


def sku_versions(skus: DataFrame) -> DataFrame:
    """One row per SKU and ``valid_from`` with its price and status; of rows with equal times the one stored last counts."""
    stored = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"), "list_price", "status")
    return skus.groupBy("sku_id", F.col("updated_at").alias("valid_from")).agg(F.max(stored).alias("w")) \
        .select("sku_id", "valid_from", "w.list_price", "w.status")


def sku_version_sales(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """What each version of a SKU sold, from its ``updated_at`` until just before the next one's.

    Versions that sold nothing have zeros.  Lines ordered before a SKU's first
    version, or of an unknown SKU, form one more row per SKU with a null
    ``valid_from``.  ``skus`` has to be read from files, whose order settles
    equal times; each ``line_id`` counts once.
    """
    versions = sku_versions(skus)
    one = one_per_id(lines.select("line_id", "sku_id", "order_ts", "qty", "gross_amount", "pay_amount", "order_status"), "line_id")
    paid = F.when(F.col("order_status").isin(PAID_STATUSES), F.col("pay_amount")).otherwise(0)
    sold = one.select("sku_id", F.col("order_ts").alias("at"), F.lit(1).alias("line"), "qty", "gross_amount", paid.alias("paid_amount"))
    starts = versions.select("sku_id", F.col("valid_from").alias("at"), F.lit(0).alias("line"))
    events = sold.unionByName(starts, allowMissingColumns=True).withColumn("day", F.floor(F.unix_seconds("at") / DAY_S))

    within = Window.partitionBy("sku_id", "day").orderBy("at", "line").rowsBetween(Window.unboundedPreceding, 0)
    started = events.withColumn("valid_from", F.max(F.when(F.col("line") == 0, F.col("at"))).over(within))
    days = started.groupBy("sku_id", "day", "valid_from").agg(
        F.sum("line").alias("order_lines"), F.sum("qty").alias("units"), F.sum("gross_amount").alias("gmv"), F.sum("paid_amount").alias("paid_gmv"))
    # What a day sold before its first new version belongs to the version that held when it began.
    so_far = Window.partitionBy("sku_id").orderBy("day", F.asc_nulls_first("valid_from")).rowsBetween(Window.unboundedPreceding, 0)
    measures = {"order_lines": "bigint", "units": "bigint", "gmv": MONEY_SUM, "paid_gmv": MONEY_SUM}
    totals = days.withColumn("valid_from", F.max("valid_from").over(so_far)).groupBy("sku_id", "valid_from").agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()))
    following = F.lead("valid_from").over(Window.partitionBy("sku_id").orderBy(F.asc_nulls_first("valid_from")))
    return totals.withColumn("valid_to", following).join(versions, ["sku_id", "valid_from"], "left") \
        .select("sku_id", "valid_from", "valid_to", "list_price", "status", *measures)

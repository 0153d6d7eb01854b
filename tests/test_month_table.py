import datetime as dt
import os

from pyspark.sql import functions as F

from opslens.plans.month_table import append_batch, compact_months, month_folders, read_months
from opslens.session import new_work_dir

SCHEMA = "day date, shop long, note string"
SORT = ["day", "shop"]


def _batch(spark, first, n=300):
    """Made-up rows over December and January, two thirds of them on one day."""
    day = F.when(F.col("id") % 3 == 0, F.date_add(F.lit(dt.date(2026, 12, 1)), (F.col("id") % 60).cast("int"))).otherwise(F.lit(dt.date(2026, 12, 20)))
    return spark.range(first, first + n).select(day.alias("day"), (-F.col("id") % 7).alias("shop"), F.format_string(" row %d ", "id").alias("note"))


def _all_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path.removeprefix("file:")) for f in files if f.endswith(".parquet")}


def test_compaction_keeps_rows_and_a_second_one_writes_nothing(spark):
    path = new_work_dir(spark, "months")
    batches = [_batch(spark, i * 200) for i in range(3)]  # they overlap, so rows repeat
    for batch in batches:
        append_batch(batch, path, "day")
    schema = batches[0].schema
    reader = read_months(spark, path, schema)
    expected = sorted(map(tuple, reader.collect()))
    assert len(expected) == 900
    got = [tuple(r) for r in compact_months(spark, path, schema, "day", SORT).orderBy("yyyymm").collect()]
    assert [(m, changed, after) for m, _, changed, _, after in got] == [(202612, 0, 1), (202701, 0, 1)]
    assert sum(r[1] for r in got) == 900 and all(r[3] >= 3 for r in got)
    files = _all_files(path)
    assert sorted(map(tuple, read_months(spark, path, schema).collect())) == expected
    assert sorted(map(tuple, reader.collect())) == expected  # who read before still can
    again = compact_months(spark, path, schema, "day", SORT).collect()
    assert all(r.changed_rows == 0 and r.files_before == r.files_after == 1 for r in again) and _all_files(path) == files

    append_batch(_batch(spark, 10_000, 30).where("day < '2027-01-01'"), path, "day")
    assert len(month_folders(spark, path)[202612]) == 2 and len(month_folders(spark, path)[202701]) == 1
    assert {r.yyyymm: r.files_before for r in compact_months(spark, path, schema, "day", SORT).collect()} == {202612: 2, 202701: 1}


def test_large_months_get_several_sorted_files_and_a_hot_day_is_split(spark):
    path = new_work_dir(spark, "months")
    for i in range(6):
        append_batch(_batch(spark, i * 300), path, "day")
    schema = _batch(spark, 0).schema
    size = sum(f.size for f in month_folders(spark, path)[202612])
    compact_months(spark, path, schema, "day", SORT, file_bytes=size // 4).collect()
    files = {}
    for r in read_months(spark, path, schema).where("yyyymm = 202612").select(F.input_file_name().alias("f"), *SORT).collect():
        files.setdefault(r.f, []).append((r.day, r.shop))
    assert 4 <= len(files) <= 6 and all(rows == sorted(rows) for rows in files.values())
    assert max(map(len, files.values())) < 2 * min(map(len, files.values()))


def test_interrupted_writes_are_not_read(spark):
    path = new_work_dir(spark, "months")
    batch = _batch(spark, 0)
    assert read_months(spark, path, batch.schema).count() == 0
    append_batch(batch, path, "day")
    append_batch(batch, path, "day")
    os.remove(f"{path.removeprefix('file:')}/write=batch-2/_SUCCESS")  # as if the second had been stopped
    assert read_months(spark, path, batch.schema).count() == 300
    append_batch(batch, path, "day")
    assert read_months(spark, path, batch.schema).count() == 600

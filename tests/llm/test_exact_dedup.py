import hashlib
import os
from collections import defaultdict

import pytest

from opslens.llm.exact_dedup import drop_exact_copies, exact_dedup


def expected(rows):
    """Groups by the text without blanks, the plain way."""
    groups = defaultdict(list)
    for id_, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((id_, text or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(id_, keep, len(members), hashlib.sha256(body.encode()).hexdigest()) for id_, _ in members]
    return sorted(out, key=str)


# Made-up texts for the test: copies that differ in blanks, nulls, repeated rows and one very long text.
ROWS = [(1, "a b"), (2, "ab "), (3, "a  b"), (4, "ab c"), (5, None), (6, ""), (7, " \n"), (8, " ab"), (9, "é" * 300_000),
        (9, "é" * 300_000), (None, "a   b"), (None, None), (12, "x"), (12, "y")]


@pytest.mark.parametrize("table_bytes", [64 << 20, 1])
def test_groups_equal_texts(spark, table_bytes):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    got = exact_dedup(df, table_bytes=table_bytes).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == expected(ROWS)
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_kept_rows_have_their_columns(spark):
    df = spark.createDataFrame([(i, t, i) for i, t in ROWS], "doc_id long, text string, _ROW long")
    got = drop_exact_copies(df)
    assert got.columns == df.columns
    assert got.count() == len({r[3] for r in expected(ROWS)})


def test_empty_table(spark):
    assert exact_dedup(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    got = exact_dedup(df).collect()
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == expected(rows)

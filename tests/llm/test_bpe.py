import os

import numpy as np
import pytest

from opslens.llm.bpe import deal_words, decode_ids, encode_texts
from opslens.llm.words import tokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts: runs of blanks, the tokenizer's special token, nulls, repeated rows, equal ids and a very long text.
ROWS = [(1, "Hello  world \n\n again"), (1, "Hello  world \n\n again"), (1, "another text with this id"), (2, None), (None, ""), (None, "no id"),
        (3, " <|endoftext|> \t<|endoftext|>é中\U0001f600\x00"), (4, "unusualword " * 50_000), (5, " "), (6, "the the the rare1 the rare2 rare1")]


@pytest.mark.parametrize("n_common", [3, 1 << 18])
def test_ids_and_texts_equal_the_tokenizers(spark, path, n_common):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, id string").repartition(3)
    got = decode_ids(encode_texts(df, path, n_common=n_common), path).collect()
    want = []
    for i, text in ROWS:
        ids = tokenizer(path).encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer(path).decode(ids, skip_special_tokens=False)))
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got], key=str) == sorted(want, key=str)


def test_pieces_that_are_no_text(spark, path):
    ids = [[i] for i in range(0, 50257, 97)] + [[447], None]
    df = spark.createDataFrame([(i, None if x is None else np.array(x, "<u4").tobytes()) for i, x in enumerate(ids)], "doc_id int, ids binary")
    for r in decode_ids(df, path).collect():
        assert r.decoded == (None if r.ids is None else tokenizer(path).decode(ids[r.doc_id], skip_special_tokens=False))


def test_whole_table(spark, path, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    want = sorted(str((r.doc_id, tokenizer(path).encode(r.text or "", add_special_tokens=False).ids)) for r in df.collect())
    assert sorted(str((r.doc_id, np.frombuffer(r.ids, "<u4").tolist())) for r in encode_texts(df, path, n_common=2000).collect()) == want


def test_empty_table(spark, path):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), path), path).collect() == []


def test_a_long_word_of_many_documents_goes_to_many_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = spark.range(1000).selectExpr("id key", "2L place", "if(id % 2 = 0, repeat('-', 60), 'short') data")
        tasks = {r.data: r.n for r in deal_words(rows).selectExpr("data", "spark_partition_id() p").groupBy("data")
                 .agg({"p": "collect_set"}).selectExpr("data", "size(`collect_set(p)`) n").collect()}
    finally:
        spark.conf.set(coalesce, before)
    assert tasks["short"] == 1 and tasks["-" * 60] > 1

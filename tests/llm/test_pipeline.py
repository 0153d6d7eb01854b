import os

import numpy as np
import pytest

import corpus_pipeline
from opslens.llm.common import stored
from opslens.llm.exact_dedup import exact_dedup
from opslens.llm.simhash import simhash_groups


@pytest.mark.parametrize("scale", ["odd"])
def test_each_stage_does_its_work(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
        sizes.append(docs.count())
        if name == "exact dedup":
            assert exact_dedup(docs).where("group_size > 1").isEmpty()
        if name == "SimHash near-dedup":
            assert simhash_groups(docs, 4, 4).where("NOT kept").isEmpty()
            mixed_from = docs
        if name != "BPE encoding":
            assert docs.columns == columns
    total, good, distinct, apart, mixed, encoded = sizes
    assert total > good > 0.8 * total and good > distinct > apart > 0 and mixed == encoded
    assert 0.8 * apart < mixed < 1.2 * apart
    rows = docs.collect()
    texts = {r.text or "" for r in mixed_from.select("text").collect()}
    assert all(r.text in texts and r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in rows)


def test_empty_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    assert docs.count() == 0

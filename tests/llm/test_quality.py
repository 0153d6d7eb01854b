import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslens.llm.quality import STATISTICS, RuleModel, fit_on_labels, fit_rules, keep_good, score_documents, statistics


def rank_accuracy(scores, labels):
    """The chance that a random good text scores above a random bad one."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean())


def test_statistics_of_odd_texts():
    assert statistics(None) == statistics("") == statistics(" \n") == (0.0,) * len(STATISTICS)
    for text in ("a", "\x00", "é" * 100_000, "| " * 1000, "A A A\nA A A"):
        assert len(statistics(text)) == len(STATISTICS) and np.isfinite(statistics(text)).all()
    assert dict(zip(STATISTICS, statistics("A A A\nA A A")))["repeated_next"] == pytest.approx(5 / 6)


def test_held_out_accuracy(spark, data_root):
    read = lambda t: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet"))
    docs, labels = read("documents"), read("labels")
    model = fit_on_labels(docs, labels)
    assert 0 < len(model.weights) < 200
    got = score_documents(docs, model).join(labels, "doc_id").where("held_out").toPandas()
    scores, truth = got.score.to_numpy(), got.quality.to_numpy()
    assert rank_accuracy(scores, truth) > 0.97
    assert (got.predicted[truth == 1] == 1).mean() > 0.98
    assert (got.predicted[truth == 0] == 0).mean() > 0.85


def test_model_without_both_labels(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", None)], "text string, label int")
    assert fit_rules(df).weights == () and fit_rules(df).intercept > 5
    assert fit_rules(df.limit(0)).intercept == 0


def test_scores_of_odd_rows(spark):
    model = RuleModel(2.0, ())
    df = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2)], "doc_id long, text string, _S int")
    got = score_documents(df, model).collect()
    assert len(got) == 3 and all(r.predicted == 1 and 0 <= r.score <= 1 for r in got)
    kept = keep_good(df, model)
    assert kept.columns == df.columns and kept.count() == 3
    assert score_documents(df.where(F.lit(False)), model).collect() == []

"""A text quality classifier made of a few simple rules.

Shallow trees are grown over statistics of the texts.  Each path in them is a rule: a conjunction of
limits on statistics.  A lasso logistic regression gives most rules the weight zero, and the others
become one Spark column expression, the score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.common import clean_column, stored

#: Labelled texts that a model is fitted on at most.
SAMPLE_ROWS = 20_000

STATISTICS = ("chars", "words", "word_length", "distinct_words", "commonest_word", "repeated_next", "distinct_lines", "line_words",
              "upper", "digits", "stops", "symbols")

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:?'\"-()")] = True
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True


def statistics(text: str | None) -> tuple[float, ...]:
    """The numbers that rules are about, in the order of ``STATISTICS``; all are 0 for an empty text.

    Counts are taken as logarithms.  The others are shares of the text's
    bytes, words or lines, and the mean length of words and lines.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    counts, lines = Counter(words), [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    share = [float(histogram[kind].sum()) / len(data) for kind in (_UPPER, _DIGITS, _STOPS, _SYMBOLS)]
    return (float(np.log1p(len(text))), float(np.log1p(n)), len(data) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), n / len(lines), *share)


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds a struct column with the statistics of a text column."""
    @F.arrow_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        columns = zip(*(statistics(t.as_py()) for t in texts))  # one text at a time, however long they are
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns] or [pa.array([], pa.float64())] * len(STATISTICS),
                                          names=list(STATISTICS))

    return docs.withColumn(name, measure(F.col(text).cast("string")))


@dataclass(frozen=True)
class Rule:
    """Limits on statistics that hold together: (statistic, above, limit); ``above`` false means at most."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self, of: str) -> Column:
        tests = [F.col(of)[s] > limit if above else F.col(of)[s] <= limit for s, above, limit in self.limits]
        return reduce(lambda a, b: a & b, tests).cast("double")


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, of: str) -> Column:
        """The chance of label 1, from the struct column ``of`` that :func:`with_statistics` adds."""
        total = reduce(lambda a, b: a + b, [rule.column(of) * weight for rule, weight in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, limits=()):
    """A rule for each node below ``node``."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return
    split = node.split()
    name, limit = STATISTICS[split.featureIndex()], float(split.threshold())
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        # a later limit on the same side of a statistic is the narrower one
        path = (*(x for x in limits if x[:2] != (name, above)), (name, above, limit))
        yield Rule(tuple(sorted(path)))
        yield from _paths(child, path)


def fit_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "label", trees: int = 20, depth: int = 3,
              penalty: float = 0.002, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fits a rule model to texts with labels 0 and 1.

    At most ``sample_rows`` rows are used, chosen by a hash of the text, so
    that fitting takes equally long for any corpus.  Rows with a null label
    are left out.  Without rows of both labels the score is the share of
    label 1, or one half if there are none at all.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = rows.orderBy(F.xxhash64("text"), "label").limit(sample_rows)
    rows = stored(with_statistics(rows, "text", "s").select("s", "label"), "quality_sample")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        one = n.get(1.0, 0) / sum(n.values()) if n else 0.5
        return RuleModel(float(np.log((one + 1e-6) / (1 - one + 1e-6))), ())
    vector = array_to_vector(F.array(*[F.col("s")[s] for s in STATISTICS]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        rows.select(vector.alias("features"), "label"))
    rules = sorted({r for tree in forest.trees for r in _paths(tree._java_obj.rootNode())}, key=lambda r: r.limits)
    held = rows.select(array_to_vector(F.array(*[r.column("s") for r in rules])).alias("features"), "label")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held)
    weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleModel(float(lasso.intercept), weights)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside for measuring accuracy: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fits a model to the labelled documents that are not held out."""
    chosen = (labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).orderBy(F.xxhash64(F.col(id_col)))
              .select(id_col, F.col(label_col).alias("label")).limit(sample_rows))
    # the sample is bounded by its limit, so it can go to every task
    return fit_rules(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col, "label", sample_rows=sample_rows)


def score_documents(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per document: the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null text is scored as an empty one.  An empty table gives none.
    """
    measured = with_statistics(docs.select(id_col, F.col(text_col).alias("_text")), "_text", "_s")
    scored = measured.select(id_col, held_out(id_col).alias("held_out"), model.score("_s").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: RuleModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    name = clean_column(docs.columns, "_s")
    return with_statistics(docs, text_col, name).where(model.score(name) >= threshold).drop(name)

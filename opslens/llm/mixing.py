"""Mixes the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import clean_column, stored, with_lookup


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(2**53))


_TABLE = T.StructType([T.StructField("least", T.LongType()), T.StructField("cdf", T.ArrayType(T.DoubleType()))])


@F.pandas_udf(_TABLE)
def _poisson(rates: pd.Series) -> pd.DataFrame:
    """P(X <= k) for k = least, least + 1, ..., for each rate.

    Counts further than ten standard deviations from the rate are left out:
    what they add is less than a double can tell from 0 or 1.
    """
    def table(rate: float) -> tuple[int, np.ndarray]:
        if not rate > 0:
            return 0, np.ones(1)
        spread = 10 * math.sqrt(rate) + 20
        k = np.arange(max(0, math.floor(rate - spread)), math.ceil(rate + spread) + 1)
        p = np.exp(k * math.log(rate) - rate - np.array([math.lgamma(i + 1) for i in k.tolist()]))
        return int(k[0]), np.cumsum(p) / p.sum()

    return pd.DataFrame([table(r) for r in rates], columns=["least", "cdf"])


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0,
                     exponent: float = 0.7, source_col: str = "source") -> DataFrame:
    """Mean number of times to use each document, per source: ``source_col``, ``n_docs``, ``rate``.

    ``weights`` are the shares of documents that the sources are to have,
    in any unit; sources that it leaves out get none.  Without it a source
    of n documents weighs n ** exponent, which lifts small sources.  ``size``
    is the expected size of the mix as a multiple of the input.
    """
    counts = docs.groupBy(F.col(source_col)).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow("n_docs", F.lit(exponent))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col(source_col).eqNullSafe(F.lit(source)), F.lit(float(share))).otherwise(weight)
    counts = stored(counts.withColumn("weight", weight), "source_counts")
    total = counts.agg(F.sum("n_docs").alias("n"), F.sum("weight").alias("w")).first()
    scale = size * (total["n"] or 0) / total["w"] if total["w"] else 0.0
    return counts.select(source_col, "n_docs", (F.col("weight") * scale / F.col("n_docs")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0,
                exponent: float = 0.7, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Repeats or leaves out documents so that the sources get their target weights, in a random global order.

    How often a document occurs is a Poisson number with its source's rate
    as mean, found by inverting the distribution at a hash of the seed, id
    and text.  The same call therefore gives the same mix on any cluster.
    Rates and weights: see :func:`repetition_rates`.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ... per document; with
    underscores before it if that name is taken).  Documents with a null
    source form a source of their own, null ids and texts are hashed like
    any value, and rows equal in id and text are repeated equally often.  An
    empty table gives an empty one.
    """
    key, cdf, order, copy = (clean_column(docs.columns, n) for n in ("_mix_key", "_mix_cdf", "_mix_order", "copy"))
    # null and '' stay apart as keys of an ordinary join
    named = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rates = repetition_rates(docs, weights, size, exponent, source_col)
    lookup = stored(rates.select(named.alias(key), _poisson("rate").alias(cdf)), "source_rates")
    identity = [F.lit(seed), F.col(id_col), F.col(text_col)]
    draw = _uniform(*identity, F.lit("times"))
    times = F.col(cdf)["least"] + F.size(F.filter(F.col(cdf)["cdf"], lambda p: p <= draw))
    copies = with_lookup(docs.withColumn(key, named), lookup, key).withColumn(cdf, times).where(F.col(cdf) > 0)
    copies = copies.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(cdf).cast("int"))).alias(copy))
    return (copies.withColumn(order, F.xxhash64(*identity, F.col(copy), F.lit("order")))
            .repartition(order).sortWithinPartitions(order).drop(order))

"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.common import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    around = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = around.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("smallest"))
    larger = around.where("root > node").join(smallest, "node")
    return larger.select(F.col("root").alias("node"), F.col("smallest").alias("root")).distinct()


def _under_smallest(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    others = links.join(smallest, "node").where("root > smallest").select(F.col("root").alias("node"), "smallest")
    return others.unionByName(smallest).select("node", F.col("smallest").alias("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each number in the two columns of ``links``, the smallest number that links lead to: ``node``, ``root``.

    Nodes that are their own root have no row.  Both steps of a round keep
    what is connected and shorten the paths, so the rounds grow with the
    logarithm of the longest one.  No step gathers a node's links in one
    task, and each round starts from written files.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(), "links")
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return links
        known = state
        links = stored(_under_smallest(_towards_smallest(links)), "links")

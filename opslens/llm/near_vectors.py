"""Near-duplicate embeddings: all pairs above a cosine, found by comparing cover trees.

Vectors are dealt to cells around a few centres, the top of the tree.  Each block of a cell becomes a
cover tree in a file of its own.  Pairs of cells that no link can join are dropped by their covering radii;
for each other pair of blocks one task reads both trees and traverses them together.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm import files
from opslens.llm.common import numbered, stored
from opslens.llm.components import connected_components
from opslens.llm.cover_tree import SLACK, CoverTree, close_pairs, distances
from opslens.session import new_work_dir

#: Distinct vectors in a block, and cells at most. A cell with more vectors has several blocks.
BLOCK, CELLS = 4096, 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _tree(path: str) -> CoverTree:
    with files.open_for_reading(path) as f:
        return pickle.loads(f.read())


def _links(distinct: DataFrame, cosine: float, block: int) -> DataFrame:
    """Compares distinct vectors of one length (``class``, ``copies``, ``vec``): rows of (class, links, root).

    A row has either a number of linked vectors to add up, or another class
    that links connect it with.
    """
    spark = distinct.sparkSession
    n = distinct.count()
    chosen = distinct.orderBy(F.xxhash64("class")).limit(min(CELLS, -(-n // block))).select("vec").collect()
    centres = _unit(np.array([r.vec for r in chosen], dtype=np.float64))

    def assign(batches):
        for batch in batches:
            cosines = _unit(_matrix(batch.column(2))) @ centres.T
            cell = cosines.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distances(cosines[np.arange(len(cell)), cell]))],
                names=[*batch.schema.names, "cell", "distance"])

    placed = stored(distinct.mapInArrow(assign, "class long, copies long, vec array<double>, cell int, distance double"), "vector_cells")
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    limit, apart = float(distances(np.float64(cosine))), distances(centres @ centres.T)
    near = [(a, b) for a in cells for b in cells if a <= b and apart[a, b] <= limit + cells[a].radius + cells[b].radius + SLACK]

    folder = new_work_dir(spark, "vector_trees")
    files.make_folder(folder)

    def build(key, table):
        table = table.combine_chunks()
        vectors = _matrix(table["vec"].combine_chunks())
        out, path = files.create(folder, ".tree")
        with out:
            out.write(pickle.dumps(CoverTree(table["class"].to_numpy(), table["copies"].to_numpy(), vectors), protocol=5))
        return pa.table({"cell": [key[0].as_py()], "piece": [key[1].as_py()], "path": [path]},
                        schema=pa.schema([("cell", pa.int32()), ("piece", pa.int64()), ("path", pa.string())]))

    pieces = F.create_map(*[F.lit(x) for c, r in cells.items() for x in (c, -(-r.n // block))])
    split = placed.withColumn("piece", F.pmod(F.xxhash64("class"), pieces[F.col("cell")].cast("long")))
    blocks = stored(split.groupBy("cell", "piece").applyInArrow(build, "cell int, piece long, path string"), "vector_blocks")
    left, right = (blocks.select(F.col("cell").alias(c), F.col("path").alias(p)) for c, p in (("a", "path_a"), ("b", "path_b")))
    pairs = spark.createDataFrame(near, "a int, b int").join(left, "a").join(right, "b").where("a < b OR path_a <= path_b")
    pairs = stored(pairs.select("path_a", "path_b"), "block_pairs")

    def compare(batches):
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                found = close_pairs(_tree(a), _tree(b), cosine)
                for (ids, values), none in ((found.totals(), 2), (found.connections(), 1)):
                    columns = [pa.array(ids), pa.array(values)]
                    columns.insert(none, pa.nulls(len(ids), pa.int64()))
                    yield pa.RecordBatch.from_arrays(columns, names=["class", "links", "root"])

    return pairs.repartition(max(1, min(10_000, pairs.count()))).mapInArrow(compare, "class long, links long, root long")


def near_vector_groups(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vec_col: str = "embedding",
                       block: int = BLOCK) -> DataFrame:
    """Links all pairs of vectors whose cosine, in double precision, is at least ``cosine`` (above 0).

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    with it directly), ``component_id`` (smallest id that links lead to, its
    own included) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted each.  Vectors that are
    null, empty, zero or hold a null or non-finite number link with nothing,
    and neither do vectors of different lengths.  Rows with equal ids are
    vectors of their own.  Null ids come after all others.  An empty table
    gives none.
    """
    rows = numbered(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec")), "vectors", "row")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vec", lambda x: x != 0), F.lit(False))
    valid = rows.where(usable)
    distinct = stored(valid.groupBy("vec").agg(F.min("row").alias("class"), F.count("*").alias("copies"), F.min("id").alias("least"))
                      .select("class", "copies", "vec", "least"), "distinct_vectors")
    found = None
    for (length,) in distinct.select(F.size("vec")).distinct().collect():
        part = _links(distinct.where(F.size("vec") == length).select("class", "copies", "vec"), cosine, block)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector_links")
    counts = found.where("links IS NOT NULL").groupBy("class").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("root IS NOT NULL").select("class", "root")).select(F.col("node").alias("class"), "root")
    classes = (distinct.join(counts, "class", "left").join(roots, "class", "left")
               .select("class", "vec", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "class").alias("root")))
    first = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(first, "root").select("vec", "n_links", "component_id")
    linked = valid.join(classes, "vec").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

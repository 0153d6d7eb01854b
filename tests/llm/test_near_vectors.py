import math

import numpy as np
import pytest

from opslens.llm.cover_tree import CoverTree, close_pairs
from opslens.llm.near_vectors import near_vector_groups


def made_up(seed=0, n=700, width=12):
    """Random vectors, tight and loose clusters, copies, and vectors that differ in length alone."""
    r = np.random.default_rng(seed)
    points = [r.normal(size=(n, width))]
    for spread in (0.01, 0.1, 0.25):
        points.append(r.normal(size=width) + spread * r.normal(size=(150, width)))
    points = np.concatenate(points)
    return np.concatenate([points, points[:40], points[-60:] * 3.0])


def expected(points, cosine):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, True)
    root = np.arange(len(points))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            return near.sum(1) - 1, root
        root = new


def test_trees_cover_their_nodes():
    points = made_up()
    tree = CoverTree(np.arange(len(points)), np.ones(len(points), np.int64), points)
    assert sorted(tree.ids.tolist()) == list(range(len(points)))
    for first, last, radius, (a, b) in zip(tree.first, tree.last, tree.radius, tree.children):
        gap = np.linalg.norm(tree.points[first:last] - tree.points[first], axis=1)
        assert gap.max() <= radius + 1e-7
        if b:
            assert tree.first[a] == first and tree.last[b - 1] == last
            assert (tree.first[a + 1:b] == tree.last[a:b - 1]).all()


@pytest.mark.parametrize("cosine", [0.5, 0.9])
def test_traversal_finds_all_pairs(cosine):
    points = made_up(3)
    want, _ = expected(points, cosine)
    half = len(points) // 2
    ids, ones = np.arange(len(points)), np.ones(len(points), np.int64)
    a, b = CoverTree(ids[:half], ones[:half], points[:half]), CoverTree(ids[half:], ones[half:], points[half:])
    got = np.zeros(len(points), np.int64)
    for x, y in ((a, a), (a, b), (b, b)):
        np.add.at(got, *close_pairs(x, y, cosine).totals())
    assert got.tolist() == want.tolist()


def test_groups(spark):
    points = made_up(7)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    # made-up odd vectors: missing, empty, zero, with null and non-finite numbers, and of another length
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0], [1e-200] * 12, [1e200] * 12]
    rows += [(1000 + len(points) + i, v, "x") for i, v in enumerate(odd)] + [(None, None, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vec string").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(df, block=300).collect()}
    links, root = expected(np.concatenate([points, np.ones((2, 12))]), 0.9)
    base = 1000 + len(points)
    assert len(got) == len(rows)
    for i in range(len(points)):
        assert got[i] == (links[i], root[i], root[i] == i)
    for i in range(6):
        assert got[base + i] == (0, base + i, True)
    assert got[None] == (0, None, True)
    assert got[base + 6] == (1, base + 6, True) and got[base + 7] == (1, base + 6, False)
    assert got[base + 8][0] == links[-1] and got[base + 9][0] == links[-1]


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []

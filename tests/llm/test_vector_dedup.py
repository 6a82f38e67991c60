"""Near-duplicate vectors, checked against brute force."""

import numpy as np
import pytest

from tradelake.llm.vector_dedup import Grid, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int, region string"


def _frame(spark, ids, vectors):
    return spark.createDataFrame([(i, v, 0, 1, "x") for i, v in zip(ids, vectors, strict=True)], SCHEMA)


def _brute_force(vectors):
    rows = np.array(vectors, np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= 0.9
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.where(linked, root, len(rows)).min(axis=1)
        if (new == root).all():
            break
        root = new
    return linked.sum(axis=1) - 1, root


def test_links_and_components_equal_brute_force(spark):
    """Groups of many widths: tight ones form balls, and wide ones straddle the threshold."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    vectors = [list(map(float, c + rng.normal(size=24) * width)) for c, width in zip(centres, np.linspace(0, 0.5, 60), strict=True) for _ in range(25)]
    vectors += [[2 * x for x in v] for v in vectors[:30]]
    count, root = _brute_force(vectors)
    got = {r.vec_id: r for r in similar_vectors(_frame(spark, range(len(vectors)), vectors)).collect()}
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= count).all() and found.sum() >= 0.98 * count.sum()
    assert np.mean([got[i].component_id == root[i] for i in got]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_random_vectors_meet_the_target_recall_at_the_threshold(spark):
    rng = np.random.default_rng(5)
    one = rng.normal(size=(2000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    other = 0.902 * one + (1 - 0.902**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    rows = similar_vectors(_frame(spark, range(4000), np.concatenate([one, other]).tolist())).collect()
    assert sum(r.n_links for r in rows) >= 0.95 * 4000
    assert sum(r.component_id == r.vec_id % 2000 for r in rows) >= 0.97 * 4000


def test_traversal_visits_cells_in_order_of_distance():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(800, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    grid = Grid(points, 800)
    first, second = grid.distances(points[:50])
    total = (first[:, :, None] + second[:, None, :]).reshape(50, -1)
    expected = np.sort(total, axis=1)[:, :grid.visits]
    assert np.allclose(np.sort(np.take_along_axis(total, grid.nearest(points[:50]), axis=1), axis=1), expected)


def test_odd_vectors_link_with_nothing_and_shared_ids_join(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0, 0.0]]
    sound = [[1.0, 0.0], [1.0, 0.0], [3.0, 0.1], [0.0, 1.0], [0.0, -1.0], [-1.0, 0.0], [-5.0, 0.0]]
    ids = [1, 2, 3, 4, 5, 6, 7, 11, 11, 12, 13, 12, None, 14]
    got = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in similar_vectors(_frame(spark, ids, odd + sound)).collect()]
    assert sorted(got, key=str) == sorted(
        [(i, 0, i, True) for i in range(1, 8)] + [(11, 2, 11, True)] * 2
        + [(12, 2, 11, False), (12, 0, 11, False), (13, 0, 13, True), (None, 1, 14, False), (14, 1, 14, True)], key=str)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_tiny_tables(spark, vectors):
    rows = similar_vectors(_frame(spark, range(len(vectors)), vectors)).collect()
    assert [(r.vec_id, r.n_links, r.kept) for r in rows] == [(i, 0, True) for i in range(len(vectors))]

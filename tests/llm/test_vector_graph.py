"""Near-duplicate vectors found through graphs against the cosines of all pairs."""

import numpy as np
import pytest

from cardledger.llm import vector_graph
from cardledger.llm.vector_graph import build_graph, near_duplicate_vectors, near_in_graph

SCHEMA = "vec_id long, embedding array<float>, id string, shard int, name string, copies int"


def _clustered(rng, groups, alone, dimensions=32):
    rows = [rng.normal(size=(alone, dimensions))]
    for size, spread in groups:
        rows.append(rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions)))
    rows = np.concatenate(rows).astype(np.float32)
    return rows[rng.permutation(len(rows))]


def _expected(ids, rows):
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    group = ids.copy()
    while True:
        lower = np.minimum(group, np.where(near, group, ids.max()).min(axis=1))
        if (lower == group).all():
            return {int(i): (int(n), int(g), bool(i == g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = lower


def test_walks_find_near_vectors():
    rows = _clustered(np.random.default_rng(1), [(60, 0.12), (5, 0.1), (300, 0.1)], 1500)
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    graph = build_graph(units)
    true = (units @ units.T >= 0.95).sum()
    for own, recall in ((np.full(len(units), -1), 0.9), (np.arange(len(units)), 0.995)):
        query, row = near_in_graph(units, graph, units, own, 0.95, 24)
        assert len(query) >= recall * true and (np.einsum("pd,pd->p", units[query], units[row]) >= 0.95).all()


@pytest.mark.parametrize("shard_rows", [4096, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_graph, "GRAPH_ROWS", shard_rows)
    rng = np.random.default_rng(2)
    rows = _clustered(rng, [(700, 0.1), (40, 0.12), (2, 0.05), (3, 0.05)], 1200)
    rows = np.concatenate([rows, np.repeat(rows[:1], 50, axis=0), 3 * rows[5:8]])
    ids = rng.permutation(len(rows)) * 7 + 3
    data = [(int(i), r.tolist(), "x", 1, "y", 2) for i, r in zip(ids, rows)]
    found = near_duplicate_vectors(spark.createDataFrame(data, SCHEMA).repartition(5)).collect()
    expected = _expected(ids, rows)
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found) >= 0.98 * sum(n for n, _, _ in expected.values())
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum((r.component_id, r.kept) != expected[r.vec_id][1:] for r in found) <= 0.002 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, nan]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [2.0]),
            (9, [1.0, 0.0]), (9, [1.0, 0.0]), (10, [0.0, 1.0]), (None, [1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame([(i, v, "x", 1, "y", 2) for i, v in rows], SCHEMA)).collect()
    expected = [(i, 0, i, True) for i in (None, 1, 2, 3, 4, 5, 6, 10)] + [(7, 2, 7, True), (8, 2, 7, False)] + 2 * [(9, 2, 7, False)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

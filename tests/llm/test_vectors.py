"""Neighbour search and whitening against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopmarts.llm.neighbours import nearest_neighbours, units
from shopmarts.llm.small_world import SmallWorld
from shopmarts.llm.whitening import Whitening, whiten

VECTORS = "vec_id long, embedding array<float>"


def _random(n: int, size: int, seed: int = 3) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(n, size)).astype(np.float32)


def _nearest(rows, k, wanted):
    """Brute force: per query id, its nearest other ids and cosines."""
    vectors = units(np.array([v for _, v in rows]))
    ids = np.array([i for i, _ in rows])
    out = {}
    for i, v in zip(ids.tolist(), vectors):
        if wanted(i):
            score = vectors @ v
            order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


@pytest.mark.parametrize("dense", [8192, 500])
def test_graph_finds_most_true_neighbours(dense):
    vectors = np.concatenate((_random(3000, 16), _random(1, 16, 5) + 0.01 * _random(1500, 16, 6)))
    vectors = units(vectors[np.random.default_rng(1).permutation(len(vectors))])
    queries = vectors[::30]
    found = SmallWorld(vectors, block=1000, dense=dense).search(queries, 64)
    true = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(true.tolist(), found.tolist())]) > 0.95


def test_neighbours_equal_brute_force(spark):
    rows = [(k, v.tolist()) for k, v in enumerate(_random(600, 12))]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("vec_id", "embedding", "'x' AS rank", "0 AS score")
    found: dict[int, list] = {}
    for x in nearest_neighbours(table, table.where("vec_id % 20 = 0"), keep=200, shard_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
        assert x["rank"] == len(found[x.query_id])
    true = _nearest(rows, 5, lambda i: i % 20 == 0)
    assert found.keys() == true.keys()
    same = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert same >= 0.95 * 5 * len(true)
    scores = {(q, i): s for q in true for i, s in true[q]}
    assert all(math.isclose(s, scores[q, i], abs_tol=1e-12) for q in found for i, s in found[q] if (q, i) in scores)


def test_equal_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [(100 + k, [1.0, 1.0]) for k in range(300)]
    odd = [(1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (None, [1.0, 1.0]), (6, []), (7, [3.0])]
    table = spark.createDataFrame(same + same[:50] + odd + [(8, [2.0, 2.0]), (9, [1.0, 0.0])], VECTORS)
    found = nearest_neighbours(table, table.where("vec_id IN (1, 2, 3, 4, 5, 6, 7, 100, 103, 9) OR vec_id IS NULL")).collect()
    ids: dict[int, list] = {}
    for x in sorted(found, key=lambda x: (x.query_id, x.rank)):
        ids.setdefault(x.query_id, []).append(x.vec_id)
    assert ids[100] == [8, 101, 102, 103, 104] and ids[103] == [8, 100, 101, 102, 104]
    assert ids[9] == [8, 100, 101, 102, 103] and ids.keys() == {9, 100, 103}
    assert nearest_neighbours(table.where("false"), table).count() == 0
    assert nearest_neighbours(table, table.where("false")).count() == 0


def test_whitening_equals_direct_covariance(spark):
    mixed = _random(400, 6) @ _random(6, 6, 4)
    rows = [(k, v.tolist()) for k, v in enumerate(mixed)] + [(7, mixed[7].tolist())]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [])]
    table = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 AS n", "2 AS component")
    found = whiten(table, most=4).collect()
    assert len(found) == 4 * len(rows)
    found.sort(key=lambda r: (r.component, r.vec_id))
    rows.sort(key=lambda row: row[0])
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(np.int64) + 1_000_000
    away = x - x.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    expected = np.abs(away @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert np.allclose(np.abs([r.whitened for r in found]).reshape(4, -1).T, expected, atol=1e-8)
    assert np.allclose([r.explained for r in found[::len(rows)]], values[::-1][:4] / values.sum())
    deviations = ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert [int(r.deviation) for r in found[:len(rows)]] == deviations
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    assert {r.n for r in found} == {len(x)}


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], VECTORS)
    assert whiten(table).count() == 0 and whiten(table.where("false")).count() == 0
    line = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.5, 1.0]), (3, [0.5, 2.0])], VECTORS)
    assert {r.component for r in whiten(line).collect()} == {1}


def test_deviations_stay_exact_beyond_64_bits():
    sums = [3 * 10 ** 16 + 1, 10 ** 16]
    model = Whitening(10 ** 10, sums, np.ones(2), np.eye(2), np.ones(2))
    x = np.array([[3_000_500, 1_000_000], [2_999_000, 1_000_001]])
    assert model.deviations(x) == [sum((10 ** 10 * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]

"""Searches over vectors against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from farelab.llm import hard_negatives as hard
from farelab.llm.product_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, score int, bucket string"
ODD = [(9000, None), (9001, [0.0] * 16), (9002, [1.0]), (9003, [float("nan")] * 16), (9004, [None] + [5.0] * 15), (9005, [float("inf")] * 16)]


def _largest(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[int]:
    scores = (vectors * vectors[query]).sum(1)
    return [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:k]


def _table(spark, vectors: np.ndarray, odd: list = ODD):
    rows = [(i, x.tolist(), 1, "x") for i, x in enumerate(vectors)] + [(i, x, 1, "x") for i, x in odd]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("lengths", ["equal", "spread"])
def test_most_of_the_largest_products_are_found(spark, lengths):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16))
    vectors[:1000] = vectors[0] + random.normal(size=(1000, 16)) / 50
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= 1 if lengths == "equal" else random.lognormal(0, 1, size=(3000, 1))
    table = _table(spark, vectors)
    got = largest_products(table, table.where("vec_id % 20 = 0"), k=10, bucket_rows=100).toPandas()
    found = 0
    for query, near in got.sort_values(["vec_id", "rank"]).groupby("vec_id"):
        assert near["rank"].tolist() == list(range(1, 11)) and near["score"].is_monotonic_decreasing
        np.testing.assert_allclose(near["score"], (vectors[near["neighbour_id"]] * vectors[query]).sum(1), rtol=0, atol=1e-12)
        found += len(set(near["neighbour_id"]) & set(_largest(np.arange(3000), vectors, query, 10)))
    assert set(got["vec_id"]) == set(range(0, 3000, 20))
    assert found >= 0.9 * 10 * 150


def test_ties_copies_and_small_tables_are_exact(spark):
    vectors = np.random.default_rng(4).integers(-1, 2, size=(400, 16)).astype(float)
    vectors[:, 0] = 1
    vectors[100:300] = vectors[100]
    table = _table(spark, vectors)
    repeated = table.unionByName(table.where("vec_id < 50"))
    got = largest_products(repeated, repeated.where("vec_id % 20 = 0"), k=7).toPandas()
    for query, near in got.groupby("vec_id"):
        assert near.sort_values("rank")["neighbour_id"].tolist() == _largest(np.arange(400), vectors, query, 7)
    few = largest_products(table.where("vec_id < 5"), table.where("vec_id < 5"), k=20)
    assert few.count() == 20
    assert largest_products(table.limit(0), table.limit(0)).count() == 0
    assert largest_products(table.where("vec_id >= 9000"), table).count() <= 400


@pytest.mark.parametrize("copies", [1, 60])
def test_hard_negatives_equal_those_of_all_scores(spark, copies, monkeypatch):
    monkeypatch.setattr(hard, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", 7)
    random = np.random.default_rng(copies)
    vectors = random.normal(size=(600, 24)) / 5 + random.normal(size=24) / 5
    vectors[:copies] = vectors[0]
    labels = random.integers(0, 4, 600)
    labels[599] = 99
    rows = [(i, x.tolist(), int(y), "x") for i, (x, y) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(700, None, 1, "x"), (800, [None] * 24, 1, "x"), (900, vectors[1].tolist(), None, "x"), (1000, [float("nan")] * 24, 1, "x")]
    table = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, embedding array<double>, label int, query string")
    got = hard.hard_negatives(table, table.where("vec_id % 25 = 0 or vec_id = 599"))
    whole, want = np.floor(vectors * 256).astype(int), []
    for a in [*range(0, 600, 25), 599]:
        scores = whole @ whole[a]
        order = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want += [(a, p, r, n, int(scores[p]), int(scores[n])) for r, n in enumerate(near, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 300
    assert hard.hard_negatives(table.limit(0), table).count() == 0

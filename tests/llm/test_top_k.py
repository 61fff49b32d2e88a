import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import top_k as tk


def plain_top(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[query])[:k]
    return [(i, -s) for s, i in best]


@pytest.mark.parametrize("n, width, largest", [(1, 3, 5), (5, 2, 1), (70, 4, 3), (300, 16, 1000), (130, 5, 1)])
def test_index_equals_brute_force(n, width, largest):
    rng = np.random.default_rng(n)
    vectors, ids = rng.integers(-largest, largest, (n, width)), np.sort(rng.choice(10**6, n, replace=False))
    index = tk.BitSlicedIndex(ids, vectors)
    for query in range(0, n, 3):
        found = zip(*(x.tolist() for x in index.top(vectors[query], int(ids[query]), 20)))
        assert sorted(found, key=lambda x: (-x[1], x[0])) == plain_top(ids, vectors, query, 20)


def test_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(tk, "INDEX_BLOCK", 40)
    monkeypatch.setattr(tk, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.3, 6).round(2).tolist(), 0) for i in range(150)]
    odd = [(150, None, 1), (160, [None] * 6, 1), (170, [float("nan")] * 6, 1), (180, [float("inf")] * 6, 1), (None, [1.0] * 6, 1), rows[3]]
    found = tk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int"), F.col("vec_id") % 10 == 0, k=5).collect()
    ids, vectors = np.arange(150), np.floor(64 * np.array([v for _, v, _ in rows])).astype(int)
    expected = {(q, rank + 1, i, s) for q in range(0, 150, 10) for rank, (i, s) in enumerate(plain_top(ids, vectors, q, 5))}
    assert {tuple(r) for r in found} == expected


def test_no_vectors(spark):
    assert tk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_vectors_of_other_lengths(spark):
    rows = [(1, [1.0, 1.0, 1.0]), (2, [2.0]), (3, []), (4, [0.0, 0.0, 3.0, 9.0]), (5, [-1.0, 0.0, 0.0])]
    found = tk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 4, k=3, scale=1)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 4, 3), (1, 2, 2, 2), (1, 3, 3, 0), (2, 1, 1, 2), (2, 2, 3, 0), (2, 3, 4, 0), (3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 4, 0)]


def test_queries_searched_together_equal_brute_force():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (200, 6)) * [0, 1, 1, 5, 40, 1]  # attributes of other ranges, and one without any
    vectors[::7], vectors[1::7] = 0, vectors[1]  # queries without a bit, and ties
    index = tk.BitSlicedIndex(np.arange(200) * 3, vectors)
    own = np.append(np.arange(199), 300) * 3  # the last is not in the index
    query, ids, scores = index.top_of_each(np.concatenate([vectors[:199], vectors[5:6]]), own, 20)
    found = sorted(zip(query.tolist(), (-scores).tolist(), ids.tolist()))
    expected = [(q, -s, i) for q in range(199) for i, s in plain_top(np.arange(200) * 3, vectors, q, 20)]
    assert [x for x in found if x[0] < 199] == expected
    assert [x[1:] for x in found if x[0] == 199] == sorted(zip((-vectors @ vectors[5]).tolist(), range(0, 600, 3)))[:20]


def test_slices_without_a_bit_are_not_added():
    values = np.array([[0, 0], [1, 100], [0, 7]])
    index = tk.BitSlicedIndex(np.arange(3), values)
    assert np.count_nonzero(index.row_of[:, :, 0]) == 2 and index.depth == 7

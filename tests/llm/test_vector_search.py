"""Nearest vectors against all products in double precision."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, part string, id string, score int"


def plain_version(rows, k):
    rows = [(i, v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = []
    for q, a in rows:
        if q % 20 == 0:
            near = [(-float(np.dot(np.float32(a).astype(float), np.float32(b).astype(float))), i) for i, b in rows if i != q and len(a) == len(b)]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(near)[:k], 1)]
    return found


def some_vectors(n=700, size=24):
    chance = np.random.default_rng(5)
    vectors = (chance.integers(-8, 9, (n, size)) / 8).tolist()  # products of eighths are exact, so equal scores are common
    vectors[300:500] = [vectors[0]] * 200
    vectors[1], vectors[2], vectors[3], vectors[4] = None, [0.0] * size, [float("nan")] * size, [1.0, None] * (size // 2)
    vectors[5], vectors[6], vectors[20], vectors[40] = [float("inf")] * size, [], [1e-30] * size, [3e18] * size
    vectors[60], vectors[61] = [1.0, 2.0], [0.5, 0.5]
    return list(enumerate(vectors))


@pytest.mark.parametrize("block_numbers", [300, 8_000_000])
def test_same_as_all_products(spark, block_numbers):
    rows = some_vectors()
    table = spark.createDataFrame([(i, v, "a", "b", 1) for i, v in [*rows, (None, [1.0] * 24)]], SCHEMA).repartition(3)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20, block_numbers=block_numbers)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    want = plain_version(rows, 20)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12, atol=0)


def test_repeated_ids_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, F.col("vec_id") % 20 == 0).count() == 0
    twice = spark.createDataFrame([(0, [1.0, 1.0]), (0, [1.0, 0.0]), (0, [1.0, 0.0]), (7, [2.0, 5.0])], "vec_id int, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(twice, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 7, 2.0)]


def test_long_vectors(spark):
    chance = np.random.default_rng(6)
    rows = [(i, v) for i, v in enumerate(chance.normal(size=(90, 1500)).astype("f4").tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [w[:3] for w in plain_version(rows, 5)]

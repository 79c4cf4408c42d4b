"""Components of small graphs, against union-find, and of long chains in bad orders."""

from __future__ import annotations

import random

import pytest

from brewlake.operators import components


def _expected(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    chance = random.Random(seed)
    edges = [(chance.randrange(150), chance.randrange(150)) for _ in range(90)]
    found = components.connected_components(spark, spark.createDataFrame(edges, "x long, y long"))
    assert {r.id: r.component for r in found.collect()} == _expected(edges)


def test_long_chain_with_falling_ids_is_one_component_in_few_rounds(spark, monkeypatch):
    order = [0, *range(1000, 0, -1)]
    rounds = []
    hang = components._hang
    monkeypatch.setattr(components, "_hang", lambda e: rounds.append(1) or hang(e))
    edges = spark.createDataFrame(list(zip(order, order[1:])), "x long, y long")
    found = components.connected_components(spark, edges).collect()
    assert len(found) == 1001 and {r.component for r in found} == {0}
    assert len(rounds) / 2 <= 15


def test_no_edges_and_null_ends(spark):
    edges = spark.createDataFrame([(None, 1), (2, None), (5, 5)], "x long, y long")
    assert [tuple(r) for r in components.connected_components(spark, edges).collect()] == [(5, 5)]


def test_each_step_starts_from_stored_edges(spark, monkeypatch):
    plans = []
    hang = components._hang
    monkeypatch.setattr(components, "_hang", lambda e: plans.append(e._jdf.queryExecution().optimizedPlan().toString()) or hang(e))
    components.connected_components(spark, spark.createDataFrame([(1, 2), (2, 3), (4, 3)], "x long, y long")).collect()
    assert plans and not any("Join" in p for p in plans)

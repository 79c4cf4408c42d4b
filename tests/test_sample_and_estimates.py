"""Sampling and estimates against exact computations."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from brewlake.plans import reports
from brewlake.plans.layers import SILVER_REFINE_SQL
from brewlake.plans.sql_common import silver_sql
from tests.compare import duckdb_rows, spark_rows


def test_stratified_sample_sizes_and_submultiset(spark, sf001):
    got = reports.stratified_sample(spark, sf001, seed=7)
    rows = spark_rows(got)
    silver = Counter(duckdb_rows(sf001, SILVER_REFINE_SQL))
    assert not (Counter(rows) - silver)
    per_state = Counter(r[13] for r in rows)
    sizes = Counter(r[13] for r in silver.elements())
    for state, r in sizes.items():
        assert per_state[state] == min(r, max(5, math.ceil(0.01 * r)))
    again = spark_rows(reports.stratified_sample(spark, sf001, seed=7))
    assert Counter(again) == Counter(rows)
    other = spark_rows(reports.stratified_sample(spark, sf001, seed=8))
    assert Counter(other) != Counter(rows)


def test_approx_distinct_ids_within_tolerance(spark, sf001):
    exact = dict((s, (n, d)) for s, n, d in duckdb_rows(
        sf001, f"SELECT state, count(*), count(DISTINCT id) FROM ({silver_sql(None)}) s GROUP BY state"))
    got = {r.state: (r.rows, r.approx_ids) for r in reports.approx_distinct_ids(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, (rows, approx) in got.items():
        assert rows == exact[s][0]
        assert abs(approx - exact[s][1]) <= 0.05 * exact[s][1] + 1


def test_latency_quantiles_within_rank_tolerance(spark, data_root):
    d = f"{data_root}/sf0.1"
    con = duckdb.connect()
    values = {}
    for day, ms in con.execute(f"SELECT snapshot_date, elapsed_ms FROM read_parquet('{d}/fetch_log.parquet') "
                               "WHERE http_status = 200 AND elapsed_ms IS NOT NULL").fetchall():
        values.setdefault(day, []).append(ms)
    for r in reports.fetch_latency_quantiles(spark, d).collect():
        v = sorted(values[r.snapshot_date])
        n = len(v)
        assert r.requests == n and r.max_ms == v[-1]
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

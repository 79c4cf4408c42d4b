"""Invariants the reports promise, checked on the odd-rows tables (repeats, NULLs, odd keys)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from brewlake.plans import layers, reports


def test_gold_quantities_sum_to_silver_rows(spark, odd_dir):
    gold = layers.gold_summary(spark, odd_dir)
    silver = layers.silver_refine(spark, odd_dir)
    assert gold.agg(F.sum("brewery_quantity")).first()[0] == silver.count()


def test_type_shares_sum_to_one_per_state(spark, odd_dir):
    for r in layers.type_share_per_state(spark, odd_dir).groupBy("state").agg(F.sum("share").alias("s")).collect():
        assert math.isclose(r.s, 1.0, rel_tol=1e-9)


def test_rollup_subtotals_add_up(spark, odd_dir):
    rows = layers.state_type_rollup(spark, odd_dir).collect()
    pairs = [r for r in rows if r.level == "pair"]
    states = {r.state: r.quantity for r in rows if r.level == "state"}
    total = [r.quantity for r in rows if r.level == "all"]
    assert total == [sum(states.values())]
    for s, q in states.items():
        assert sum(r.quantity for r in pairs if r.state == s) == q


def test_group_counts_and_duplicate_copies_account_for_every_row(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/brewery_feed.parquet")
    n = feed.count()
    assert layers.count_by_group(spark, odd_dir).agg(F.sum("n")).first()[0] == n
    dup = reports.exact_duplicate_rows(spark, odd_dir).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert dup == n - feed.distinct().count()
    per_day = {r.snapshot_date: r for r in reports.snapshot_row_counts(spark, odd_dir).collect()}
    rejects = layers.required_field_rejects(spark, odd_dir).groupBy("snapshot_date").count().collect()
    for r in rejects:
        assert per_day[r.snapshot_date].rejected_rows == r["count"]


def test_skew_shares_sum_to_one_and_ranks_are_dense(spark, odd_dir):
    rows = layers.state_partition_skew(spark, odd_dir).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-9)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))

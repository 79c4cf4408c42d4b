"""Plan shapes: filters and columns reach the scan, no Python in refinement, one exchange for gold."""

from __future__ import annotations

import datetime as dt

from brewlake.operators import refine, summary
from brewlake.plans import layers
from brewlake.sources.feed import day_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_scan_is_pruned_and_filtered_with_one_exchange(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/brewery_feed.parquet")
    gold = summary.summarize(refine.refine_rows(day_rows(feed, dt.date(2026, 12, 1))))
    plan = gold._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-12-01)" in plan
    assert "ReadSchema: struct<snapshot_date:date,id:string,brewery_type:string,state:string>" in plan
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_silver_refinement_is_one_narrow_stage(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/brewery_feed.parquet")
    silver = layers.silver_of_day(feed, dt.date(2026, 12, 1))
    plan = silver._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEval" not in plan
    assert "address_1" not in plan.split("ReadSchema:")[1].split("\n")[0]

"""Days without a usable row, and merges that run again. The breweries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from brewlake.contract import SILVER_FIELDS
from brewlake.operators.medians import medians

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


def _rows(spark, served):
    rows = spark.createDataFrame(served, "snapshot_date date, id string, name string")
    return rows.select("snapshot_date", *[F.col(f) if f in ("id", "name") else F.lit(None).cast("string").alias(f) for f in SILVER_FIELDS])


def test_medians_of_groups_of_any_size(spark):
    rows = [("big", float(i % 97), i) for i in range(5000)] + [("even", 1.0, 0), ("even", 4.0, 1), (None, 7.0, 0), ("none", None, 0)]
    found = medians(spark.createDataFrame(rows, "k string, v double, x int").repartition(8), ["k"], "v")
    assert {r.k: (r.n, r["median"]) for r in found.collect()} == {
        "big": (5000, statistics.median(r[1] for r in rows[:5000])), "even": (2, 2.5), None: (1, 7.0)}

"""Gates fail on bad data and keep stored tables; table writes replace, refuse or keep as promised."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake.contract import GOLD_SCHEMA, SILVER_SCHEMA
from brewlake.operators import quality, refine, summary
from brewlake.plans import layers, refresh
from brewlake.sources import tables
from brewlake.sources.feed import MissingSnapshotError

AT = dt.datetime(2026, 12, 2)


def _verdicts(df):
    return {r["check_name"]: (r["passed"], r["violations"]) for r in df.collect()}


def test_checks_pass_and_fail(spark):
    # Made-up rows: a repeated id, a NULL id and a NaN value.
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, float("nan")), (None, None)], "id string, v double")
    assert _verdicts(quality.check_unique_key(df, ["id"])) == {"unique_key": (False, 2)}
    assert _verdicts(quality.check_no_nulls(df, ["id", "v"])) == {"no_nulls": (False, 4)}
    assert _verdicts(quality.check_not_empty(df.filter("false"))) == {"not_empty": (False, 1)}
    assert _verdicts(quality.check_unique_key(df.filter("false"), ["id"])) == {"unique_key": (True, 0)}
    text_nan = spark.createDataFrame([("NAN", "x", 1)], "state string, brewery_type string, brewery_quantity int")
    assert _verdicts(quality.check_no_nulls(text_nan, ["state", "brewery_type", "brewery_quantity"])) == \
        {"no_nulls": (True, 0)}
    req = quality.check_required_columns(spark, ["id", "phone"], ["id", "Phone"]).first()
    assert (req["passed"], req["violations"], req["missing"]) == (False, 1, ["phone"])


def test_failing_gold_gate_keeps_stored_gold(spark, sf001, tmp_path):
    lake = str(tmp_path)
    first = layers.gold_summary(spark, sf001, run_date="2026-11-30", lake_root=lake).count()
    bad = spark.createDataFrame([(None, "micro", 1, AT), ("X", "micro", 2, AT), ("X", "micro", 3, AT)],
                                "state string, brewery_type string, brewery_quantity int, dt_ingestion timestamp")
    report = _verdicts(quality.gold_checks(bad))
    assert report == {"not_empty": (True, 0), "unique_key": (False, 1), "no_nulls": (False, 1)}
    with pytest.raises(quality.QualityError):
        quality.enforce("gold", list(quality.gold_checks(bad).collect()))
    assert tables.read_table(spark, f"{lake}/gold", GOLD_SCHEMA).count() == first


def test_overwrite_refuses_other_schema_and_keeps_rows(spark, sf001, tmp_path):
    path = str(tmp_path / "gold")
    gold = layers.gold_of_day(spark.read.parquet(f"{sf001}/brewery_feed.parquet"), dt.date(2026, 12, 1))
    tables.overwrite_rows(gold, path, GOLD_SCHEMA)
    n = gold.count()
    with pytest.raises(tables.SchemaMismatchError):
        tables.overwrite_rows(gold.withColumn("brewery_quantity", F.col("brewery_quantity").cast("long")), path, GOLD_SCHEMA)
    with pytest.raises(tables.SchemaMismatchError):
        tables.overwrite_rows(gold.select("brewery_type", "state", "brewery_quantity", "dt_ingestion"), path, GOLD_SCHEMA)
    assert tables.read_table(spark, path, GOLD_SCHEMA).count() == n


def test_replace_drops_absent_partitions_and_keeps_text_keys(spark, tmp_path):
    path = str(tmp_path / "silver")
    # Made-up silver rows with digit-only and spaced state keys.
    cols = [f.name for f in SILVER_SCHEMA.fields]
    row = {c: None for c in cols}
    a = [dict(row, id="1", brewery_type="micro", state="007", dt_ingestion=AT),
         dict(row, id="2", brewery_type="micro", state="OLD", dt_ingestion=AT)]
    b = [dict(row, id="3", brewery_type="micro", state="007", dt_ingestion=AT),
         dict(row, id="4", brewery_type="micro", state="DISTRICT 9", dt_ingestion=AT)]
    tables.replace_table(spark.createDataFrame(a, SILVER_SCHEMA), path, ["state"])
    tables.replace_table(spark.createDataFrame(b, SILVER_SCHEMA), path, ["state"])
    back = tables.read_table(spark, path, SILVER_SCHEMA)
    assert sorted((r.id, r.state) for r in back.collect()) == [("3", "007"), ("4", "DISTRICT 9")]
    only = tables.read_table(spark, path, SILVER_SCHEMA, {"state": ["007"]})
    assert [r.state for r in only.collect()] == ["007"]
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "007" in plan


def test_empty_table_reads_as_zero_rows(spark, tmp_path):
    path = str(tmp_path / "silver")
    tables.replace_table(spark.createDataFrame([], SILVER_SCHEMA), path, ["state"])
    assert tables.read_table(spark, path, SILVER_SCHEMA).count() == 0


def test_missing_day_is_an_error_and_absent_day_fails_not_empty(spark, sf001):
    with pytest.raises(MissingSnapshotError):
        layers.scan_daily_snapshot(spark, sf001, run_date="2026-11-19")
    r = layers.check_not_empty(spark, sf001, run_date="2026-11-19").first()
    assert (r.passed, r.violations) == (False, 1)


def test_refine_keeps_repeats_and_rejects_partition_rows(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/brewery_feed.parquet")
    kept = refine.refine_rows(feed).count()
    rejected = refine.rejects(feed).count()
    assert kept + rejected == feed.count()
    with pytest.raises(refine.ContractError):
        refine.conform(feed.drop("phone"))
    with pytest.raises(refine.ContractError):
        refine.conform(feed.withColumnRenamed("phone", "Phone"))


def test_count_cast_fails_rather_than_wrapping(spark):
    df = spark.createDataFrame([(2_147_483_648,)], "n long")
    from brewlake.functions.columns import to_int_checked
    with pytest.raises(Exception):
        df.select(to_int_checked("n")).collect()


def test_refresh_stops_at_failed_silver_gate_and_keeps_gold(spark, sf001, tmp_path):
    lake = str(tmp_path)
    report = refresh.medallion_refresh(spark, sf001, run_date="2026-12-03", lake_root=lake).collect()
    layers_seen = [r.layer for r in report]
    assert layers_seen[:2] == ["bronze", "bronze"]
    silver_unique = [r for r in report if r.layer == "silver" and r.check_name == "unique_key"][0]
    assert not silver_unique.passed and "gold" not in layers_seen
    from brewlake.session import HadoopFs
    assert not HadoopFs(spark, lake).exists(f"{lake}/gold")


def test_stamp_default_is_one_value_per_write(spark, sf001):
    from brewlake.functions.columns import stamp
    df = stamp(spark.read.parquet(f"{sf001}/brewery_feed.parquet"))
    assert df.select("dt_ingestion").distinct().count() == 1
    assert summary.count_by(df, ["dt_ingestion"]).count() == 1


def test_backfill_rerun_of_one_day_replaces_only_that_day(spark, sf001, tmp_path):
    lake = str(tmp_path)
    full = {(r.snapshot_date, r.state, r.brewery_type): r.dt_ingestion
            for r in refresh.backfill_refresh(spark, sf001, lake_root=lake).collect()}
    later = dt.datetime(2027, 1, 1)
    again = refresh.backfill_refresh(spark, sf001, at=later, lake_root=lake, days=["2026-11-25"]).collect()
    assert {(r.snapshot_date, r.state, r.brewery_type) for r in again} == set(full)
    for r in again:
        expected = later if r.snapshot_date == dt.date(2026, 11, 25) else full[(r.snapshot_date, r.state, r.brewery_type)]
        assert r.dt_ingestion == expected

"""Each layer job agrees with its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from brewlake.plans import layers
from brewlake.sources.feed import FeedTables, latest_day
from tests.compare import assert_same_rows


def stamped_after_the_day(spark, data_dir):
    day = latest_day(FeedTables(spark, data_dir).feed())
    return layers.stamp_ingestion(spark, data_dir, at=layers.default_stamp(day))


CASES = [
    ("recover_missing_state", layers.recover_missing_state, layers.RECOVER_MISSING_STATE_SQL),
    ("gold_summary", layers.gold_summary, layers.GOLD_SQL),
    ("silver_refine", layers.silver_refine, layers.SILVER_REFINE_SQL),
    ("gold_preview", layers.gold_preview, layers.GOLD_PREVIEW_SQL),
    ("filter_required_keys", layers.filter_required_keys, layers.FILTER_REQUIRED_KEYS_SQL),
    ("project_contract", layers.project_contract, layers.PROJECT_CONTRACT_SQL),
    ("required_field_rejects", layers.required_field_rejects, layers.REQUIRED_FIELD_REJECTS_SQL),
    ("stamp_ingestion", stamped_after_the_day, layers.STAMP_INGESTION_SQL),
    ("scan_daily_snapshot", layers.scan_daily_snapshot, layers.SCAN_DAILY_SNAPSHOT_SQL),
    ("cast_count_int", layers.cast_count_int, layers.CAST_COUNT_INT_SQL),
    ("count_by_group", layers.count_by_group, layers.COUNT_BY_GROUP_SQL),
    ("type_share_per_state", layers.type_share_per_state, layers.TYPE_SHARE_PER_STATE_SQL),
    ("state_type_rollup", layers.state_type_rollup, layers.STATE_TYPE_ROLLUP_SQL),
    ("top_cities_per_state", layers.top_cities_per_state, layers.TOP_CITIES_PER_STATE_SQL),
    ("state_partition_skew", layers.state_partition_skew, layers.STATE_PARTITION_SKEW_SQL),
    ("name_token_counts", layers.name_token_counts, layers.NAME_TOKEN_COUNTS_SQL),
    ("check_not_empty", layers.check_not_empty, layers.CHECK_NOT_EMPTY_SQL),
    ("check_unique_key", layers.check_unique_key, layers.CHECK_UNIQUE_KEY_SQL),
    ("check_no_nulls", layers.check_no_nulls, layers.CHECK_NO_NULLS_SQL),
    ("silver_gate", layers.silver_gate, layers.SILVER_GATE_SQL),
    ("gold_gate", layers.gold_gate, layers.GOLD_GATE_SQL),
    ("duplicate_keys", layers.duplicate_keys, layers.DUPLICATE_KEYS_SQL),
    ("null_nan_counts", layers.null_nan_counts, layers.NULL_NAN_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)

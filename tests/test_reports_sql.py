"""Each exact report job agrees with its reference SQL at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from brewlake.plans import reports
from tests.compare import assert_same_rows

CASES = [
    ("clean_text", reports.clean_text, reports.CLEAN_TEXT_SQL),
    ("normalize_state", reports.normalize_state, reports.NORMALIZE_STATE_SQL),
    ("date_partition_path", reports.date_partition_path, reports.DATE_PARTITION_PATH_SQL),
    ("geo_validity", reports.geo_validity, reports.GEO_VALIDITY_SQL),
    ("geo_grid_counts", reports.geo_grid_counts, reports.GEO_GRID_COUNTS_SQL),
    ("postal_code_format", reports.postal_code_format, reports.POSTAL_CODE_FORMAT_SQL),
    ("phone_normalize", reports.phone_normalize, reports.PHONE_NORMALIZE_SQL),
    ("website_hosts", reports.website_hosts, reports.WEBSITE_HOSTS_SQL),
    ("column_profile", reports.column_profile, reports.COLUMN_PROFILE_SQL),
    ("state_variants", reports.state_variants, reports.STATE_VARIANTS_SQL),
    ("type_vocabulary", reports.type_vocabulary, reports.TYPE_VOCABULARY_SQL),
    ("exact_duplicate_rows", reports.exact_duplicate_rows, reports.EXACT_DUPLICATE_ROWS_SQL),
    ("key_conflicts", reports.key_conflicts, reports.KEY_CONFLICTS_SQL),
    ("snapshot_row_counts", reports.snapshot_row_counts, reports.SNAPSHOT_ROW_COUNTS_SQL),
    ("brewery_lifespan", reports.brewery_lifespan, reports.BREWERY_LIFESPAN_SQL),
    ("late_landed_pages", reports.late_landed_pages, reports.LATE_LANDED_PAGES_SQL),
    ("fetch_retry_summary", reports.fetch_retry_summary, reports.FETCH_RETRY_SUMMARY_SQL),
    ("fetch_completeness", reports.fetch_completeness, reports.FETCH_COMPLETENESS_SQL),
    ("run_duration_alarm", reports.run_duration_alarm, reports.RUN_DURATION_ALARM_SQL),
    ("gold_type_pivot", reports.gold_type_pivot, reports.GOLD_TYPE_PIVOT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)

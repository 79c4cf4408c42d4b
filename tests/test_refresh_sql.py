"""Storage and refresh jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from brewlake.plans import refresh
from tests.compare import assert_same_rows

CASES = [
    ("bronze_landing", refresh.bronze_landing, refresh.BRONZE_LANDING_SQL),
    ("bronze_archive", refresh.bronze_archive, refresh.BRONZE_ARCHIVE_SQL),
    ("land_json_dated", refresh.land_json_dated, refresh.LAND_JSON_DATED_SQL),
    ("replace_partitioned_table", refresh.replace_partitioned_table, refresh.REPLACE_PARTITIONED_TABLE_SQL),
    ("replace_named_table", refresh.replace_named_table, refresh.REPLACE_NAMED_TABLE_SQL),
    ("overwrite_table", refresh.overwrite_table, refresh.OVERWRITE_TABLE_SQL),
    ("read_table", refresh.read_table, refresh.READ_TABLE_SQL),
    ("table_create_if_absent", refresh.table_create_if_absent, refresh.TABLE_CREATE_IF_ABSENT_SQL),
    ("backfill_refresh", refresh.backfill_refresh, refresh.BACKFILL_REFRESH_SQL),
    ("gold_version_restore", refresh.gold_version_restore, refresh.GOLD_VERSION_RESTORE_SQL),
    ("quality_report", refresh.quality_report, refresh.QUALITY_REPORT_SQL),
    ("incremental_gold_refresh", refresh.incremental_gold_refresh, refresh.INCREMENTAL_GOLD_REFRESH_SQL),
    ("medallion_refresh", refresh.medallion_refresh, refresh.MEDALLION_REFRESH_SQL),
    ("refresh_restart", refresh.refresh_restart, refresh.REFRESH_RESTART_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)

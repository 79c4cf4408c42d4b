"""Daily refreshes from recorded answers of the endpoint, and tables replaced by name; all rows are made up for the tests."""

import datetime as dt
import json

from brewlake.contract import RECORD_FIELDS, SILVER_SCHEMA
from brewlake.plans import refresh, source_refresh
from brewlake.sources import tables


def record(key, state="Calvera"):
    return dict.fromkeys(RECORD_FIELDS, "x") | {"id": key, "brewery_type": "micro", "state": state}


def test_days_that_fail_leave_gold_as_it_was(spark, tmp_path):
    one, two, three, four = (dt.date(2026, 1, d) for d in range(1, 5))
    rows = [(one, 0, 1, "meta", 200, '{"total": "2"}'), (one, 1, 1, "page", 503, "busy"), (one, 1, 2, "page", 200, json.dumps([record("a")])),
            (one, 2, 1, "page", 200, "[]"), (one, 5, 1, "page", 200, json.dumps([record("b")])), (one, 6, 1, "page", 500, None),
            (two, 0, 1, "meta", 200, '{"total": 3}'), (two, 1, 1, "page", 200, json.dumps([record("a")])),
            (three, 0, 1, "meta", 200, '{"total": 2}'), (three, 1, 1, "page", 200, json.dumps([record("a"), record("a")])),
            (four, 0, 1, "meta", 200, '{"total": 0}'), (four, 1, 1, "page", 200, "[]")]
    responses = spark.createDataFrame(rows, "snapshot_date date, page long, attempt int, kind string, http_status int, body string")
    outcome = dict(source_refresh.refresh_from_source(spark, responses, str(tmp_path), "silver_made_up", "gold_made_up"))
    assert outcome[one] is None
    assert "ended before" in outcome[two] and "unique_key" in outcome[three] and outcome[four].endswith("bronze not_empty, bronze required_columns")
    assert [tuple(r) for r in spark.table("gold_made_up").select("state", "brewery_type", "brewery_quantity").collect()] == [("CALVERA", "micro", 2)]
    assert spark.table("silver_made_up").count() == 2  # the third day's rows, stored before their gate
    log = {(r.run_date, r.layer): (r.status, r.n_rows, r.failed_checks) for r in source_refresh.read_run_log(spark, str(tmp_path)).collect()}
    assert log == {
        (one, "bronze"): ("passed", 2, []), (one, "silver"): ("passed", 2, []), (one, "gold"): ("passed", 1, []),
        (two, "bronze"): ("failed", None, ["fetch"]), (two, "silver"): ("not_run", None, []), (two, "gold"): ("not_run", None, []),
        (three, "bronze"): ("passed", 2, []), (three, "silver"): ("failed", 2, ["unique_key"]), (three, "gold"): ("not_run", None, []),
        (four, "bronze"): ("failed", 0, ["not_empty", "required_columns"]), (four, "silver"): ("not_run", None, []),
        (four, "gold"): ("not_run", None, [])}


def test_a_named_table_gets_new_rows_columns_and_partitions(spark, tmp_path):
    tables.ensure_table(spark, "named_made_up", SILVER_SCHEMA, f"{tmp_path}/silver", ["state"])
    tables.replace_named_table(spark.createDataFrame([("a", "007"), ("b", "GONE")], "id string, state string"), "named_made_up", ["state"])
    tables.replace_named_table(spark.createDataFrame([("c", 1, "007")], "id string, extra int, state string"), "named_made_up", ["state"])
    assert [r.asDict() for r in spark.table("named_made_up").collect()] == [{"id": "c", "extra": 1, "state": "007"}]
    assert [r[0] for r in spark.sql("SHOW PARTITIONS named_made_up").collect()] == ["state=007"]
    assert spark.read.parquet(f"{tmp_path}/silver").count() == 1


def test_a_day_can_be_written_twice(spark, sf0001, tmp_path):
    first = refresh.land_json_dated(spark, sf0001, lake_root=str(tmp_path)).count()
    assert refresh.land_json_dated(spark, sf0001, lake_root=str(tmp_path)).count() == first

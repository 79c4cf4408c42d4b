"""Jobs run again over tables that an earlier run stored. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from brewlake.plans import refresh

PAGES = "snapshot_date date, page int, file_name string, landed_at timestamp, body string"
OLD, NEW = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def pages_of(spark, *rows):
    return spark.createDataFrame([(day, page, f"page_{page}.json", dt.datetime(2026, 1, 3), body) for day, page, body in rows], PAGES)


def test_only_changed_states_of_stored_gold_are_replaced(spark, sf0001, tmp_path):
    rows = [(OLD, "a", "micro", "Same"), (OLD, "b", "micro", "More"), (OLD, "c", "micro", "Gone Now"),
            (NEW, "a", "micro", "Same"), (NEW, "b", "micro", "More"), (NEW, "d", "micro", "More"), (NEW, "e", "nano", "Newly")]
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet").limit(0)
    given = spark.createDataFrame(rows, "snapshot_date date, id string, brewery_type string, state string")
    feed.unionByName(given, allowMissingColumns=True).write.parquet(f"{tmp_path}/brewery_feed.parquet")
    lake = str(tmp_path / "lake")

    def refreshed():
        found = refresh.incremental_gold_refresh(spark, str(tmp_path), lake_root=lake)
        return found, sorted((r.state, r.brewery_type, r.brewery_quantity) for r in found.collect())

    def files(state):
        return sorted(p.name for p in (tmp_path / "lake" / "gold_by_state" / f"state={state}").glob("*.parquet"))

    expected = [("MORE", "micro", 2), ("NEWLY", "nano", 1), ("SAME", "micro", 1)]
    found, counts = refreshed()
    assert counts == expected
    stamps = {r.state: r.dt_ingestion for r in found.collect()}
    assert stamps["SAME"] < stamps["MORE"] == stamps["NEWLY"]
    same, more = files("SAME"), files("MORE")
    assert refreshed()[1] == expected
    assert files("SAME") == same and files("MORE") != more

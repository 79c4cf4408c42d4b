"""Tables that are replaced all or nothing, stream tables kept as changes, and replaced page files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake.contract import GOLD_SCHEMA, SILVER_SCHEMA
from brewlake.sources import json_pages
from brewlake.sources.tables import SchemaMismatchError
from brewlake.sources.versions import VersionedTable

AT = dt.datetime(2026, 1, 2)


def gold(spark, *rows):
    return spark.createDataFrame([(*r, AT) for r in rows], GOLD_SCHEMA)


def counts(df):
    return sorted((r.state, r.brewery_quantity) for r in df.collect())


def test_versions_stay_readable_and_can_be_restored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "gold"), GOLD_SCHEMA)
    assert table.read().count() == 0 and table.read_versions().count() == 0
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    assert [table.publish(gold(spark, *rows), day) for day, rows in zip(days, ([("A", "micro", 1)], [], [("B", "micro", 3)]))] == [1, 2, 3]
    stopped = table.write(gold(spark, ("C", "micro", 9)))  # a run that stops here has published nothing
    assert counts(table.read()) == [("B", 3)]
    assert table.restore(table.version_of(days[0])) == 4
    assert counts(table.read()) == [("A", 1)] and counts(table.read(3)) == [("B", 3)] and table.read(2).count() == 0
    found = sorted((r.version, r.operation, r.snapshot_date, r.state) for r in table.read_versions().collect())
    assert found == [(1, "publish", days[0], "A"), (3, "publish", days[2], "B"), (4, "restore", days[0], "A")]
    table.switch(stopped)
    assert counts(table.read()) == [("C", 9)]
    with pytest.raises(SchemaMismatchError):
        table.publish(gold(spark).drop("state"))


def test_a_name_follows_the_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA, ("state",))
    table.show_as("followed_made_up")
    assert spark.table("followed_made_up").count() == 0
    for key, state in (("1", "007"), ("2", "007"), ("3", "OTHER")):
        row = dict.fromkeys(SILVER_SCHEMA.names) | {"id": key, "state": state, "dt_ingestion": AT}
        table.publish(spark.createDataFrame([row], SILVER_SCHEMA))
        table.show_as("followed_made_up")
        assert [(r.id, r.state) for r in spark.table("followed_made_up").collect()] == [(key, state)]


def test_keys_and_counts_of_odd_and_large_pages(spark):
    record = '{"id": "x\\\\y: \\"5", "n": -1.5, "none": null, "in": {"id": "z"}, "pad": "' + "z" * 300 + '"}'
    many = 50_000  # about 18 MB, as much as the memory of a test allows
    bodies = ['[{"a": "x", "a": 5}]', '[1, {"b": 1}, null]', "[" + ",".join([record] * many) + "]"]
    pages = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    assert [r[0] for r in pages.orderBy("k").select(json_pages.count_objects("body")).collect()] == [1, 1, many]
    kinds = json_pages.field_occurrences(pages.where("k != 1"), keep=("k",)).groupBy("k", "field", "kind").count().collect()
    assert sorted(tuple(r) for r in kinds) == [(0, "a", "number", 1), (2, "id", "string", many), (2, "in", "other", many),
                                               (2, "n", "number", many), (2, "none", "null", many), (2, "pad", "string", many)]


def test_page_contents_count_records_and_keys(spark):
    bodies = ["[]", '[{"id": "a", "x": null}, {"id": "b", "n": 1, "id": "c"}]', '[{}, {"y": "[{"}]']
    pages = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string").repartition(1).orderBy("k")
    assert [(r.n_records, r.fields) for r in json_pages.page_contents(pages).collect()] == [(0, []), (2, ["id", "n", "x"]), (2, ["y"])]

"""Odd page bodies, empty quarantine tables, tables of part files and stamps. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake.functions.columns import stamp
from brewlake.functions.text import word_tokens
from brewlake.sources import json_pages


@pytest.mark.parametrize(("body", "status"), [
    ('[{"a": 1}]\n', "valid"), ('[{"a":1}][{"b":2}]', "invalid_json"), ('\n[{"a":1}] x', "invalid_json"),
    ('{"a":1} garbage', "invalid_json"), ('[{"a":1,"a":2}]', "valid"), ("[]", "valid"), ('{"a":1}', "not_array"),
    ('[1]', "not_array"), ('["{"]', "not_array"), ('[{"a":1}, null]', "not_array"), ('[{"a":', "invalid_json"), ("", "invalid_json"),
    ('[{"a":{"b":[1]}}]', "valid")])
def test_body_status(spark, body, status):
    assert spark.createDataFrame([(body,)], "body string").select(json_pages.body_status("body")).first()[0] == status


def test_numbers_are_quoted_outside_strings_only(spark):
    body = '[{"name": ": 5, hi", "n" : -97.50, "t": "a\\": 7,", "m": 1e5}, {"n":3}]'
    rows = spark.createDataFrame([(body,)], "body string").select(F.inline(json_pages.parse_records("body", ["name", "n", "t", "m"])))
    assert [tuple(r) for r in rows.collect()] == [(": 5, hi", "-97.50", 'a": 7,', "1e5"), (None, "3", None, None)]


def test_stamps_without_a_zone_are_utc(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = stamp(spark.range(1), dt.datetime(2026, 1, 1, 12), "at").select(F.unix_timestamp("at")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stamped == dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp()


def test_words_are_cut_before_they_are_lower_cased(spark):
    assert len(spark.sql("SELECT 'İstanbul' AS name").select(word_tokens("name")).first()[0]) == 1

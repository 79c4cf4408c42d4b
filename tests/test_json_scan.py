"""Record parsing keeps every value as written: checked against Python's json module."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F
from brewlake.sources import json_pages as jp


def _text(v):
    return None if v is None else str(v)


def _python_records(data_dir, latest_only, day=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT snapshot_date, page, landed_at, body FROM read_parquet('{data_dir}/feed_pages.parquet')").fetchall()
    if latest_only:
        best = {}
        for r in rows:
            k = (r[0], r[1])
            if k not in best or r[2] > best[k][2]:
                best[k] = r
        rows = [r for r in best.values() if day is None or r[0] == day]
    out = []
    for d, p, landed, body in rows:
        try:
            records = json.loads(body, parse_float=str, parse_int=str)
        except json.JSONDecodeError:
            continue
        if not isinstance(records, list) or not all(isinstance(o, dict) for o in records):
            continue
        for o in records:
            out.append((d, p, landed.astimezone(dt.timezone.utc).replace(tzinfo=None), o))
    return out


def test_body_status_classes(spark):
    # Made-up bodies covering each class.
    bodies = ['[{"a": 1}]', "[]", '[{"a": 1}, 2]', '{"a": 1}', '[{"a": 1}', '[{"a": 1}] extra', "[null]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(jp.body_status("body")).collect()]
    assert got == ["valid", "valid", "not_array", "not_array", "invalid_json", "invalid_json", "not_array"]


def test_quote_numbers_leaves_strings_alone(spark):
    body = '[{"a": -97.50, "b": "x: 12, \\"q\\" 3", "c": null, "d": 1e5}]'
    df = spark.createDataFrame([(body,)], "body string")
    r = df.select(jp.parse_records("body", ("a", "b", "c", "d")).alias("r")).first()["r"][0]
    assert (r["a"], r["b"], r["c"], r["d"]) == ("-97.50", 'x: 12, "q" 3', None, "1e5")
    assert df.select(F.length(jp.quote_numbers("body"))).first()[0] == len(body) + 4


def test_numbers_as_written_with_escapes_and_lookalikes(spark):
    # Made-up bodies: number-like text inside strings, escaped quotes and backslashes, keys
    # ending in a backslash, exponents, negative zero and whitespace around colons.
    bodies = [
        '[{"a": -0.0, "b": "x\\": 12,", "c\\\\": 5, "d" :  1.50e+3 , "e": "\\\\\\": 7"}]',
        '[ {"a":0,"b":"1","c\\\\":-12.000,"d":null,"e":"q: 3}"} ]',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    fields = ("a", "b", "c\\", "d", "e")
    got = [tuple(r) for row in df.select(jp.parse_records("body", fields).alias("r")).collect() for r in row["r"]]
    want = []
    for b in bodies:
        for o in json.loads(b, parse_float=str, parse_int=str):
            want.append(tuple(None if o.get(f) is None else str(o.get(f)) for f in fields))
    assert got == want

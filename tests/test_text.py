"""The key cleaner and its companions, on literal cases and as properties."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlake.functions import text
from brewlake.functions.unicode_fold import clean_reference

CASES = [
    ("São Paulo", "Sao Paulo"), ("Tóquio@#", "Toquio__"), ("", ""), (None, None),
    ("Île-de-France", "Ile_de_France"), ("Łódź", "_odz"), ("Gießen", "Gie_en"), ("ﬁ½№", "fi1_2No"),
    ("서울", "_____"), ("東京", "__"), ("a\U0001f600b", "a_b"), ("K�rnten", "K_rnten"),
    ("é", "e"), ("́", ""), ("का", "__"), ("a b", "a b"), ("a\tb", "a_b"),
    (" Utah", " Utah"), ("São Corvelo", "Sao Corvelo"), ("Île-Marvent", "Ile_Marvent"),
    ("Gießfeld", "Gie_feld"), ("Łódmar", "_odmar"), ("St. Orrin", "St_ Orrin"), ("온서도", "_______"),
    ("山河州", "___"), ("Lomond\tBay", "Lomond_Bay"),
]


def _clean(spark, values, fn=text.clean_text):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_literal_cases(spark):
    got = _clean(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_state_key_cleans_before_upper_casing(spark):
    assert _clean(spark, ["Gießfeld", "calvera", " Calvera", "São Corvelo", None], text.state_key) == \
        ["GIE_FELD", "CALVERA", " CALVERA", "SAO CORVELO", None]


def test_match_key(spark):
    assert _clean(spark, ["  Kell's  Reach!! ", "Évora-Nuova", "®"], text.match_key) == \
        ["kell s reach", "evora nuova", ""]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_cleaner_matches_reference_and_is_idempotent(spark, values):
    got = _clean(spark, values)
    assert got == [clean_reference(v) for v in values]
    assert _clean(spark, got) == got
    assert all(c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 _" for g in got for c in g)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=10), min_size=1, max_size=10))
def test_canonically_equivalent_inputs_clean_alike(spark, values):
    composed = [unicodedata.normalize("NFC", v) for v in values]
    decomposed = [unicodedata.normalize("NFD", v) for v in values]
    assert _clean(spark, composed) == _clean(spark, decomposed)


@pytest.mark.parametrize("fn,value,expected", [
    (text.digits_only, "+1 (555) 010-2000", "15550102000"),
    (text.digits_only, "n/a", ""),
    (text.postal_shape, "R6C 2CK", "A9A 9AA"),
    (text.postal_shape, "42984-1737", "99999-9999"),
    (text.website_host, "HTTPS://WWW.Example.com:8080/path?q=1", "example.com"),
    (text.website_host, "www.brew.example/#x", "brew.example"),
    (text.website_host, "Http://www.www.x.example", "www.x.example"),
])
def test_scalar_helpers(spark, fn, value, expected):
    assert _clean(spark, [value], fn) == [expected]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Ölberg's 2 Brewing-Co.",)], "s string")
    assert df.select(text.word_tokens("s")).first()[0] == ["ölberg", "s", "2", "brewing", "co"]


def test_blank(spark):
    df = spark.createDataFrame([(" ",), (" \t",), ("",), ("a ",), (None,)], "s string")
    assert [r[0] for r in df.select(text.is_blank("s")).collect()] == [True, True, False, False, None]

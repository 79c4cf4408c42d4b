"""Shared pieces of the reference SQL (DuckDB dialect) that states what the jobs return.

DuckDB has no NFKD normalization, so the cleaning rule is written per character: Hangul syllables
give two or three '_' (one per jamo), a no-break space gives ' ', Devanagari letters and signs
give '_' (their marks have combining class 0 and are kept), and everything else goes through
``strip_accents``.  This matches the rule for the characters the feed carries (Latin letters with
accents, decomposed accents, Hangul, Han, Devanagari, emoji); the library's own cleaner follows
the rule for every code point.
"""

from __future__ import annotations

SILVER_COLUMNS = ("id, name, brewery_type, street, address_2, address_3, city, postal_code, country, "
                  "longitude, latitude, phone, website_url")

RECORD_COLUMNS = ("id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
                  "postal_code, country, longitude, latitude, phone, website_url, state, street")


def clean_sql(expr: str) -> str:
    return (
        "regexp_replace(array_to_string(list_transform(string_split(" + expr + ", ''), lambda ch: "
        "CASE WHEN unicode(ch) BETWEEN 44032 AND 55203 THEN "
        "(CASE WHEN (unicode(ch) - 44032) % 28 = 0 THEN '__' ELSE '___' END) "
        "WHEN unicode(ch) = 160 THEN ' ' "
        "WHEN unicode(ch) BETWEEN 2304 AND 2431 THEN '_' "
        "ELSE strip_accents(ch) END), ''), '[^a-zA-Z0-9 ]', '_', 'g')"
    )


def key_sql(expr: str) -> str:
    return f"upper({clean_sql(expr)})"


def match_key_sql(expr: str) -> str:
    return f"trim(regexp_replace(lower({clean_sql(expr)}), '[^a-z0-9]+', ' ', 'g'))"


LATEST_DAY = "(SELECT max(snapshot_date) FROM brewery_feed)"


def stamp_sql(day: str = LATEST_DAY) -> str:
    return f"CAST(CAST({day} + INTERVAL 1 DAY AS TIMESTAMP) AS TIMESTAMPTZ)"


def silver_sql(day: str | None = LATEST_DAY, extra: str = "") -> str:
    """Silver rows (14 columns, state as key) of one day, or of all days with ``day=None``.

    ``extra`` appends more raw columns (for example ``, snapshot_date, page, landed_at``).
    """
    where = f"WHERE snapshot_date = {day}" if day else ""
    return f"""SELECT {SILVER_COLUMNS}, state_key_ AS state{extra} FROM (
  SELECT *, {key_sql('state')} AS state_key_ FROM brewery_feed {where}) f_
  WHERE state_key_ <> '' AND id <> '' AND brewery_type <> ''"""

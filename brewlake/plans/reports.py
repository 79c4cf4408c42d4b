"""Runnable report jobs over the raw feed and the request log.

Each job takes a session and the folder holding the raw tables (``run_date`` defaults to the
latest snapshot day).  Reference SQL (DuckDB) for the exact reports follows the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions import geo
from brewlake.operators import fetch, profile, refine, sample
from brewlake.plans.layers import default_stamp, resolve_day
from brewlake.plans.sql_common import LATEST_DAY, clean_sql, key_sql, silver_sql
from brewlake.sources.feed import FeedTables, day_rows


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).feed()


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw state with its cleaned text."""
    return profile.clean_values(_feed(spark, data_dir), "state")


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw state with its grouping key and row count."""
    return profile.state_keys(_feed(spark, data_dir), "state")


def date_partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot day's folder path and the records routed to it."""
    return profile.date_paths(_feed(spark, data_dir))


def geo_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per coordinate class and day."""
    feed = _feed(spark, data_dir)
    return (feed.select("snapshot_date", geo.geo_class("longitude", "latitude").alias("geo_class"))
            .groupBy("snapshot_date", "geo_class").agg(F.count(F.lit(1)).alias("rows")))


def geo_grid_counts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Distinct breweries and rows per one-degree cell of a day's valid coordinates."""
    feed = _feed(spark, data_dir)
    day = day_rows(feed, resolve_day(feed, run_date))
    valid = day.filter(geo.valid_point("longitude", "latitude"))
    cells = valid.select(
        F.floor(geo.decimal_value("latitude")).cast("int").alias("cell_lat"),
        F.floor(geo.decimal_value("longitude")).cast("int").alias("cell_lon"),
        "id")
    present = F.col("id").isNotNull() & (F.col("id") != "")
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.countDistinct(F.when(present, F.col("id"))).alias("breweries"),
        F.count(F.lit(1)).alias("rows"))


def postal_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per (country, postal-code shape), exposing unexpected formats."""
    return profile.postal_formats(_feed(spark, data_dir))


def phone_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw phone with its digits, whether it has ten of them, and its row count."""
    return profile.phone_digits(_feed(spark, data_dir))


def website_hosts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Distinct breweries and rows per normalized website host on a day."""
    feed = _feed(spark, data_dir)
    return profile.website_hosts(day_rows(feed, resolve_day(feed, run_date)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty, blank, distinct, length and non-ASCII statistics for every record field."""
    return profile.column_profile(_feed(spark, data_dir))


def state_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings grouped by the key they clean to, with rows and countries."""
    return profile.state_variants(_feed(spark, data_dir))


def type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw brewery_type with its count, folded form and whether it is canonical."""
    return profile.type_vocabulary(_feed(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows repeated exactly in every column, with their number of copies."""
    return profile.exact_duplicate_rows(_feed(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids served more than once on a day with differing values, naming the fields."""
    return profile.key_conflicts(_feed(spark, data_dir))


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: raw rows, distinct ids, pages, late rows, refined and rejected rows."""
    return profile.snapshot_row_counts(_feed(spark, data_dir))


def brewery_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: first and last day served, days present, missing days between, rows."""
    return profile.lifespans(_feed(spark, data_dir))


def late_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page landings written after their snapshot day ended, with minutes late."""
    return profile.late_landings(_feed(spark, data_dir))


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests, retries, failures by kind and pages never fetched successfully."""
    return fetch.retry_summary(FeedTables(spark, data_dir).fetch_log())


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: successful requests, the slowest, and approximate p50/p95/p99 times."""
    return fetch.latency_quantiles(FeedTables(spark, data_dir).fetch_log())


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and page: records the last successful response reported against records landed."""
    tables = FeedTables(spark, data_dir)
    return fetch.completeness(tables.fetch_log(), tables.feed())


def run_duration_alarm(spark: SparkSession, data_dir: str, allowed_minutes: int = 60) -> DataFrame:
    """How long each day's fetch took, over all its requests and reruns, and whether that was longer than allowed."""
    log = FeedTables(spark, data_dir).fetch_log()
    ended = F.unix_micros("requested_at") + F.coalesce(F.col("elapsed_ms"), F.lit(0)).cast("long") * 1000
    days = log.groupBy("snapshot_date").agg(F.min("requested_at").alias("started_at"), F.max(ended).alias("ended"))
    took = F.col("ended") - F.unix_micros("started_at")
    return days.select("snapshot_date", "started_at", F.timestamp_micros("ended").alias("ended_at"),
                       F.floor(took / 1000).cast("long").alias("duration_ms"), (took > allowed_minutes * 60_000_000).alias("overrun"))


def approx_distinct_ids(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per state key over all days: exact silver rows and an estimate of distinct ids.

    HyperLogLog++ with a relative standard deviation of 1% keeps a fixed-size sketch per state
    and task, so the hot state costs no more than any other; the stated tolerance (5% + 1) is
    five standard deviations.
    """
    silver = refine.refine_rows(_feed(spark, data_dir))
    return silver.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"))


def gold_type_pivot(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """A day's gold as one row per state: a column per documented brewery type, 'other', total."""
    from brewlake.contract import BREWERY_TYPES
    from brewlake.operators import summary

    feed = _feed(spark, data_dir)
    return summary.type_pivot(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))), BREWERY_TYPES)


def stratified_sample(spark: SparkSession, data_dir: str, run_date=None, seed: int = 42) -> DataFrame:
    """A seeded review sample of a day's silver: ~1% of each state, at least five rows each."""
    feed = _feed(spark, data_dir)
    day = resolve_day(feed, run_date)
    rows = day_rows(feed, day)
    silver = refine.refine(rows, at=default_stamp(day))
    return sample.stratified_sample(silver, "state", 0.01, 5, seed)


# --------------------------------------------------------------------------- reference SQL

_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"


def _geo_class_sql(lon: str = "longitude", lat: str = "latitude") -> str:
    lon_v, lat_v = f"TRY_CAST({lon} AS DECIMAL(38, 18))", f"TRY_CAST({lat} AS DECIMAL(38, 18))"
    return f"""CASE WHEN {lon} IS NULL OR {lat} IS NULL OR {lon} = '' OR {lat} = '' THEN 'missing'
  WHEN NOT regexp_matches({lon}, {_DEC}) OR NOT regexp_matches({lat}, {_DEC}) THEN 'malformed'
  WHEN {lon_v} = 0 AND {lat_v} = 0 THEN 'zero'
  WHEN {lon_v} IS NULL OR {lat_v} IS NULL OR abs({lat_v}) > 90 OR abs({lon_v}) > 180 THEN 'out_of_range'
  ELSE 'valid' END"""


_TYPES = ("micro", "brewpub", "planning", "closed", "regional", "contract", "large", "proprietor", "nano", "bar")

GOLD_TYPE_PIVOT_SQL = "SELECT state, " + ", ".join(
    f"count(*) FILTER (WHERE brewery_type = '{t}') AS {t}" for t in _TYPES) + \
    ", count(*) FILTER (WHERE brewery_type NOT IN (" + ", ".join(f"'{t}'" for t in _TYPES) + \
    f")) AS other, count(*) AS total FROM ({silver_sql()}) s GROUP BY state"

CLEAN_TEXT_SQL = f"SELECT raw, {clean_sql('raw')} AS cleaned FROM (SELECT DISTINCT state AS raw FROM brewery_feed) d"

NORMALIZE_STATE_SQL = f"""SELECT raw, {key_sql('raw')} AS state_key, rows FROM (
  SELECT state AS raw, count(*) AS rows FROM brewery_feed GROUP BY state) d"""

DATE_PARTITION_PATH_SQL = """SELECT snapshot_date, strftime(snapshot_date, '%Y/%m/%d') AS date_path, count(*) AS records
FROM brewery_feed GROUP BY snapshot_date"""

GEO_VALIDITY_SQL = f"""SELECT snapshot_date, geo_class, count(*) AS rows FROM (
  SELECT snapshot_date, {_geo_class_sql()} AS geo_class FROM brewery_feed) g GROUP BY snapshot_date, geo_class"""

GEO_GRID_COUNTS_SQL = f"""SELECT CAST(floor(TRY_CAST(latitude AS DECIMAL(38, 18))) AS INTEGER) AS cell_lat,
  CAST(floor(TRY_CAST(longitude AS DECIMAL(38, 18))) AS INTEGER) AS cell_lon,
  count(DISTINCT CASE WHEN id <> '' THEN id END) AS breweries, count(*) AS rows
FROM brewery_feed WHERE snapshot_date = {LATEST_DAY} AND {_geo_class_sql()} = 'valid'
GROUP BY 1, 2"""

POSTAL_CODE_FORMAT_SQL = """SELECT country, shape, count(*) AS rows, count(DISTINCT CASE WHEN id <> '' THEN id END) AS distinct_ids
FROM (SELECT country, id, regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape
      FROM brewery_feed) p GROUP BY country, shape"""

PHONE_NORMALIZE_SQL = """SELECT phone, digits, coalesce(length(digits) = 10, false) AS ten_digits, rows FROM (
  SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, count(*) AS rows FROM brewery_feed GROUP BY phone) p"""

WEBSITE_HOSTS_SQL = f"""SELECT host, count(DISTINCT CASE WHEN id <> '' THEN id END) AS breweries, count(*) AS rows FROM (
  SELECT id, regexp_replace(lower(regexp_extract(regexp_replace(website_url, '^(?i)https?://', ''), '^[^/?#:]*', 0)),
                            '^www\\.', '') AS host
  FROM brewery_feed WHERE snapshot_date = {LATEST_DAY} AND website_url <> '') w GROUP BY host"""

STATE_VARIANTS_SQL = f"""WITH k AS (SELECT state, country, {key_sql('state')} AS state_key FROM brewery_feed WHERE state IS NOT NULL),
v AS (SELECT state_key, state, count(*) AS n FROM k GROUP BY state_key, state)
SELECT a.state_key, a.variants, a.rows, t.top_variant, a.countries FROM (
  SELECT state_key, count(DISTINCT state) AS variants, count(*) AS rows, count(DISTINCT country) AS countries
  FROM k GROUP BY state_key) a
JOIN (SELECT state_key, arg_min(state, (-n, state)) AS top_variant FROM v GROUP BY state_key) t USING (state_key)"""

TYPE_VOCABULARY_SQL = """SELECT brewery_type, folded, rows,
  coalesce(folded = brewery_type AND folded IN ('micro', 'brewpub', 'planning', 'closed', 'regional', 'contract',
                                                'large', 'proprietor', 'nano', 'bar'), false) AS canonical
FROM (SELECT brewery_type, regexp_replace(lower(brewery_type), '^\\s+|\\s+$', '', 'g') AS folded, count(*) AS rows
      FROM brewery_feed GROUP BY brewery_type) t"""

EXACT_DUPLICATE_ROWS_SQL = """SELECT *, count(*) AS copies FROM brewery_feed GROUP BY ALL HAVING count(*) > 1"""

SNAPSHOT_ROW_COUNTS_SQL = f"""SELECT snapshot_date, count(*) AS raw_rows,
  count(DISTINCT CASE WHEN id <> '' THEN id END) AS distinct_ids, count(DISTINCT page) AS pages,
  count(*) FILTER (WHERE CAST(landed_at AS DATE) > snapshot_date) AS late_rows,
  count(*) FILTER (WHERE {key_sql('state')} <> '' AND id <> '' AND brewery_type <> '') AS silver_rows,
  count(*) - count(*) FILTER (WHERE {key_sql('state')} <> '' AND id <> '' AND brewery_type <> '') AS rejected_rows
FROM brewery_feed GROUP BY snapshot_date"""

BREWERY_LIFESPAN_SQL = """SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_present,
  CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 - count(DISTINCT snapshot_date) AS INTEGER) AS gaps,
  count(*) AS rows
FROM brewery_feed WHERE id <> '' GROUP BY id"""

LATE_LANDED_PAGES_SQL = """SELECT snapshot_date, page, landed_at,
  CAST(floor(epoch_us(landed_at) / 60000000.0 - epoch_us(CAST(snapshot_date + 1 AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) AS minutes_late,
  count(*) AS records
FROM brewery_feed WHERE CAST(landed_at AS DATE) > snapshot_date GROUP BY snapshot_date, page, landed_at"""

FETCH_RETRY_SUMMARY_SQL = """SELECT snapshot_date, count(*) AS requests, count(DISTINCT page) AS pages,
  count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
  count(*) FILTER (WHERE http_status = 429) AS status_429,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS status_5xx,
  count(DISTINCT page) FILTER (WHERE attempt > 1) AS pages_retried,
  count(DISTINCT page) - count(DISTINCT page) FILTER (WHERE http_status = 200) AS pages_without_success,
  CAST(sum(record_count) FILTER (WHERE http_status = 200) AS BIGINT) AS records_served
FROM fetch_log GROUP BY snapshot_date"""

FETCH_COMPLETENESS_SQL = """WITH days AS (SELECT DISTINCT snapshot_date FROM brewery_feed),
served AS (SELECT snapshot_date, page, arg_max(record_count, requested_at) AS served
           FROM fetch_log WHERE http_status = 200 GROUP BY snapshot_date, page),
landings AS (SELECT snapshot_date, page, landed_at, count(*) AS n FROM brewery_feed GROUP BY ALL),
landed AS (SELECT snapshot_date, page, arg_min(n, landed_at) AS landed FROM landings GROUP BY snapshot_date, page),
keys AS (SELECT snapshot_date, page FROM fetch_log WHERE snapshot_date IN (SELECT snapshot_date FROM days)
         UNION SELECT snapshot_date, page FROM landed)
SELECT k.snapshot_date, k.page, s.served, coalesce(l.landed, 0) AS landed,
  CASE WHEN s.served IS NULL THEN 'no_response' WHEN coalesce(l.landed, 0) = s.served THEN 'ok'
       WHEN coalesce(l.landed, 0) = 0 AND s.served > 0 THEN 'not_landed'
       WHEN coalesce(l.landed, 0) > 0 AND coalesce(l.landed, 0) < s.served THEN 'short' ELSE 'extra' END AS status
FROM keys k LEFT JOIN served s USING (snapshot_date, page) LEFT JOIN landed l USING (snapshot_date, page)"""

_PROFILE_WS = "'^[\\t\\n\\x0b\\x0c\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$'"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} = '') AS empty,
  count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, {_PROFILE_WS})) AS blank,
  count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_len,
  CAST(max(length({c})) AS INTEGER) AS max_len,
  count(*) FILTER (WHERE length({c}) <> strlen({c})) AS non_ascii
FROM brewery_feed"""
    for c in ("id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
              "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"))

KEY_CONFLICTS_SQL = "SELECT snapshot_date, id, rows, differing FROM (SELECT snapshot_date, id, count(*) AS rows, list_filter([" + ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END > 1 THEN '{c}' END"
    for c in sorted(("id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
                     "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"))
) + "], lambda x: x IS NOT NULL) AS differing FROM brewery_feed WHERE id <> '' GROUP BY snapshot_date, id HAVING count(*) > 1) k WHERE len(differing) > 0"

RUN_DURATION_ALARM_SQL = """SELECT *, date_diff('microsecond', started_at, ended_at) // 1000 AS duration_ms, ended_at > started_at + INTERVAL 60 MINUTE AS overrun
FROM (SELECT snapshot_date, min(requested_at) AS started_at,
        max(requested_at + to_milliseconds(CAST(coalesce(elapsed_ms, 0) AS BIGINT))) AS ended_at FROM fetch_log GROUP BY snapshot_date) d"""

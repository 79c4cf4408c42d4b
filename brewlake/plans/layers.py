"""Runnable jobs for the bronze, silver and gold layers of one snapshot day.

Each job takes a session and the folder holding the raw tables, plus keyword parameters:

* ``run_date`` - the snapshot day (default: the latest day in the table);
* ``at`` - the ingestion stamp (default: the end of the snapshot day, midnight UTC after it, so
  rerunning a day reproduces its tables exactly);
* ``lake_root`` - where tables are stored (default: a new folder under the shared root).

Jobs that publish a table return it read back from storage, so the answer is what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.contract import BREWERIES, GOLD_SCHEMA, RECORD_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from brewlake.functions.columns import stamp
from brewlake.functions.text import clean_text
from brewlake.operators import quality, refine, summary
from brewlake.plans.sql_common import (
    LATEST_DAY, RECORD_COLUMNS, SILVER_COLUMNS, clean_sql, key_sql, silver_sql, stamp_sql)
from brewlake.session import new_work_dir
from brewlake.sources import tables
from brewlake.sources.feed import FeedTables, as_date, day_rows, latest_day, read_snapshot


def default_stamp(day: dt.date) -> dt.datetime:
    """The close of a snapshot day (midnight UTC after it), the registered jobs' ingestion stamp."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 0))


def resolve_day(feed: DataFrame, run_date=None) -> dt.date:
    return as_date(run_date) if run_date is not None else latest_day(feed)


def silver_of_day(feed: DataFrame, day: dt.date, at: dt.datetime | None = None) -> DataFrame:
    """Silver rows of one day (repeats kept), stamped with ``at``."""
    return refine.refine(day_rows(feed, day), BREWERIES, at if at is not None else default_stamp(day))


def gold_of_day(feed: DataFrame, day: dt.date, at: dt.datetime | None = None) -> DataFrame:
    stamp_at = at if at is not None else default_stamp(day)
    return summary.summarize(refine.refine_rows(day_rows(feed, day)), BREWERIES, stamp_at)


def _lake(spark: SparkSession, lake_root: str | None, label: str) -> str:
    return lake_root.rstrip("/") if lake_root else new_work_dir(spark, label)


# --------------------------------------------------------------------------- silver


def silver_refine(spark: SparkSession, data_dir: str, run_date=None, at=None, lake_root=None) -> DataFrame:
    """Refine one snapshot day into silver and replace the state-partitioned silver table."""
    feed = FeedTables(spark, data_dir).feed()
    day = resolve_day(feed, run_date)
    silver = silver_of_day(feed, day, at)
    path = f"{_lake(spark, lake_root, 'silver_refine')}/silver"
    tables.replace_table(silver, path, BREWERIES.partition_by)
    return tables.read_table(spark, path, SILVER_SCHEMA)


def filter_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows (all days, all columns, state as given) whose cleaned state, id and type are present."""
    return refine.require_values(FeedTables(spark, data_dir).feed())


def project_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 silver contract columns of every raw row; a missing column is an error."""
    return refine.conform(FeedTables(spark, data_dir).feed(), SILVER_FIELDS)


def required_field_rejects(spark: SparkSession, data_dir: str, lake_root=None) -> DataFrame:
    """Rows the silver filter drops, with the failing fields, written to a quarantine table."""
    feed = FeedTables(spark, data_dir).feed()
    rejected = refine.rejects(feed).select("snapshot_date", "page", "id", "state", "brewery_type", "reasons")
    path = f"{_lake(spark, lake_root, 'rejects')}/quarantine_records"
    rejected.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(rejected.columns)


def stamp_ingestion(spark: SparkSession, data_dir: str, run_date=None, at=None) -> DataFrame:
    """One day's raw rows, unchanged, plus one ingestion stamp on every row: ``at``, or the start of the run."""
    feed = FeedTables(spark, data_dir).feed()
    day = resolve_day(feed, run_date)
    return stamp(day_rows(feed, day), at)


def scan_daily_snapshot(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Exactly one snapshot day of the parsed feed; a day without rows is an error."""
    feed = FeedTables(spark, data_dir).feed()
    return read_snapshot(feed, resolve_day(feed, run_date))


def recover_missing_state(spark: SparkSession, data_dir: str, lake_root=None) -> DataFrame:
    """Records that silver drops for a missing state only, with the state that ``state_province`` gives.

    The other dropped records stay in the quarantine table, with their reasons.
    """
    feed = FeedTables(spark, data_dir).feed()
    dropped = refine.rejects(feed)
    other = F.upper(clean_text("state_province"))
    found = (F.col("reasons") == F.array(F.lit("state"))) & F.coalesce(other != "", F.lit(False))
    path = f"{_lake(spark, lake_root, 'recovered')}/quarantine_records"
    rest = dropped.where(~found).select("snapshot_date", "page", "id", "state", "brewery_type", "reasons")
    rest.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return dropped.where(found).select("snapshot_date", "page", *[f for f in SILVER_FIELDS if f != "state"], other.alias("state"))


# --------------------------------------------------------------------------- gold


def gold_summary(spark: SparkSession, data_dir: str, run_date=None, at=None, lake_root=None) -> DataFrame:
    """The published answer: a day's silver rows per (state, brewery_type), gated, then stored.

    Gold is computed once and cached between the gate and the write; the gate's verdicts are the
    only rows collected.  A failing gate raises and leaves the stored gold table unchanged.
    """
    feed = FeedTables(spark, data_dir).feed()
    day = resolve_day(feed, run_date)
    silver = refine.refine_rows(day_rows(feed, day))
    gold = summary.summarize(silver, BREWERIES, at if at is not None else default_stamp(day)).persist()
    try:
        quality.enforce("gold", quality.evaluate(quality.gold_checks(gold)))
        path = f"{_lake(spark, lake_root, 'gold_summary')}/gold"
        tables.overwrite_rows(gold, path, GOLD_SCHEMA)
    finally:
        gold.unpersist()
    return tables.read_table(spark, path, GOLD_SCHEMA)


def gold_preview(spark: SparkSession, data_dir: str, run_date=None, at=None, n: int = 50) -> DataFrame:
    """Up to ``n`` gold rows of a day in ascending (state, brewery_type) order, for reading."""
    feed = FeedTables(spark, data_dir).feed()
    day = resolve_day(feed, run_date)
    return summary.preview(gold_of_day(feed, day, at), n, ("state", "brewery_type"))


def cast_count_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw brewery_type as INT; a count beyond the INT range fails the job."""
    from brewlake.functions.columns import to_int_checked

    counts = summary.count_by(FeedTables(spark, data_dir).feed(), ("brewery_type",), "n")
    return counts.select("brewery_type", to_int_checked("n").alias("n"))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (snapshot_date, state, brewery_type) as given; NULL is a group of its own."""
    return summary.count_by(FeedTables(spark, data_dir).feed(), ("snapshot_date", "state", "brewery_type"), "n")


def type_share_per_state(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Each brewery type's share of its state's silver rows on a day."""
    feed = FeedTables(spark, data_dir).feed()
    return summary.type_shares(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))))


def state_type_rollup(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """A day's gold counts with a subtotal per state and one grand total."""
    feed = FeedTables(spark, data_dir).feed()
    return summary.state_type_rollup(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))))


def top_cities_per_state(spark: SparkSession, data_dir: str, run_date=None, n: int = 5) -> DataFrame:
    """The cities with the most distinct breweries in each state on a day."""
    feed = FeedTables(spark, data_dir).feed()
    return summary.top_cities(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))), n)


def state_partition_skew(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """How a day's silver rows spread over state partitions, exposing the hot state."""
    feed = FeedTables(spark, data_dir).feed()
    return summary.partition_skew(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))))


def name_token_counts(spark: SparkSession, data_dir: str, run_date=None, n: int = 20) -> DataFrame:
    """The most frequent words in brewery names for each brewery type on a day."""
    feed = FeedTables(spark, data_dir).feed()
    return summary.name_tokens(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))), n)


# --------------------------------------------------------------------------- checks and gates


def check_not_empty(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Whether a snapshot day has any record (an absent day fails; it is not an error)."""
    feed = FeedTables(spark, data_dir).feed()
    return quality.check_not_empty(day_rows(feed, resolve_day(feed, run_date)))


def check_unique_key(spark: SparkSession, data_dir: str, run_date=None, keys=("id",)) -> DataFrame:
    """Whether ``keys`` is unique within a snapshot day (NULL keys are equal to each other)."""
    feed = FeedTables(spark, data_dir).feed()
    return quality.check_unique_key(day_rows(feed, resolve_day(feed, run_date)), keys)


def check_no_nulls(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Whether gold's keys and count are free of NULL (and of NaN in float columns)."""
    feed = FeedTables(spark, data_dir).feed()
    gold = gold_of_day(feed, resolve_day(feed, run_date))
    return quality.check_no_nulls(gold, ["state", "brewery_type", "brewery_quantity"])


def silver_gate(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """not_empty and unique id over a day's silver rows."""
    feed = FeedTables(spark, data_dir).feed()
    return quality.silver_checks(refine.refine_rows(day_rows(feed, resolve_day(feed, run_date))))


def gold_gate(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """not_empty on silver, unique (state, brewery_type) and no NULL key or count on gold."""
    feed = FeedTables(spark, data_dir).feed()
    day = resolve_day(feed, run_date)
    silver = refine.refine_rows(day_rows(feed, day))
    gold = summary.summarize(silver, BREWERIES, default_stamp(day))
    return quality.gold_checks(gold, silver)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(snapshot_date, id) pairs carried by more than one row, with how many."""
    return quality.duplicate_keys(FeedTables(spark, data_dir).feed(), ("snapshot_date", "id"))


def null_nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per record field per snapshot day, in one pass (text, so no NaN test applies)."""
    feed = FeedTables(spark, data_dir).feed()
    per_day = feed.groupBy("snapshot_date").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RECORD_FIELDS])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
                                for c in RECORD_FIELDS]))
    return per_day.select("snapshot_date", pairs.alias("p")).select("snapshot_date", "p.column_name", "p.nulls")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the raw tables as views; the tests
# compare each job with its statement.


SILVER_REFINE_SQL = f"SELECT *, {stamp_sql()} AS dt_ingestion FROM ({silver_sql()})"

GOLD_SQL = f"""SELECT state, brewery_type, CAST(count(*) AS INTEGER) AS brewery_quantity,
  {stamp_sql()} AS dt_ingestion
FROM ({silver_sql()}) s GROUP BY state, brewery_type"""

GOLD_PREVIEW_SQL = f"SELECT * FROM ({GOLD_SQL}) g ORDER BY state, brewery_type LIMIT 50"

FILTER_REQUIRED_KEYS_SQL = f"""SELECT * FROM brewery_feed
WHERE {clean_sql('state')} <> '' AND id <> '' AND brewery_type <> ''"""

PROJECT_CONTRACT_SQL = f"SELECT {SILVER_COLUMNS}, state FROM brewery_feed"

REQUIRED_FIELD_REJECTS_SQL = f"""SELECT snapshot_date, page, id, state, brewery_type, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN coalesce({clean_sql('state')}, '') = '' THEN 'state' END,
      CASE WHEN coalesce(id, '') = '' THEN 'id' END,
      CASE WHEN coalesce(brewery_type, '') = '' THEN 'brewery_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM brewery_feed) r WHERE len(reasons) > 0"""

STAMP_INGESTION_SQL = f"SELECT *, {stamp_sql()} AS dt_ingestion FROM brewery_feed WHERE snapshot_date = {LATEST_DAY}"

SCAN_DAILY_SNAPSHOT_SQL = f"SELECT * FROM brewery_feed WHERE snapshot_date = {LATEST_DAY}"

CAST_COUNT_INT_SQL = "SELECT brewery_type, CAST(count(*) AS INTEGER) AS n FROM brewery_feed GROUP BY brewery_type"

COUNT_BY_GROUP_SQL = """SELECT snapshot_date, state, brewery_type, count(*) AS n FROM brewery_feed
GROUP BY snapshot_date, state, brewery_type"""

TYPE_SHARE_PER_STATE_SQL = f"""SELECT state, brewery_type, quantity, state_total,
  CAST(quantity AS DOUBLE) / state_total AS share FROM (
  SELECT state, brewery_type, count(*) AS quantity, sum(count(*)) OVER (PARTITION BY state) AS state_total
  FROM ({silver_sql()}) s GROUP BY state, brewery_type) t"""

STATE_TYPE_ROLLUP_SQL = f"""SELECT CASE GROUPING(state, brewery_type) WHEN 0 THEN 'pair' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  state, brewery_type, count(*) AS quantity
FROM ({silver_sql()}) s GROUP BY ROLLUP (state, brewery_type)"""

TOP_CITIES_PER_STATE_SQL = f"""SELECT state, CAST(rank AS INTEGER) AS rank, city, breweries FROM (
  SELECT state, city, breweries,
    row_number() OVER (PARTITION BY state ORDER BY breweries DESC, city COLLATE "binary" ASC) AS rank
  FROM (SELECT state, city, count(DISTINCT id) AS breweries FROM ({silver_sql()}) s
        WHERE city IS NOT NULL GROUP BY state, city) c) r WHERE rank <= 5"""

STATE_PARTITION_SKEW_SQL = f"""SELECT state, rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share,
  CAST(row_number() OVER (ORDER BY rows DESC, state ASC) AS INTEGER) AS rank
FROM (SELECT state, count(*) AS rows FROM ({silver_sql()}) s GROUP BY state) t"""

NAME_TOKEN_COUNTS_SQL = f"""SELECT brewery_type, CAST(rank AS INTEGER) AS rank, token, names FROM (
  SELECT brewery_type, token, names,
    row_number() OVER (PARTITION BY brewery_type ORDER BY names DESC, token ASC) AS rank
  FROM (SELECT brewery_type, token, count(*) AS names FROM (
          SELECT DISTINCT brewery_type, id, name,
            unnest(list_distinct(regexp_extract_all(lower(name), '[\\pL\\pN]+'))) AS token
          FROM (SELECT DISTINCT id, brewery_type, name FROM ({silver_sql()}) s WHERE name IS NOT NULL) d) x
        GROUP BY brewery_type, token) c) r WHERE rank <= 20"""

CHECK_NOT_EMPTY_SQL = f"""SELECT 'not_empty' AS check_name, count(*) > 0 AS passed,
  CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations
FROM brewery_feed WHERE snapshot_date = {LATEST_DAY}"""

CHECK_UNIQUE_KEY_SQL = f"""SELECT 'unique_key' AS check_name, count(*) = 0 AS passed, count(*) AS violations FROM (
  SELECT id FROM brewery_feed WHERE snapshot_date = {LATEST_DAY} GROUP BY id HAVING count(*) > 1) d"""

_GOLD_NO_NULLS = f"""SELECT 'no_nulls' AS check_name,
  sum(CAST(state IS NULL AS INT) + CAST(brewery_type IS NULL AS INT) + CAST(brewery_quantity IS NULL AS INT)) AS v
  FROM ({GOLD_SQL}) g"""

CHECK_NO_NULLS_SQL = f"""SELECT check_name, coalesce(v, 0) = 0 AS passed, CAST(coalesce(v, 0) AS BIGINT) AS violations
FROM ({_GOLD_NO_NULLS}) n"""

SILVER_GATE_SQL = f"""SELECT 'not_empty' AS check_name, count(*) > 0 AS passed,
  CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations FROM ({silver_sql()}) s
UNION ALL
SELECT 'unique_key', count(*) = 0, count(*) FROM (
  SELECT id FROM ({silver_sql()}) s GROUP BY id HAVING count(*) > 1) d"""

GOLD_GATE_SQL = f"""SELECT 'not_empty' AS check_name, count(*) > 0 AS passed,
  CAST(CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS violations FROM ({silver_sql()}) s
UNION ALL
SELECT 'unique_key', count(*) = 0, count(*) FROM (
  SELECT state, brewery_type FROM ({GOLD_SQL}) g GROUP BY state, brewery_type HAVING count(*) > 1) d
UNION ALL
SELECT check_name, coalesce(v, 0) = 0, CAST(coalesce(v, 0) AS BIGINT) FROM ({_GOLD_NO_NULLS}) n"""

DUPLICATE_KEYS_SQL = """SELECT snapshot_date, id, count(*) AS quantity FROM brewery_feed
GROUP BY snapshot_date, id HAVING count(*) > 1"""

NULL_NAN_COUNTS_SQL = "SELECT snapshot_date, column_name, nulls FROM (" + " UNION ALL ".join(
    f"SELECT snapshot_date, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM brewery_feed GROUP BY snapshot_date"
    for c in RECORD_COLUMNS.split(", ")) + ") u"

RECOVER_MISSING_STATE_SQL = f"""SELECT snapshot_date, page, {SILVER_COLUMNS}, {key_sql('state_province')} AS state FROM brewery_feed
WHERE coalesce({key_sql('state')}, '') = '' AND {key_sql('state_province')} <> '' AND id <> '' AND brewery_type <> ''"""

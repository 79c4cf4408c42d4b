"""The daily medallion refresh and the jobs that store, replace and rebuild tables.

Storage under a lake root::

    bronze/YYYY/MM/DD/page_<n>.json   landed page files, one folder per snapshot day
    quarantine_pages/                 page files that are not a JSON array of objects
    silver/                           refined rows by state, one version for each run
    gold/                             summary rows, one version for each run that passes every gate

A failed gate ends the run: later checks are not evaluated and later layers keep their stored
contents.  Gates run on the data about to be published, and only their verdict rows reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.contract import BREWERIES, GOLD_SCHEMA, RECORD_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from brewlake.functions.columns import stamp, to_int_checked
from brewlake.operators import quality, refine, summary
from brewlake.plans.bronze import _CONTRACT_LIST, _is_valid_sql, write_quarantine
from brewlake.plans.layers import GOLD_SQL, SILVER_REFINE_SQL, default_stamp, gold_of_day, silver_of_day
from brewlake.plans.sql_common import LATEST_DAY, RECORD_COLUMNS, key_sql, silver_sql, stamp_sql
from brewlake.session import HadoopFs, new_work_dir, shared_root
from brewlake.sources import json_pages as jp
from brewlake.sources import archive, tables
from brewlake.sources.feed import FeedTables, as_date, day_rows, latest_day
from brewlake.sources.landing import RunInterrupted, day_folder, land_pages, read_day_files
from brewlake.sources.versions import VersionedTable

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("violations", T.LongType(), False),
])

#: Where a run can be stopped on purpose; "storing" is after a table's rows are written and before they are its current ones.
STEPS = ("landing", "bronze", "storing silver", "silver", "storing gold")


def _root(spark: SparkSession, lake_root: str | None, label: str) -> str:
    return (lake_root or new_work_dir(spark, label)).rstrip("/")


# --------------------------------------------------------------------------- landing


def bronze_landing(spark: SparkSession, data_dir: str, lake_root=None) -> DataFrame:
    """Land the latest landing of every page of every day as page files in day folders."""
    root = _root(spark, lake_root, "bronze_landing")
    latest = jp.latest_landings(FeedTables(spark, data_dir).pages())
    return land_pages(spark, latest.select("snapshot_date", "page", "landed_at", "body"),
                      f"{root}/bronze", f"{root}/_reports/landing-{new_work_dir(spark, 'r')[-12:]}")


def bronze_archive(spark: SparkSession, data_dir: str, lake_root=None) -> DataFrame:
    """Land every day's page files, pack them into archives instead, and restore all of them: size and digest of each."""
    root = _root(spark, lake_root, "bronze_archive")
    run = f"{root}/_reports/{uuid.uuid4().hex[:12]}"
    latest = jp.latest_landings(FeedTables(spark, data_dir).pages()).select("snapshot_date", "page", "landed_at", "body")
    archive.land_and_archive(spark, latest, f"{root}/bronze", f"{root}/bronze_archive", f"{run}-landed")
    files = archive.restore_pages(spark, f"{root}/bronze_archive", f"{run}-restored", f"{run}-report")
    return files.select("snapshot_date", "page", "path", F.octet_length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("sha256"))


def land_json_dated(spark: SparkSession, data_dir: str, run_date=None, lake_root=None) -> DataFrame:
    """Write a day's records as indented JSON-array page files, then read the day folder back.

    Per page only rows of the page's latest landing are written; every field is written, NULLs
    included.  A page holds at most the source's page size of records, so building its body is
    bounded work for one task.
    """
    feed = FeedTables(spark, data_dir).feed()
    day = as_date(run_date) if run_date is not None else latest_day(feed)
    rows = day_rows(feed, day)
    latest = rows.groupBy("page").agg(F.max("landed_at").alias("latest_at"))
    chosen = rows.join(latest, (rows["page"] == latest["page"]) & (rows["landed_at"] == latest["latest_at"]),
                       "left_semi")
    record = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    pages = chosen.groupBy("snapshot_date", "page").agg(
        F.to_json(F.collect_list(record), {"ignoreNullFields": "false", "pretty": "true"}).alias("body"),
        F.max("landed_at").alias("landed_at"))
    root = _root(spark, lake_root, "land_json_dated")
    land_pages(spark, pages, f"{root}/bronze", f"{root}/_reports/{new_work_dir(spark, 'landing')[-12:]}")
    files = read_day_files(spark, f"{root}/bronze", day)
    return jp.explode_records(files, RECORD_FIELDS, keep=("page",), fail_fast=True)


# --------------------------------------------------------------------------- table storage


def replace_partitioned_table(spark: SparkSession, data_dir: str, day_a=None, day_b=None,
                              lake_root=None) -> DataFrame:
    """Write day A's silver partitioned by state, replace it with day B's, and read it back."""
    feed = FeedTables(spark, data_dir).feed()
    a = as_date(day_a) if day_a else feed.agg(F.min("snapshot_date")).first()[0]
    b = as_date(day_b) if day_b else latest_day(feed)
    path = f"{_root(spark, lake_root, 'replace_partitioned')}/silver"
    tables.replace_table(silver_of_day(feed, a), path, BREWERIES.partition_by)
    tables.replace_table(silver_of_day(feed, b), path, BREWERIES.partition_by)
    return tables.read_table(spark, path, SILVER_SCHEMA)


def overwrite_table(spark: SparkSession, data_dir: str, day_a=None, day_b=None, lake_root=None) -> DataFrame:
    """Write day A's gold, overwrite it with day B's (schema checked first), and read it back."""
    feed = FeedTables(spark, data_dir).feed()
    a = as_date(day_a) if day_a else feed.agg(F.min("snapshot_date")).first()[0]
    b = as_date(day_b) if day_b else latest_day(feed)
    path = f"{_root(spark, lake_root, 'overwrite_table')}/gold"
    tables.overwrite_rows(gold_of_day(feed, a), path, GOLD_SCHEMA)
    tables.overwrite_rows(gold_of_day(feed, b), path, GOLD_SCHEMA)
    return tables.read_table(spark, path, GOLD_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, states=("CALVERA", "DISTRICT 9"), lake_root=None) -> DataFrame:
    """Store the latest day's silver partitioned by state, then read chosen states back."""
    feed = FeedTables(spark, data_dir).feed()
    path = f"{_root(spark, lake_root, 'read_table')}/silver"
    tables.replace_table(silver_of_day(feed, latest_day(feed)), path, BREWERIES.partition_by)
    return tables.read_table(spark, path, SILVER_SCHEMA, {"state": states} if states else None)


def replace_named_table(spark: SparkSession, data_dir: str, day_a=None, day_b=None, lake_root=None, name=None) -> DataFrame:
    """Declare silver under a name with day A's rows, replace it by day B's with other columns, and read it by name."""
    feed = FeedTables(spark, data_dir).feed()
    a = as_date(day_a) if day_a else feed.agg(F.min("snapshot_date")).first()[0]
    b = as_date(day_b) if day_b else latest_day(feed)
    name = name or f"silver_{uuid.uuid4().hex[:12]}"
    tables.ensure_table(spark, name, SILVER_SCHEMA, f"{_root(spark, lake_root, 'replace_named')}/silver", BREWERIES.partition_by)
    tables.replace_named_table(silver_of_day(feed, a), name, BREWERIES.partition_by)
    tables.replace_named_table(silver_of_day(feed, b).drop("dt_ingestion").withColumn("snapshot_date", F.lit(b)), name,
                               BREWERIES.partition_by)
    return spark.table(name).select(*SILVER_FIELDS, "snapshot_date")


def table_create_if_absent(spark: SparkSession, data_dir: str, lake_root=None, name=None) -> DataFrame:
    """Declare the state-partitioned silver table, insert the latest day, declare it again, read it.

    The second declaration finds the table and does nothing, so the rows survive.  The table is
    registered in the session catalog under a name unique to this run.
    """
    feed = FeedTables(spark, data_dir).feed()
    path = f"{_root(spark, lake_root, 'table_create')}/silver"
    name = name or f"silver_{uuid.uuid4().hex[:12]}"
    tables.ensure_table(spark, name, SILVER_SCHEMA, path, BREWERIES.partition_by)
    table_order = spark.table(name).columns  # partition columns come last in the catalog
    silver_of_day(feed, latest_day(feed)).select(*table_order).write.insertInto(name)
    tables.ensure_table(spark, name, SILVER_SCHEMA, path, BREWERIES.partition_by)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[f.name for f in SILVER_SCHEMA.fields])


# --------------------------------------------------------------------------- the daily refresh


@dataclass
class LayerRun:
    """What a run did for one layer: its checks as (name, passed, violations), the rows it handled and the time it took."""

    layer: str
    checks: list[tuple[str, bool, int]] = field(default_factory=list)
    n_rows: int | None = None
    seconds: float | None = None

    @property
    def passed(self) -> bool:
        return all(passed for _, passed, _ in self.checks)


def silver_table(spark: SparkSession, lake_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{lake_root.rstrip('/')}/silver", SILVER_SCHEMA, BREWERIES.partition_by)


def gold_table(spark: SparkSession, lake_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{lake_root.rstrip('/')}/gold", GOLD_SCHEMA)


def _checks(report: DataFrame) -> list[tuple[str, bool, int]]:
    return [(r["check_name"], bool(r["passed"]), int(r["violations"])) for r in report.collect()]


def run_layers(spark: SparkSession, pages: DataFrame, lake_root: str, day: dt.date,
               at: dt.datetime | None = None, stop_after: str | None = None) -> list[LayerRun]:
    """Run one day end to end from raw page files; returns what was done for each layer until a gate failed.

    ``stop_after``, one of ``STEPS``, stops the run on purpose there, to rehearse restarts; a rerun with the same arguments completes
    the day.
    """
    at = at if at is not None else default_stamp(day)
    root = lake_root.rstrip("/")
    silver_store, gold_store = silver_table(spark, root), gold_table(spark, root)
    runs = []

    def stop(step: str) -> None:
        if stop_after == step:
            raise RunInterrupted(f"stopped after {step}")

    def done(layer: str, checks: list, n_rows: int, since: float) -> bool:
        runs.append(LayerRun(layer, checks, n_rows, time.monotonic() - since))
        return runs[-1].passed

    started = time.monotonic()
    latest = jp.latest_landings(day_rows(pages, day))
    bad = write_quarantine(spark, latest, root).where(F.col("snapshot_date") == F.lit(day)).select("page")
    land_pages(spark, latest.select("snapshot_date", "page", "landed_at", "body"), f"{root}/bronze",
               f"{root}/_reports/{new_work_dir(spark, 'landing')[-12:]}", stop_before_publish=stop_after == "landing", days=[day])
    files = read_day_files(spark, f"{root}/bronze", day).join(bad, "page", "left_anti")  # bodies were checked for the quarantine
    n_records, fields = jp.page_contents(files).agg(
        F.coalesce(F.sum("n_records"), F.lit(0)), F.array_distinct(F.flatten(F.collect_set("fields")))).first()
    keys = spark.createDataFrame([(f,) for f in fields], "field string")
    checks = [("not_empty", n_records > 0, int(n_records == 0)), *_checks(quality.required_columns_from_keys(keys, SILVER_FIELDS))]
    if not done("bronze", checks, n_records, started):
        return runs
    stop("bronze")

    started = time.monotonic()
    records = jp.explode_records(files, RECORD_FIELDS, keep=("page",))
    written = Observation()
    folder = silver_store.write(refine.refine(records, BREWERIES, at).observe(written, F.count(F.lit(1)).alias("n_rows")))
    stop("storing silver")
    silver_store.switch(folder, day)
    stop("silver")
    silver = silver_store.read()
    if not done("silver", _checks(quality.silver_checks(silver)), written.get["n_rows"], started):
        return runs

    started = time.monotonic()
    gold = summary.summarize(silver.drop("dt_ingestion"), BREWERIES, at).persist()
    try:
        if done("gold", _checks(quality.gold_checks(gold, silver)), gold.count(), started):
            folder = gold_store.write(gold)
            stop("storing gold")
            gold_store.switch(folder, day)
            runs[-1].seconds = time.monotonic() - started
    finally:
        gold.unpersist()
    return runs


def refresh_day(spark: SparkSession, pages: DataFrame, lake_root: str, day: dt.date,
                at: dt.datetime | None = None, stop_after: str | None = None) -> list[tuple]:
    """Runs one day; returns layer, name, outcome and violations of every check evaluated."""
    return [(run.layer, *check) for run in run_layers(spark, pages, lake_root, day, at, stop_after) for check in run.checks]


def medallion_refresh(spark: SparkSession, data_dir: str, run_date=None, at=None, lake_root=None) -> DataFrame:
    """One day end to end from raw page files; one row per gate check evaluated."""
    pages = FeedTables(spark, data_dir).pages()
    day = as_date(run_date) if run_date is not None else latest_day(pages)
    verdicts = refresh_day(spark, pages, _root(spark, lake_root, "medallion"), day, at)
    return spark.createDataFrame(verdicts, REPORT_SCHEMA)


def stored_counts(spark: SparkSession, lake_root: str, day: dt.date) -> list[tuple]:
    """Files in the day folder, and rows of the stored silver and gold tables (0 when absent)."""
    fs = HadoopFs(spark, lake_root)
    files = [n for n in fs.list_names(day_folder(f"{lake_root}/bronze", day)) if n.endswith(".json")]
    return [("bronze_files", len(files)), ("silver", silver_table(spark, lake_root).read().count()),
            ("gold", gold_table(spark, lake_root).read().count())]


def stored_digests(spark: SparkSession, lake_root: str, day: dt.date) -> dict[str, int | None]:
    """A digest of the rows of each stored layer, whatever their order; None for a table without rows."""
    stored = {"bronze_files": read_day_files(spark, f"{lake_root}/bronze", day).select("page", "body"),
              "silver": silver_table(spark, lake_root).read(), "gold": gold_table(spark, lake_root).read()}
    return {layer: rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()[0] for layer, rows in stored.items()}


class RestartMismatchError(AssertionError):
    """A restarted refresh left different tables than an uninterrupted run."""


def refresh_restart(spark: SparkSession, data_dir: str, run_date=None, at=None, lake_root=None) -> DataFrame:
    """Stop a refresh at each step, restart it, and check it stores what one uninterrupted run does."""
    pages = FeedTables(spark, data_dir).pages()
    day = as_date(run_date) if run_date is not None else latest_day(pages)
    root = _root(spark, lake_root, "refresh_restart")
    refresh_day(spark, pages, f"{root}/uninterrupted", day, at)
    expected = stored_counts(spark, f"{root}/uninterrupted", day)
    digests = stored_digests(spark, f"{root}/uninterrupted", day)
    counts = expected
    for step in STEPS:
        lake = f"{root}/restart-{step.replace(' ', '-')}"
        try:
            refresh_day(spark, pages, lake, day, at, stop_after=step)
        except RunInterrupted:
            pass
        refresh_day(spark, pages, lake, day, at)
        counts = stored_counts(spark, lake, day)
        if counts != expected:
            raise RestartMismatchError(f"after a stop at {step}: {counts} != {expected}")
        found = stored_digests(spark, lake, day)
        if found != digests:
            raise RestartMismatchError(f"after a stop at {step}, other rows are stored: {found} != {digests}")
    return spark.createDataFrame(counts, "layer string, n_rows bigint")


def gold_version_restore(spark: SparkSession, data_dir: str, restore_day=dt.date(2026, 11, 25), lake_root=None) -> DataFrame:
    """Publish every day's gold as a version of one table, restore an earlier day's, and read all versions.

    All days are summarized in one pass; a version holds one day's rows.
    """
    feed = FeedTables(spark, data_dir).feed()
    root = _root(spark, lake_root, "gold_versions")
    days = [r[0] for r in feed.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    gold = refine.refine_rows(feed, keep=("snapshot_date",)).groupBy("snapshot_date", "state", "brewery_type").agg(F.count(F.lit(1)).alias("n"))
    work = new_work_dir(spark, "gold_by_day")
    gold.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(work)
    stored = spark.read.schema(gold.schema).parquet(work)
    table = gold_table(spark, root)
    for day in days:  # one publication for each day, as the daily run makes it
        rows = day_rows(stored, day).select("state", "brewery_type", to_int_checked("n").alias("brewery_quantity"))
        table.publish(stamp(rows, default_stamp(day)), day)
    if days:
        table.restore(table.version_of(as_date(restore_day)))
    return table.read_versions().select("version", "operation", "snapshot_date", "state", "brewery_type", "brewery_quantity")


# --------------------------------------------------------------------------- backfill and incremental gold


def backfill_refresh(spark: SparkSession, data_dir: str, at=None, lake_root=None, days=None) -> DataFrame:
    """Silver and gold for every snapshot day, each day from its own rows, in one pass.

    Gold is stored partitioned by snapshot day with dynamic partition overwrite, so rerunning a
    day replaces that day's partition only.  Gate verdicts for every day go to their own table; a
    day whose gold gate fails is reported and not published, and other days go on.
    """
    feed = FeedTables(spark, data_dir).feed()
    at = at if at is not None else default_stamp(latest_day(feed))
    if days is not None:  # rerun only these days; other days' partitions stay as stored
        feed = feed.filter(F.col("snapshot_date").isin([as_date(d) for d in days]))
    root = _root(spark, lake_root, "backfill")
    silver = refine.refine_rows(feed, keep=("snapshot_date",))
    verdicts = quality.daily_verdicts(feed, silver)
    verdicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("snapshot_date").parquet(f"{root}/gate_report")
    report = spark.read.parquet(f"{root}/gate_report")
    failed_days = report.filter((F.col("layer") == "gold") & ~F.col("passed")).select("snapshot_date").distinct()
    gold = silver.groupBy("snapshot_date", "state", "brewery_type").agg(F.count(F.lit(1)).alias("n"))
    gold = stamp(gold.select("snapshot_date", "state", "brewery_type", to_int_checked("n").alias("brewery_quantity")), at)
    publish = gold.join(failed_days, "snapshot_date", "left_anti")
    publish.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("snapshot_date").parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold").select(
        "snapshot_date", "state", "brewery_type", "brewery_quantity", "dt_ingestion")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate check for every snapshot day, in one report, without stopping at failures."""
    feed = FeedTables(spark, data_dir).feed()
    return quality.daily_verdicts(feed, refine.refine_rows(feed, keep=("snapshot_date",)))


def incremental_gold_refresh(spark: SparkSession, data_dir: str, prev_day=None, day=None,
                             lake_root=None) -> DataFrame:
    """Refresh gold for a new day by recomputing only the states whose silver rows changed.

    Gold is stored partitioned by state; the gold that an earlier refresh left in ``lake_root`` is
    built on, and has to be that of ``prev_day``.  One grouped count of both days' silver rows (14
    contract columns) tells which states differ.  Only their partitions are replaced, and emptied
    where a state is gone, so unchanged states keep their stored rows and stamp.
    """
    feed = FeedTables(spark, data_dir).feed()
    d = as_date(day) if day else latest_day(feed)
    p = as_date(prev_day) if prev_day else feed.filter(F.col("snapshot_date") < F.lit(d)).agg(
        F.max("snapshot_date")).first()[0]
    root = _root(spark, lake_root, "incremental_gold")
    path = f"{root}/gold_by_state"
    if not HadoopFs(spark, root).exists(path):
        tables.replace_table(gold_of_day(feed, p, default_stamp(p)), path, BREWERIES.partition_by)

    shared_root(spark)  # names the checkpoint folder of a local session
    is_new = F.col("snapshot_date") == F.lit(d)
    silver = refine.refine_rows(feed.filter(F.col("snapshot_date").isin(p, d)), keep=("snapshot_date",))
    rows = silver.groupBy(*SILVER_FIELDS).agg(F.sum(F.when(is_new, 1).otherwise(-1)).alias("more"), F.max(is_new).alias("present"))
    changed = (rows.groupBy("state").agg(F.max(F.col("more") != 0).alias("changed"), F.max("present").alias("present"))
               .filter("changed").select("state", "present").checkpoint())
    fresh = gold_of_day(feed, d, default_stamp(d)).join(changed, "state", "left_semi")
    (fresh.hint("rebalance", "state").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("state").parquet(path))
    gone = [r.state for r in changed.filter("not present").collect()]  # names of partitions
    tables.empty_partitions(spark, path, GOLD_SCHEMA, "state", gone)
    return tables.read_table(spark, path, GOLD_SCHEMA)


# --------------------------------------------------------------------------- reference SQL

BRONZE_LANDING_SQL = """SELECT snapshot_date, page,
  strftime(snapshot_date, '%Y/%m/%d') || '/page_' || CAST(page AS VARCHAR) || '.json' AS path,
  CAST(strlen(body) AS BIGINT) AS n_bytes, landed_at
FROM feed_pages QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY landed_at DESC) = 1"""

BRONZE_ARCHIVE_SQL = """SELECT snapshot_date, page,
  strftime(snapshot_date, '%Y/%m/%d') || '/page_' || CAST(page AS VARCHAR) || '.json' AS path,
  CAST(strlen(body) AS BIGINT) AS n_bytes, sha256(body) AS sha256
FROM feed_pages QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY landed_at DESC) = 1"""

LAND_JSON_DATED_SQL = f"""SELECT page, {RECORD_COLUMNS} FROM brewery_feed
WHERE snapshot_date = {LATEST_DAY}
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY page)"""

REPLACE_PARTITIONED_TABLE_SQL = SILVER_REFINE_SQL

REPLACE_NAMED_TABLE_SQL = f"SELECT * EXCLUDE (dt_ingestion), {LATEST_DAY} AS snapshot_date FROM ({SILVER_REFINE_SQL}) s"

OVERWRITE_TABLE_SQL = GOLD_SQL

TABLE_CREATE_IF_ABSENT_SQL = SILVER_REFINE_SQL

READ_TABLE_SQL = f"SELECT * FROM ({SILVER_REFINE_SQL}) s WHERE state IN ('CALVERA', 'DISTRICT 9')"

BACKFILL_REFRESH_SQL = f"""SELECT snapshot_date, state, brewery_type, CAST(count(*) AS INTEGER) AS brewery_quantity,
  {stamp_sql()} AS dt_ingestion
FROM ({silver_sql(None, ", snapshot_date")}) s GROUP BY snapshot_date, state, brewery_type"""

_SILVER_ALL = silver_sql(None, ", snapshot_date")

QUALITY_REPORT_SQL = f"""WITH days AS (SELECT DISTINCT snapshot_date FROM brewery_feed),
s AS ({_SILVER_ALL}),
sc AS (SELECT snapshot_date, count(*) AS n FROM s GROUP BY snapshot_date),
dup AS (SELECT snapshot_date, count(*) AS n FROM (SELECT snapshot_date, id FROM s GROUP BY ALL HAVING count(*) > 1) d
        GROUP BY snapshot_date),
checks AS (
  SELECT d.snapshot_date, 'bronze' AS layer, 'not_empty' AS check_name, 0 AS v FROM days d
  UNION ALL SELECT snapshot_date, 'bronze', 'required_columns', 0 FROM days
  UNION ALL SELECT d.snapshot_date, 'silver', 'not_empty', CASE WHEN coalesce(sc.n, 0) > 0 THEN 0 ELSE 1 END
    FROM days d LEFT JOIN sc USING (snapshot_date)
  UNION ALL SELECT d.snapshot_date, 'silver', 'unique_key', coalesce(dup.n, 0) FROM days d LEFT JOIN dup USING (snapshot_date)
  UNION ALL SELECT d.snapshot_date, 'gold', 'not_empty', CASE WHEN coalesce(sc.n, 0) > 0 THEN 0 ELSE 1 END
    FROM days d LEFT JOIN sc USING (snapshot_date)
  UNION ALL SELECT snapshot_date, 'gold', 'unique_key', 0 FROM days
  UNION ALL SELECT snapshot_date, 'gold', 'no_nulls', 0 FROM days)
SELECT snapshot_date, layer, check_name, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM checks"""

_PREV_DAY = "(SELECT max(snapshot_date) FROM brewery_feed WHERE snapshot_date < (SELECT max(snapshot_date) FROM brewery_feed))"

INCREMENTAL_GOLD_REFRESH_SQL = f"""WITH d AS ({silver_sql()}), p AS ({silver_sql(_PREV_DAY)}),
changed AS (SELECT DISTINCT state FROM ((SELECT * FROM d EXCEPT ALL SELECT * FROM p)
                                         UNION ALL (SELECT * FROM p EXCEPT ALL SELECT * FROM d)) x)
SELECT state, brewery_type, CAST(count(*) AS INTEGER) AS brewery_quantity,
  CASE WHEN state IN (SELECT state FROM changed) THEN {stamp_sql()} ELSE {stamp_sql(_PREV_DAY)} END AS dt_ingestion
FROM d GROUP BY state, brewery_type"""

# One day of page files (the latest day of feed_pages) taken through the three gates; each later
# layer's checks appear only when every check before it passed.
_DAY_GATES = f"""WITH latest AS (
    SELECT * FROM feed_pages WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_pages)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY landed_at DESC) = 1),
objs AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM latest WHERE {_is_valid_sql()}),
keys AS (SELECT DISTINCT unnest(json_keys(e)) AS field FROM objs),
bronze AS (
  SELECT 1 AS step, 'bronze' AS layer, 'not_empty' AS check_name,
    CASE WHEN (SELECT count(*) FROM objs) > 0 THEN 0 ELSE 1 END AS v
  UNION ALL
  SELECT 2, 'bronze', 'required_columns', (SELECT count(*) FROM (SELECT unnest({_CONTRACT_LIST}) AS f) c
                                           WHERE f NOT IN (SELECT field FROM keys))),
recs AS (SELECT json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.brewery_type') AS brewery_type,
           {key_sql("json_extract_string(e, '$.state')")} AS state FROM objs),
silver AS (SELECT * FROM recs WHERE state <> '' AND id <> '' AND brewery_type <> ''),
silver_checks AS (
  SELECT 3 AS step, 'silver' AS layer, 'not_empty' AS check_name,
    CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS v FROM silver
  UNION ALL
  SELECT 4, 'silver', 'unique_key', count(*) FROM (SELECT id FROM silver GROUP BY id HAVING count(*) > 1) d),
gold AS (SELECT state, brewery_type, count(*) AS q FROM silver GROUP BY state, brewery_type),
gold_checks AS (
  SELECT 5 AS step, 'gold' AS layer, 'not_empty' AS check_name,
    CASE WHEN (SELECT count(*) FROM silver) > 0 THEN 0 ELSE 1 END AS v
  UNION ALL
  SELECT 6, 'gold', 'unique_key', count(*) FROM (SELECT state, brewery_type FROM gold GROUP BY ALL HAVING count(*) > 1) d
  UNION ALL
  SELECT 7, 'gold', 'no_nulls', coalesce(sum(CAST(state IS NULL AS INT) + CAST(brewery_type IS NULL AS INT)
                                         + CAST(q IS NULL AS INT)), 0) FROM gold),
bronze_ok AS (SELECT bool_and(v = 0) AS ok FROM bronze),
silver_ok AS (SELECT bool_and(v = 0) AS ok FROM silver_checks),
gold_ok AS (SELECT bool_and(v = 0) AS ok FROM gold_checks)"""

MEDALLION_REFRESH_SQL = _DAY_GATES + """
SELECT layer, check_name, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM (
  SELECT * FROM bronze
  UNION ALL SELECT * FROM silver_checks WHERE (SELECT ok FROM bronze_ok)
  UNION ALL SELECT * FROM gold_checks WHERE (SELECT ok FROM bronze_ok) AND (SELECT ok FROM silver_ok)) c"""

REFRESH_RESTART_SQL = _DAY_GATES + """
SELECT 'bronze_files' AS layer, CAST(count(*) AS BIGINT) AS n_rows FROM latest
UNION ALL
SELECT 'silver', CAST(CASE WHEN (SELECT ok FROM bronze_ok) THEN (SELECT count(*) FROM silver) ELSE 0 END AS BIGINT)
UNION ALL
SELECT 'gold', CAST(CASE WHEN (SELECT ok FROM bronze_ok) AND (SELECT ok FROM silver_ok) AND (SELECT ok FROM gold_ok)
                         THEN (SELECT count(*) FROM gold) ELSE 0 END AS BIGINT)"""

GOLD_VERSION_RESTORE_SQL = f"""WITH gold AS (SELECT snapshot_date, state, brewery_type, CAST(count(*) AS INTEGER) AS brewery_quantity
  FROM ({_SILVER_ALL}) s GROUP BY ALL),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS version FROM (SELECT DISTINCT snapshot_date FROM brewery_feed) d)
SELECT version, 'publish' AS operation, snapshot_date, state, brewery_type, brewery_quantity FROM gold JOIN days USING (snapshot_date)
UNION ALL SELECT (SELECT max(version) + 1 FROM days), 'restore', * FROM gold WHERE snapshot_date = DATE '2026-11-25'"""

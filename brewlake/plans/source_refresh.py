"""Daily refreshes that begin at the paged endpoint, from its recorded answers.

A day's requests are the announced totals and the pages up to that many records. Each is answered by its first good
attempt. A day whose requests are not all answered, or whose pages run out, fails and leaves the published gold as it was;
the next day goes on. Bodies stay in Spark; the driver sees one row for each day.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.contract import GOLD_SCHEMA
from brewlake.plans.refresh import LayerRun, gold_table, run_layers, silver_table
from brewlake.session import new_work_dir
from brewlake.sources import json_pages as jp
from brewlake.sources.feed import read_table

MOST_ATTEMPTS = 4


def answered_requests(responses: DataFrame) -> DataFrame:
    """(snapshot_date, kind, page, body): the body of each request's first good attempt, NULL if it has none."""
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), "body", F.lit(',"end"]'))) == 2, F.lit(False))
    total = whole & F.col("body").rlike(r"^\s*\{") & F.get_json_object("body", "$.total").rlike(r"^[0-9]+\z")
    good = (F.col("http_status") == 200) & F.col("attempt").between(1, MOST_ATTEMPTS) & F.when(
        F.col("kind") == "meta", total).otherwise(jp.is_valid_body("body"))
    return responses.groupBy("snapshot_date", "kind", "page").agg(F.min_by("body", F.when(good, F.col("attempt"))).alias("body"))


def requested_pages(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that each day asks for, and one row for each day with ``reason``: why its fetch failed, or NULL."""
    metas = requests.where("kind = 'meta'").groupBy("snapshot_date").agg(
        F.sum(F.get_json_object("body", "$.total").cast("long")).alias("total"), F.count_if(F.col("body").isNull()).alias("silent"))
    pages = requests.where("kind = 'page'").withColumn("n", F.json_array_length("body"))
    earlier = Window.partitionBy("snapshot_date").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # Only numbers go through the window; bodies are joined to the pages it picks.
    sizes = pages.select("snapshot_date", "page", "n").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    wanted = sizes.join(metas, "snapshot_date").where("before < total")
    arrived = wanted.groupBy("snapshot_date").agg(F.sum("n").alias("arrived"), F.count_if(F.col("n").isNull()).alias("missing"))
    days = requests.select("snapshot_date").distinct().join(metas, "snapshot_date", "left").join(arrived, "snapshot_date", "left")
    reason = (F.when(F.col("silent").isNull(), "no total was asked for").when(F.col("silent") > 0, "a total was not answered")
              .when(F.col("missing") > 0, "a page was not answered")
              .when(F.coalesce("arrived", F.lit(0)) < F.col("total"), "the pages ended before the announced total"))
    return (pages.join(wanted.select("snapshot_date", "page"), ["snapshot_date", "page"], "left_semi")
            .select("snapshot_date", F.col("page").cast("int").alias("page"), "body"), days.select("snapshot_date", reason.alias("reason")))


RUN_LOG = ("run_date date, layer string, status string, n_rows long, failed_checks array<string>, duration_ms long, reason string, "
           "logged_at timestamp")


def log_rows(day: dt.date, fetch_failure: str | None, runs: list[LayerRun], seconds: float) -> list[tuple]:
    """A row for each layer of a run, with why it failed; layers after a failed one weren't run."""
    now = dt.datetime.now(dt.timezone.utc)
    if fetch_failure:
        rows = [(day, "bronze", "failed", None, ["fetch"], int(seconds * 1000), fetch_failure, now)]
    else:
        rows = []
        for run in runs:
            failed = sorted(name for name, passed, _ in run.checks if not passed)
            rows.append((day, run.layer, "failed" if failed else "passed", run.n_rows, failed, int(run.seconds * 1000),
                         f"failed checks: {', '.join(f'{run.layer} {name}' for name in failed)}" if failed else None, now))
    return rows + [(day, layer, "not_run", None, [], None, None, now) for layer in ("bronze", "silver", "gold")[len(rows):]]


def refresh_from_source(spark: SparkSession, responses: DataFrame, lake_root: str, silver_name: str,
                        gold_name: str) -> list[tuple[dt.date, str | None]]:
    """Runs every day in order, from fetched pages to published gold; returns why each failed, or None.

    The silver and gold tables are declared under their names if they are absent. Every run, also a failed one, adds three rows to the
    log in ``run_log``.
    """
    stores = {silver_name: silver_table(spark, lake_root), gold_name: gold_table(spark, lake_root)}
    for name, store in stores.items():
        store.show_as(name)
    stored = new_work_dir(spark, "answers")
    answered_requests(responses).write.parquet(stored)
    pages, days = requested_pages(spark.read.parquet(stored))
    outcome = []
    for day, failure in sorted(tuple(r) for r in days.collect()):
        started, runs = time.monotonic(), []
        if failure is None:
            at = dt.datetime.combine(day, dt.time(0, 0))
            landed = pages.select("*", F.lit(at).alias("landed_at"), F.format_string("page_%d.json", "page").alias("file_name"))
            runs = run_layers(spark, landed, lake_root, day, at)
        rows = log_rows(day, failure, runs, time.monotonic() - started)
        spark.createDataFrame(rows, RUN_LOG).coalesce(1).write.mode("append").parquet(f"{lake_root}/run_log")
        reason = next((r[6] for r in rows if r[6]), None)
        if reason:
            logging.getLogger(__name__).warning("refresh of %s: %s", day, reason)
        outcome.append((day, reason))
        for name, store in stores.items():
            store.show_as(name)
    return outcome


def source_daily_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None, silver_name: str | None = None,
                         gold_name: str | None = None) -> DataFrame:
    """Gold as published after running all recorded days from the paged endpoint."""
    run = uuid.uuid4().hex[:12]
    gold_name = gold_name or f"gold_{run}"
    refresh_from_source(spark, read_table(spark, f"{data_dir}/api_responses.parquet"), lake_root or new_work_dir(spark, "source_refresh"),
                        silver_name or f"silver_{run}", gold_name)
    return spark.table(gold_name).select(*GOLD_SCHEMA.names)


def read_run_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """The latest run of each day in the stored log: outcome, rows, failed checks and time of each layer."""
    log = spark.read.schema(RUN_LOG).parquet(f"{lake_root}/run_log")
    latest = log.groupBy("run_date", "layer").agg(F.max_by(F.struct("status", "n_rows", "failed_checks", "duration_ms"), "logged_at").alias("r"))
    return latest.select("run_date", "layer", "r.*")


def refresh_run_log(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run all recorded days from the paged endpoint and read the log that the runs leave."""
    root = lake_root or new_work_dir(spark, "source_refresh")
    source_daily_refresh(spark, data_dir, root)
    return read_run_log(spark, root)

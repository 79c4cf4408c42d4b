"""Request-log analytics: retries, latency quantiles and fetch completeness.

Per-page questions are answered by a first aggregate per (day, page) and per-day figures by a
second over it, so every distinct count is a plain count over already-grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = 200


def retry_summary(log: DataFrame) -> DataFrame:
    """Per day: requests, pages, failures by kind, retried pages, pages never fetched, records."""
    status = F.col("http_status")
    per_page = log.groupBy("snapshot_date", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.isNull() | (status != OK)).alias("failed"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status == 429).alias("status_429"),
        F.count_if(status.between(500, 599)).alias("status_5xx"),
        F.max(F.col("attempt") > 1).alias("retried"),
        F.max(F.coalesce(status == OK, F.lit(False))).alias("succeeded"),
        F.sum(F.when(status == OK, F.col("record_count"))).alias("records"),
    )
    return per_page.groupBy("snapshot_date").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("failed").alias("failed"),
        F.sum("timeouts").alias("timeouts"),
        F.sum("status_429").alias("status_429"),
        F.sum("status_5xx").alias("status_5xx"),
        F.count_if(F.col("retried")).alias("pages_retried"),
        F.count_if(~F.col("succeeded")).alias("pages_without_success"),
        F.sum("records").cast("long").alias("records_served"),
    )


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: successful requests, the slowest, and approximate p50/p95/p99 response times.

    ``percentile_approx`` keeps a bounded summary per task and always returns an observed value;
    with ``accuracy`` 10,000 the rank error is at most n / 10,000.  The maximum is exact, so rare
    very slow responses are never lost.
    """
    ok = log.filter((F.col("http_status") == OK) & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("elapsed_ms").cast("int").alias("max_ms"),
        q.alias("q"),
    ).select("snapshot_date", "requests", "max_ms",
             F.col("q")[0].cast("int").alias("p50_ms"),
             F.col("q")[1].cast("int").alias("p95_ms"),
             F.col("q")[2].cast("int").alias("p99_ms"))


def completeness(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per (day, page): records the last successful response reported against records that landed.

    ``landed`` counts the rows of the page's earliest landing (a later re-landing does not add to
    it).  Only days present in the snapshot table are compared.
    """
    served = (log.filter(F.col("http_status") == OK)
              .groupBy("snapshot_date", "page")
              .agg(F.max_by("record_count", "requested_at").alias("served")))
    landings = feed.groupBy("snapshot_date", "page", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    landed = landings.groupBy("snapshot_date", "page").agg(F.min_by("n", "landed_at").alias("landed"))
    days = feed.select("snapshot_date").distinct()
    all_log_pages = log.select("snapshot_date", "page").distinct().join(days, "snapshot_date", "left_semi")
    keys = all_log_pages.unionByName(landed.select("snapshot_date", "page")).distinct()
    joined = (keys.join(served, ["snapshot_date", "page"], "left")
              .join(landed, ["snapshot_date", "page"], "left"))
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    served_n = F.col("served")
    status = (F.when(served_n.isNull(), "no_response")
              .when(landed_n == served_n, "ok")
              .when((landed_n == 0) & (served_n > 0), "not_landed")
              .when((landed_n > 0) & (landed_n < served_n), "short")
              .otherwise("extra"))
    return joined.select("snapshot_date", "page", served_n.cast("int").alias("served"),
                         landed_n.alias("landed"), status.alias("status"))

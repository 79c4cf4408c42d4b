"""Readers for the raw feed tables and for one snapshot day.

``brewery_feed`` holds the parsed daily snapshots (one row per served record), ``feed_pages`` the
raw page files of later days and ``fetch_log`` the request log.  Readers select columns lazily so
Catalyst prunes the Parquet scan, and a day filter on ``snapshot_date`` is pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingSnapshotError(LookupError):
    """Raised when a requested snapshot day has no data."""


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def latest_day(df: DataFrame, column: str = "snapshot_date") -> dt.date:
    """The latest snapshot day of a table (one small aggregate over one pruned column)."""
    day = df.agg(F.max(column)).first()[0]
    if day is None:
        raise MissingSnapshotError("the table holds no snapshot day")
    return day


def day_rows(df: DataFrame, run_date: dt.date | str, column: str = "snapshot_date") -> DataFrame:
    """Rows of one snapshot day; the filter reaches the Parquet scan as a pushed predicate."""
    return df.filter(F.col(column) == F.lit(as_date(run_date)))


def read_snapshot(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Exactly one snapshot day, never other days; a day without rows is an error.

    The day is ``snapshot_date``, not the landing time, so pages landed after midnight stay in
    their own day.
    """
    day = day_rows(df, run_date)
    if day.isEmpty():
        raise MissingSnapshotError(f"no records for snapshot day {as_date(run_date)}")
    return day


class FeedTables:
    """The three raw tables of the brewery feed, read from one folder of Parquet files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        # Feed timestamps are UTC instants; day boundaries and stamps are taken in UTC.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.data_dir}/{name}.parquet")

    def feed(self) -> DataFrame:
        """Parsed daily snapshots: one row per record served on a snapshot day."""
        return self._read("brewery_feed")

    def pages(self) -> DataFrame:
        """Raw page files of later days: one row per landed file."""
        return self._read("feed_pages")

    def fetch_log(self) -> DataFrame:
        """One row per HTTP request made to the page endpoint."""
        return self._read("fetch_log")

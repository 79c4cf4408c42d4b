"""A paged JSON endpoint as a parallel Spark source.

The endpoint announces a record ``total`` at a metadata URL and serves a JSON array of records at
``<url>?page=N&per_page=P``.  The source reads the total once on the driver, splits the pages
``1 .. ceil(total / P)`` into ranges and fetches each range on an executor (Python Data Source
API), yielding one row per page: ``(page, body)``.  Bodies are parsed by Spark afterwards, so
record values keep their exact text.

* A response other than success after ``retries`` attempts fails the scan, unless the total has arrived from the pages before it:
  pages may hold more records than asked for, and then the last page comes earlier than the total suggests.
* Requests have a timeout.
* If the pages fetched hold fewer than ``total`` records, following pages are requested in further
  rounds until the total is reached, past empty pages too.  As many empty pages in a row as the whole total
  would fill are a shortfall and fail the scan.

Transports: ``http(s)://`` through ``urllib``, and ``file://`` for an endpoint published as
files (``<folder>/page_<N>.json`` and a metadata JSON file), which is how the source is exercised
without a network.  Executors need this package importable (installed, or shipped with
``SparkContext.addPyFile``).
"""

from __future__ import annotations

import json
import math
import time
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page int, body string"
#: With the option ``keep_failures``, a page that can't be fetched is a row with an error, the last one of its range.
FETCHED_SCHEMA = f"{PAGE_SCHEMA}, error string"


class FetchError(IOError):
    """A page could not be fetched successfully after all retries."""


class ShortfallError(IOError):
    """Fewer records arrived than the endpoint announced."""


def fetch(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """(status, text) of one request; ``file://`` URLs read ``page_<N>.json`` under the folder."""
    parts = urllib.parse.urlsplit(url)
    if parts.scheme == "file":
        query = urllib.parse.parse_qs(parts.query)
        path = parts.path
        if "page" in query:
            path = f"{path.rstrip('/')}/page_{int(query['page'][0])}.json"
        try:
            from pyarrow import fs as pafs

            filesystem, p = pafs.FileSystem.from_uri(f"file://{path}")
            with filesystem.open_input_stream(p) as f:
                return 200, f.read().decode("utf-8")
        except (FileNotFoundError, OSError):
            return 404, ""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


def page_url(url: str, page: int, per_page: int) -> str:
    sep = "&" if "?" in url else "?"
    return f"{url}{sep}page={page}&per_page={per_page}"


def fetch_with_retries(url: str, retries: int, timeout: float, backoff: float, fetcher=fetch) -> str:
    last = None
    for attempt in range(1, retries + 1):
        try:
            status, text = fetcher(url, timeout)
            if status == 200:
                return text
            last = f"HTTP {status}"
        except (OSError, TimeoutError) as exc:
            last = repr(exc)
        if attempt < retries:
            time.sleep(backoff * attempt)
    raise FetchError(f"{url}: {last} after {retries} attempts")


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


def _keeps_failures(options: dict) -> bool:
    return str(options.get("keep_failures", "false")).lower() == "true"


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first_page", 1))
        self.last = int(options["last_page"])
        self.per_page = int(options.get("per_page", 200))
        self.retries = int(options.get("retries", 3))
        self.timeout = float(options.get("timeout", 30))
        self.backoff = float(options.get("backoff", 1.0))
        self.pages_per_task = int(options.get("pages_per_task", 20))
        self.keep_failures = _keeps_failures(options)

    def partitions(self):
        n = self.last - self.first + 1
        if n <= 0:
            return [_PageRange(1, 0)]
        step = self.pages_per_task
        return [_PageRange(s, min(self.last, s + step - 1)) for s in range(self.first, self.last + 1, step)]

    def read(self, partition: _PageRange):
        for page in range(partition.first, partition.last + 1):
            try:
                body = fetch_with_retries(page_url(self.url, page, self.per_page), self.retries,
                                          self.timeout, self.backoff)
            except FetchError as exc:
                if not self.keep_failures:
                    raise
                yield (page, None, str(exc))
                return
            yield (page, body, None) if self.keep_failures else (page, body)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", ...).option("last_page", N).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return FETCHED_SCHEMA if _keeps_failures(self.options) else PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def announced_total(meta_url: str, retries: int = 3, timeout: float = 30.0) -> int:
    """The record total the endpoint announces (a number or numeric string under ``total``)."""
    return int(json.loads(fetch_with_retries(meta_url, retries, timeout, 1.0))["total"])


def read_pages(spark: SparkSession, url: str, meta_url: str, per_page: int = 200, retries: int = 3,
               timeout: float = 30.0, pages_per_task: int = 20) -> DataFrame:
    """Every page needed to reach the announced total, fetched in parallel: ``(page, body)``.

    Raises :class:`ShortfallError` when the endpoint runs out of records before the total.
    """
    from brewlake.session import new_work_dir, ship_package

    ship_package(spark)
    spark.dataSource.register(PagedApiDataSource)
    total = announced_total(meta_url, retries, timeout)
    first, arrived, last_full, pages = 1, 0, 0, None
    landed = new_work_dir(spark, "fetched")
    while arrived < total:
        last = first + math.ceil((total - arrived) / per_page) - 1
        # Each round is stored before it is counted, so that no page is fetched twice.
        (spark.read.format("paged_api").option("url", url).option("first_page", first)
         .option("last_page", last).option("per_page", per_page).option("retries", retries)
         .option("timeout", timeout).option("pages_per_task", pages_per_task).option("keep_failures", "true").load()
         .write.parquet(f"{landed}/{first}"))
        batch = spark.read.schema(FETCHED_SCHEMA).parquet(f"{landed}/{first}").withColumn("n", F.json_array_length("body"))
        failed = batch.where("error is not null").agg(F.min(F.struct("page", "error"))).first()[0]
        if failed:
            batch = batch.where(F.col("page") < failed["page"])
        counts = batch.agg(F.sum("n").alias("records"), F.max(F.when(F.col("n") > 0, F.col("page"))).alias("last_full"),
                           F.count_if(F.col("n").isNull()).alias("bad")).first()
        if counts["bad"]:
            raise FetchError(f"{counts['bad']} pages between {first} and {last} are not JSON arrays")
        got = int(counts["records"] or 0)
        pages = batch if pages is None else pages.unionByName(batch)
        arrived += got
        if failed and arrived < total:
            raise FetchError(failed["error"])
        last_full = counts["last_full"] or last_full
        if arrived < total and last - last_full >= math.ceil(total / per_page):
            raise ShortfallError(f"{arrived} of {total} records arrived before {last - last_full} empty pages")
        first = last + 1
    if pages is None:
        return spark.createDataFrame([], PAGE_SCHEMA)
    return pages.select("page", "body")

"""Archives of bronze days: the page files of a day packed into a few large files, byte for byte.

A day has thousands of small files, which cost a file system and its readers more than their contents do.  An archive is a Parquet
table of whole files, partitioned by day; the number of its files follows a day's bytes, not its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.session import HadoopFs
from brewlake.sources.landing import day_folder, land_pages, write_files

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("snapshot_date", T.DateType()),
])


def read_landed(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """The files of a landing report with their bytes in ``body``, which is null for a file that is gone.

    Spark's readers pass over files without a byte, so those take their emptiness from the report.
    """
    folders = [day_folder(root, r[0]) for r in landed.select("snapshot_date").distinct().collect()]
    if not folders:
        return landed.withColumn("body", F.lit(None).cast("binary"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "page_*.json").load(folders)
    path = F.regexp_extract("path", r"(\d{4}/\d\d/\d\d/page_\d+\.json)$", 1)
    body = F.coalesce("body", F.when(F.col("n_bytes") == 0, F.lit(b"")))
    return landed.join(files.select(path.alias("path"), F.col("content").alias("body")), "path", "left").withColumn("body", body)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def pack_days(spark: SparkSession, root: str, landed: DataFrame, archive: str) -> None:
    """Packs the page files that a landing report lists into ``archive``, whose other days stay as they are."""
    read_landed(spark, root, landed).select(*ARCHIVE_SCHEMA.names).hint("rebalance", "snapshot_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(archive)


def days_that_agree(spark: SparkSession, root: str, landed: DataFrame, archive: str) -> list:
    """The days of a landing report whose page files are all in the archive with the same bytes, and no others."""
    key = ["snapshot_date", "path"]
    originals = read_landed(spark, root, landed).select(*key, F.sha2("body", 256).alias("original"))
    these = landed.select("snapshot_date").distinct()
    packed = read_archive(spark, archive).join(these, "snapshot_date", "left_semi").select(*key, F.sha2("body", 256).alias("packed"))
    same = F.coalesce(F.col("original") == F.col("packed"), F.lit(False))
    days = originals.join(packed, key, "full_outer").groupBy("snapshot_date").agg(F.every(same).alias("agrees"))
    return sorted(r.snapshot_date for r in days.where("agrees").collect())


def land_and_archive(spark: SparkSession, pages: DataFrame, root: str, archive: str, report_dir: str) -> DataFrame:
    """Lands ``pages``, packs their days, and removes the page files of each day whose archive agrees with them.

    Returns the report of the landing.  Only folders that this run has landed are removed; those of a day that differs stay.
    """
    landed = land_pages(spark, pages, root, report_dir)
    if not landed.isEmpty():
        pack_days(spark, root, landed, archive)
        for day in days_that_agree(spark, root, landed, archive):
            HadoopFs(spark, root).delete_own(day_folder(root, day))
    return landed


def restore_pages(spark: SparkSession, archive: str, folder: str, report_dir: str) -> DataFrame:
    """Writes the page files of an archive under ``folder`` and returns them as read from there."""
    return read_landed(spark, folder, write_files(spark, read_archive(spark, archive), folder, report_dir))

"""Silver and gold table storage (Parquet folders, optionally registered in the catalog).

* :func:`replace_table` replaces every row *and* the schema of a partitioned table with a static
  overwrite, so partitions absent from the new rows disappear.  Rows are rebalanced on the
  partition columns first, which keeps one writer per partition but lets adaptive execution split
  a hot partition (one state may hold a large share of all rows) over several tasks.
* :func:`overwrite_rows` replaces the rows of a fixed-schema table and refuses a result whose
  column names, order or types differ, before anything is written.
* :func:`read_table` reads with the declared schema, so partition values keep their exact text
  (a state '007' is not read back as the number 7) and an empty table reads as zero rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """Raised when rows to store do not have the table's declared columns and types."""


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                 partition_by=()) -> None:
    """Declare a Parquet table at ``path`` in the session catalog; nothing happens if it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")


def replace_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace all rows and the schema of the table at ``path`` (static overwrite)."""
    writer_input = df.hint("rebalance", *partition_by) if partition_by else df
    (writer_input.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by)
     .parquet(path))


def refresh_named(spark: SparkSession, name: str) -> None:
    """Make a table that was replaced by path show its new files and partitions under its name."""
    if spark.catalog.listColumns(name) and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def replace_named_table(df: DataFrame, name: str, partition_by=()) -> None:
    """Replace the rows, columns and partitions of a catalog table, which stays at its location."""
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    (df.hint("rebalance", *partition_by).write.mode("overwrite").format("parquet").option("path", location)
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).saveAsTable(name))


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list[str]) -> None:
    """Overwrite the partitions of the table at ``path`` that have these values in ``column`` by no rows."""
    if not values:
        return
    name = f"emptied_{uuid.uuid4().hex[:12]}"
    ensure_table(spark, name, schema, path, [column])
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != column)
    try:
        for value in values:
            text = value.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{column}` = '{text}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE {name}")  # the name only: files of a table with a location stay


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_shape(found: T.StructType, declared: T.StructType) -> None:
    """Refuses columns whose names, order or types differ from the declared ones."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(f"expected {_shape(declared)}, got {_shape(found)}")


def overwrite_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the rows of an unpartitioned table, keeping its declared schema.

    A result whose column names, order or types differ is refused before the write, so the
    stored rows stay as they were.
    """
    check_shape(df.schema, schema)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, where: dict | None = None) -> DataFrame:
    """Read a stored table with its declared types; ``where`` maps a column to allowed values.

    A filter on a partition column prunes partitions at listing time; the columns come back in
    the declared order.
    """
    df = spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])
    for column, values in (where or {}).items():
        df = df.filter(F.col(column).isin(list(values)))
    return df

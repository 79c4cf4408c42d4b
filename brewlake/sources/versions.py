"""Tables whose rows are replaced as a whole, all or nothing, with every earlier version still readable.

Each publication writes its rows to a new folder and then notes it as the next version. Restoring an earlier version notes its
folder once more and copies nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.sources.commits import CommitLog
from brewlake.sources.tables import check_shape


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark, self.schema, self.partition_by = spark, schema, tuple(partition_by)
        self.log = CommitLog(spark, root)

    def write(self, rows: DataFrame) -> str:
        """Stores rows for a version that isn't noted yet; rows of other columns or types are refused."""
        check_shape(rows.schema, self.schema)
        folder = self.log.new_data()
        rows = rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        return folder

    def switch(self, folder: str, day: dt.date | None = None, operation: str = "publish") -> int:
        """Makes stored rows the current version and returns its number."""
        name = folder.rsplit("/", 1)[1]
        return self.log.add({"operation": operation, "day": day.isoformat() if day else None, "data": name})

    def publish(self, rows: DataFrame, day: dt.date | None = None) -> int:
        """Replaces all rows by those of ``day``; returns the version's number."""
        return self.switch(self.write(rows), day)

    def restore(self, version: int) -> int:
        """Makes the rows of an earlier version current again, as one more version."""
        return self.log.add(self.log.note(version) | {"operation": "restore"})

    def version_of(self, day: dt.date) -> int:
        """The latest version published for ``day``."""
        for version in reversed(self.log.numbers()):
            note = self.log.note(version)
            if note["operation"] == "publish" and note["day"] == day.isoformat():
                return version
        raise LookupError(f"no version was published for {day}")

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current version, or of an earlier one; none before the first publication."""
        note = self.log.note(version) if version else self.log.last()
        if note is None:
            return self.spark.createDataFrame([], self.schema)
        return self._scan([note["data"]]).select(*self.schema.names)

    def read_versions(self) -> DataFrame:
        """The rows of all versions, after ``version``, ``operation`` and ``snapshot_date``."""
        notes = [(v, self.log.note(v)) for v in self.log.numbers()]
        rows = [(v, n["operation"], dt.date.fromisoformat(n["day"]) if n["day"] else None, n["data"]) for v, n in notes]
        versions = self.spark.createDataFrame(rows, "version long, operation string, snapshot_date date, data string")
        stored = self._scan(sorted({r[3] for r in rows})) if rows else self.spark.createDataFrame([], self.schema).withColumn("data", F.lit(""))
        return versions.join(stored, "data").select("version", "operation", "snapshot_date", *self.schema.names)

    def _scan(self, names: list[str]) -> DataFrame:
        folder = f"{self.log.root}/_data"
        data = F.regexp_extract(F.col("_metadata.file_path"), r"/_data/([0-9a-f]{32})/", 1)
        scans = [self.spark.read.schema(self.schema).parquet(f"{folder}/{n}") for n in names] if self.partition_by else [
            self.spark.read.schema(self.schema).parquet(*[f"{folder}/{n}" for n in names])]
        out = None
        for scan in scans:
            part = scan.select(*self.schema.names, data.alias("data"))
            out = part if out is None else out.unionByName(part)
        return out

    def show_as(self, name: str) -> None:
        """Declares the table in the session's catalog if it is absent, and points its name at the current version."""
        note = self.log.last()
        location = f"{self.log.root}/_data/{note['data'] if note else 'none'}"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            # partitions are found in the folder itself, so that changing the location changes them too
            setting = "spark.sql.hive.manageFilesourcePartitions"
            before = self.spark.conf.get(setting)
            self.spark.conf.set(setting, "false")
            try:
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
                parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in self.partition_by)})" if self.partition_by else ""
                self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{location}'")
            finally:
                self.spark.conf.set(setting, before)
        self.spark.catalog.refreshTable(name)

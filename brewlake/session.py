"""Session-level helpers: where jobs keep their working tables, and file-system metadata calls.

Jobs that must write (landed page files, silver and gold tables, quarantine tables, stream
progress) put their output under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session; only when it is unset (a local session, as in tests) is a
fresh temporary folder created and registered as the checkpoint directory.  On a cluster the setting
is required.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``), set locally when absent."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="brewlake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/brewlake/{label}-{uuid.uuid4().hex[:12]}"


def run_started_at() -> dt.datetime:
    """The current instant in UTC, taken once on the driver, for one write's ingestion stamp."""
    return dt.datetime.now(dt.timezone.utc)


class HadoopFs:
    """File-system metadata calls through Spark's Hadoop client (works for HDFS, S3A, local)."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def is_folder(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._Path(path)).isDirectory())

    def qualified(self, path: str) -> str:
        """The path with scheme and host, in the form ``scheme://...``, so that executors use the same file system."""
        full = str(self._fs.makeQualified(self._Path(path)).toString())
        scheme, rest = full.split(":", 1)
        return full if rest.startswith("//") else f"{scheme}://{rest}"

    def n_bytes(self, path: str) -> int:
        return int(self._fs.getContentSummary(self._Path(path)).getLength())

    def read_text(self, path: str) -> str:
        """A small metadata file."""
        stream = self._fs.open(self._Path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_new(self, path: str, data: bytes) -> None:
        out = self._fs.create(self._Path(path), False)
        out.write(data)
        out.close()

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created itself (a staging folder); never call on user paths."""
        self._fs.delete(self._Path(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Steps that run Python on executors (page-file writers, the paged source) call this; the
    package is zipped in memory, written to the shared folder and added with
    ``SparkContext.addPyFile``.
    """
    import io
    import os
    import zipfile

    import brewlake

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(brewlake.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{new_work_dir(spark, 'package')}/brewlake.zip"
    HadoopFs(spark, target).write_new(target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)

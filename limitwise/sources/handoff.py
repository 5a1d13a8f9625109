"""Hand-off tables: stage outputs written once, committed atomically, read many times.

A stage writes its rows into a fresh attempt folder; only when the write job
has finished does a small commit marker name that folder. Readers follow the
marker, so a stopped or failed attempt is never read, and a restarted run
skips every stage whose marker exists. Works on any Hadoop file system the
session can reach (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class HandoffStore:
    """A folder of committed stage tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Attempts that this object has written, by stage.
        self._own: dict[str, str] = {}

    def _marker(self, name: str):
        return self._Path(f"{self.root}/{name}/{MARKER}")

    def committed_path(self, name: str) -> str | None:
        """Folder of the committed attempt of a stage, or None when there is none."""
        marker = self._marker(name)
        if not self._fs.exists(marker):
            return None
        stream = self._fs.open(marker)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            line = reader.readLine()
        finally:
            stream.close()
        return line.strip() if line else None

    def committed(self, prefix: str) -> list[str]:
        """What follows `prefix` in the names of the committed stages that begin with it, sorted."""
        root = self._Path(self.root)
        found = [status.getPath().getName() for status in self._fs.listStatus(root)] if self._fs.exists(root) else []
        return sorted(name[len(prefix):] for name in found if name.startswith(prefix) and self.is_complete(name))

    def remove_own(self, name: str) -> None:
        """Drop a stage that this object has written: first the marker, then the rows."""
        attempt = self._own.pop(name)
        self._fs.delete(self._marker(name), False)
        self._fs.delete(self._Path(attempt), True)

    def is_complete(self, name: str) -> bool:
        return self.committed_path(name) is not None

    def _commit(self, name: str, attempt: str) -> None:
        tmp = self._Path(f"{self.root}/{name}/{MARKER}.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(attempt.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._marker(name)):
            raise RuntimeError(f"could not commit stage {name}")

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Write `df` as a new attempt of stage `name` and commit it; returns its folder."""
        attempt = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(attempt)
        self._commit(name, attempt)
        self._own[name] = attempt
        return attempt

    def write_partitioned(self, name: str, df: DataFrame, columns: list[str], fmt: str = "parquet", **options) -> str:
        """As `write`, with one sub-folder per value of `columns` (e.g. country=India/)."""
        attempt = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").format(fmt).partitionBy(*columns)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(attempt)
        self._commit(name, attempt)
        return attempt

    def read_partitioned(self, name: str, fmt: str = "parquet", **options) -> DataFrame:
        """A partitioned stage with its partition columns restored from the folder names."""
        return self.read(name, fmt=fmt, **options)

    def read(self, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        path = self.committed_path(name)
        if path is None:
            raise FileNotFoundError(f"stage {name} has no committed hand-off under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load(path)

    def get_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The committed table of a stage, building and committing it first if needed."""
        if not self.is_complete(name):
            self.write(name, build())
        return self.read(name)

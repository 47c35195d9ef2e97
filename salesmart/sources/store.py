"""Versioned Parquet tables grouped by layer (raw, bronze, silver, gold, ...).

Spark cannot overwrite a Parquet table it is reading, and plain Parquet has no MERGE. Each
write therefore goes to a new version folder ``<root>/<layer>/<name>/v000001``; Spark's
job commit writes ``_SUCCESS`` only when every task succeeded, and readers take the
highest version that has it. A failed or interrupted write leaves the previous version
current, so a rejected load "leaves the target unchanged" without any rename. File listing
goes through the Hadoop FileSystem API, so the same code serves HDFS, object stores and
local disks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}  # version folders that this store has made, by table

    # -- file system helpers -------------------------------------------------------------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        path = self._path(p)
        return bool(self._fs(path).exists(path))

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[tuple[int, bool]]:
        """All version numbers of a table with whether each was committed."""
        base = self._path(self.table_dir(layer, name))
        fs = self._fs(base)
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = fs.exists(self._path(status.getPath().toString() + "/_SUCCESS"))
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def current_path(self, layer: str, name: str) -> str | None:
        committed = [v for v, ok in self.versions(layer, name) if ok]
        if not committed:
            return None
        return f"{self.table_dir(layer, name)}/v{committed[-1]:06d}"

    # -- table operations ----------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """Scan the current version of a stored table."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, layer: str, name: str, version: int) -> DataFrame:
        """Scan one committed version of a table (older versions are kept)."""
        if (version, True) not in self.versions(layer, name):
            raise FileNotFoundError(f"version {version} of {layer}.{name} is not committed")
        return self.spark.read.parquet(f"{self.table_dir(layer, name)}/v{version:06d}")

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        path = self.current_path(layer, name)
        return None if path is None else self.spark.read.parquet(path)

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
                keep: int | None = None) -> str:
        """Write ``df`` as the new current version; removed rows vanish. Returns its path.

        With ``keep``, only that many of the versions written through this store stay; those of
        earlier runs are never touched.
        """
        existing = self.versions(layer, name)
        nxt = (existing[-1][0] + 1) if existing else 1
        path = f"{self.table_dir(layer, name)}/v{nxt:06d}"
        # identifiers, most of each row, take half the space that they do with the default codec
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self._written.setdefault(self.table_dir(layer, name), [])
        written.append(path)
        while keep and len(written) > keep:
            old = self._path(written.pop(0))
            self._fs(old).delete(old, True)
        return path

    def replace_and_read(self, df: DataFrame, layer: str, name: str, keep: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.replace(df, layer, name, keep=keep))

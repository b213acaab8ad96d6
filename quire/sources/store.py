"""Durable output tables written as immutable snapshots.

A job never overwrites or deletes what it reads. Each write goes to a new
snapshot folder under the table's folder; a snapshot counts once Spark has
committed it (its ``_SUCCESS`` marker exists), and readers take the newest
committed one. A failed or interrupted write leaves an uncommitted folder
that no reader sees, so rerunning a job replaces its outputs without
duplicates and without removing anything.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.session import ensure_checkpoint_dir


class TableStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _snapshots(self, name: str) -> list[str]:
        folder, fs = self._fs(f"{self.base}/{name}")
        if not fs.exists(folder):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
        committed = []
        for n in names:
            marker, _ = self._fs(f"{self.base}/{name}/{n}/_SUCCESS")
            if fs.exists(marker):
                committed.append(n)
        return committed

    def latest(self, name: str) -> str | None:
        """Path of the newest committed snapshot of a table, or None."""
        snaps = self._snapshots(name)
        return f"{self.base}/{name}/{snaps[-1]}" if snaps else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.base}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new snapshot of a table and return its path."""
        path = f"{self.base}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table; earlier rows are never rewritten.

        Spark's file commit publishes the new files only when the write
        succeeds, so readers see each append whole or not at all.
        """
        df.write.mode("append").parquet(f"{self.base}/appended/{name}")

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append only rows whose key is not in the table yet, so a rerun adds nothing twice."""
        existing = self.appended(name)
        if existing is not None:
            df = df.join(existing.select(key).distinct(), key, "left_anti")
        self.append(name, df)

    def appended(self, name: str) -> DataFrame | None:
        """All rows appended to a table so far, or None before the first append.

        A first append that failed leaves a folder without data files.
        """
        folder, fs = self._fs(f"{self.base}/appended/{name}")
        if not fs.exists(folder) or not any(f.getPath().getName().startswith("part-") for f in fs.listStatus(folder)):
            return None
        return self.spark.read.parquet(f"{self.base}/appended/{name}")

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Write a snapshot and return a DataFrame over the written files.

        Reading back cuts the lineage: later actions scan the stored rows
        instead of recomputing the plan that produced them.
        """
        return self.spark.read.parquet(self.write(name, df))


def source_tag(source) -> str:
    """A short, stable name for the input a job reads (a folder, or a table set).

    A table set made in memory gets a name of its own, kept as long as it lives.
    """
    text = source if isinstance(source, str) else getattr(source, "database", None) or getattr(source, "root", "")
    if not text:
        if not hasattr(source, "_tag"):
            source._tag = uuid.uuid4().hex
        text = source._tag
    return hashlib.sha1(str(text).rstrip("/").encode("utf-8")).hexdigest()[:12]


def default_store(spark: SparkSession, job: str, source=None) -> TableStore:
    """A job's own store under the session's shared checkpoint folder.

    Each job keeps its tables in its own folder per input, so jobs never read
    each other's outputs, nor outputs made from other inputs; a rerun of the
    same job over the same input finds its previous snapshots there.
    """
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/quire-tables/{job}"
    return TableStore(spark, base if source is None else f"{base}/{source_tag(source)}")

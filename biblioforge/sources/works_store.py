"""The insert-only works table: a base snapshot plus load increments.

Each load is written whole into a staging folder and then published by one
directory rename into ``loads/``, so readers see all of a load or none of it.
On HDFS a rename is atomic; on object stores it is a copy, so a reader could
briefly see part of a load there. Count refreshes go to ``refresh/`` and are
applied when the table is read (latest refresh per id wins), leaving loaded
rows untouched. Only one writer may load at a time: the insert-if-absent
anti-join reads the table as it was when the load started.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKS_COLUMNS = ("id", "title", "authors", "published_date", "doi", "journal", "publisher",
                 "is_referenced_by_count", "reference_count", "loaded_at")
WORKS_SCHEMA = ("id bigint, title string, authors array<string>, published_date date, doi string, "
                "journal string, publisher string, is_referenced_by_count int, reference_count int, "
                "loaded_at timestamp")


class WorksStore:
    """A works table made of read-only base snapshots and the loads published under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.base_paths = tuple(base_paths)

    # Hadoop file system access through the session's JVM, so any supported URI works.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _has_parquet(self, path: str) -> bool:
        if not self._exists(path):
            return False
        fs, p = self._fs_path(path)
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))

    @property
    def loads_dir(self) -> str:
        return os.path.join(self.root, "loads")

    @property
    def refresh_dir(self) -> str:
        return os.path.join(self.root, "refresh")

    @property
    def rejects_dir(self) -> str:
        return os.path.join(self.root, "rejects")

    def _loaded_rows(self) -> DataFrame:
        parts = [self.spark.read.parquet(p).select(*WORKS_COLUMNS) for p in self.base_paths]
        if self._has_parquet(self.loads_dir):
            parts.append(self.spark.read.schema(WORKS_SCHEMA + ", load_id string")
                         .parquet(self.loads_dir).select(*WORKS_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], WORKS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        """The current table: every published row, with the latest count refresh applied."""
        rows = self._loaded_rows()
        if not self._has_parquet(self.refresh_dir):
            return rows
        latest = (
            self.spark.read.parquet(self.refresh_dir)
            .groupBy("id").agg(F.max_by(F.struct("is_referenced_by_count", "reference_count"),
                                        F.struct("refreshed_at", "refresh_id")).alias("r"))
        )
        return (
            rows.join(latest, "id", "left")
            .withColumn("is_referenced_by_count", F.coalesce("r.is_referenced_by_count", "is_referenced_by_count"))
            .withColumn("reference_count", F.coalesce("r.reference_count", "reference_count"))
            .select(*WORKS_COLUMNS)
        )

    def stored_dois(self) -> DataFrame:
        """The DOI text of every stored row (nulls dropped), for insert-if-absent."""
        return self._loaded_rows().select("doi").filter(F.col("doi").isNotNull())

    def _publish(self, df: DataFrame, target_dir: str, name: str) -> str | None:
        """Write ``df`` to a staging folder and rename it into ``target_dir``; None when it has no rows."""
        staging = os.path.join(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(staging)
        if self.spark.read.parquet(staging).limit(1).count() == 0:
            fs, p = self._fs_path(staging)
            fs.delete(p, True)
            return None
        fs, _ = self._fs_path(target_dir)
        fs.mkdirs(self._fs_path(target_dir)[1])
        final = os.path.join(target_dir, name)
        if not fs.rename(self._fs_path(staging)[1], self._fs_path(final)[1]):
            raise RuntimeError(f"could not publish {staging} as {final}")
        return final

    def append(self, rows: DataFrame, load_id: str) -> str | None:
        """Publish ``rows`` (works columns) as one load; returns its folder, or None for an empty load."""
        return self._publish(rows.select(*WORKS_COLUMNS), self.loads_dir, f"load_id={load_id}")

    def has_load(self, load_id: str) -> bool:
        return self._exists(os.path.join(self.loads_dir, f"load_id={load_id}"))

    def add_rejects(self, rows: DataFrame, load_id: str) -> str | None:
        """Publish a load's rejects, unless an earlier attempt at the same load did."""
        if self._exists(os.path.join(self.rejects_dir, f"load_id={load_id}")):
            return None
        return self._publish(rows, self.rejects_dir, f"load_id={load_id}")

    def refresh_counts(self, changes: DataFrame, refresh_id: str, refreshed_at) -> str | None:
        """Publish new counts per id (``id``, ``is_referenced_by_count``, ``reference_count``)."""
        return self._publish(
            changes.select("id", "is_referenced_by_count", "reference_count",
                           F.lit(refreshed_at).cast("timestamp").alias("refreshed_at")),
            self.refresh_dir, f"refresh_id={refresh_id}")

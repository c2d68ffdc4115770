"""Spark session defaults and the shared working folder.

Jobs that keep state between runs (stream checkpoints, landed pages, the
works table's load increments) keep it under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "biblioforge", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the library expects (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts, read from the session.

    A local-mode session without ``spark.checkpoint.dir`` gets a new private
    folder; any other session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="biblioforge-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Checkpoint ``df`` eagerly into the shared checkpoint folder, cutting its lineage.

    Used for small intermediate tables that are both counted and joined, so
    their inputs are read once and a lost executor does not force a
    recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table under the checkpoint root.

    It is computed once for all its readers, keeps its rows when executors are
    lost, and a reader only loads the columns that it needs.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

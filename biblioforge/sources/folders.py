"""Publishing whole folders: written aside, then renamed, so readers see all of one or nothing."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def children(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what a folder holds, without hidden ones; none if it doesn't exist."""
    fs, path = _path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def publish(spark: SparkSession, write: Callable[[str], None], target: str) -> str:
    """Let ``write`` fill a folder aside, then rename it to ``target``, which must not exist yet."""
    parent, name = os.path.split(target)
    if name in children(spark, parent):
        raise FileExistsError(target)
    aside = os.path.join(parent, f"_{name}-{uuid.uuid4().hex[:8]}")
    write(aside)
    fs, path = _path(spark, aside)
    if not fs.rename(path, _path(spark, target)[1]):
        raise RuntimeError(f"could not publish {target}")
    return target

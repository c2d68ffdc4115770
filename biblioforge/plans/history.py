"""The history of every DOI's metadata: one version per period without a change.

Versions are kept in numbered updates. Each one holds the versions that it
closed, for good, and all that are current after it; both appear at once, by
one rename. So a reader needs no window: it takes the closed versions of all
updates and the current ones of the last.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioforge.operators import clean
from biblioforge.session import written
from biblioforge.sources.folders import children, publish

VALUES = ("title", "authors", "published_date", "journal", "publisher", "is_referenced_by_count", "reference_count")
VERSION_SCHEMA = ("doi string, valid_from timestamp, valid_to timestamp, title string, authors string, published_date string, "
                  "journal string, publisher string, is_referenced_by_count int, reference_count int")


def states(records: DataFrame) -> DataFrame:
    """What each run says about each DOI: its last record there, cleaned.

    Copies and repeated fetches are folded before the shuffle, so what is
    compared later has at most one row per DOI and run.
    """
    flat = clean.flatten_records(records).filter(F.col("doi") != "")
    last = F.max_by(F.struct(*VALUES), F.struct("page_no", "item_pos")).alias("last")
    return flat.groupBy("doi", F.col("run_ts").alias("valid_from")).agg(last).select("doi", "valid_from", "last.*")


class WorksHistory:
    """Versions kept under ``root``; only one writer may update them at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*paths)

    def current(self) -> DataFrame:
        """The version of each DOI that holds now."""
        updates = children(self.spark, self.root)
        if not updates:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self._read(os.path.join(self.root, updates[-1], "current"))

    def versions(self) -> DataFrame:
        """All versions, with ``valid_to`` null for the current ones."""
        closed = [os.path.join(self.root, update, "closed") for update in children(self.spark, self.root)]
        return self.current().unionByName(self._read(*closed)) if closed else self.current()

    def as_of(self, when: dt.datetime) -> DataFrame:
        """The metadata of every DOI at a time."""
        at = F.lit(when).cast("timestamp")
        return self.versions().filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

    def update(self, records: DataFrame) -> int:
        """Add what the records' runs changed and return the number of new versions.

        Of a DOI that is known, only runs after the start of its current
        version count. So records that were seen before change nothing, and a
        late run only counts for DOIs that have no later version yet.
        """
        known = self.current().select("doi", "valid_from", *VALUES, F.lit(True).alias("known"))
        rows = known.unionByName(states(records).withColumn("known", F.lit(False)))
        of_doi = Window.partitionBy("doi")
        rows = rows.withColumn("since", F.max(F.when(F.col("known"), F.col("valid_from"))).over(of_doi)).filter(
            F.col("known") | F.col("since").isNull() | (F.col("valid_from") > F.col("since")))
        in_order = of_doi.orderBy("valid_from")
        before = F.lag(F.struct(*VALUES)).over(in_order)
        starts = rows.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.struct(*VALUES))).filter("starts")
        found = written(starts.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(
            "doi", "valid_from", "valid_to", *VALUES, "known"), "versions")
        added = found.filter(~F.col("known")).count()
        if not added:
            return 0

        def write(folder: str) -> None:
            versions = found.drop("known")
            versions.filter(F.col("valid_to").isNotNull()).write.parquet(os.path.join(folder, "closed"))
            versions.filter(F.col("valid_to").isNull()).write.parquet(os.path.join(folder, "current"))

        publish(self.spark, write, os.path.join(self.root, f"update-{len(children(self.spark, self.root)):08d}"))
        return added

"""Read the project's Parquet tables from a folder.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder.
Reading is lazy: Catalyst prunes columns and pushes filters into the scan.
A scan of fetched records or raw pages that yields a single split (a small
table stored as one row group) is spread by hashing its natural key, so per-row cleaning and parsing use
every core; a large table is left as its file splits with no extra shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from biblioforge.sources.catalogue import CatalogueWorks

WORKS = "works"
WORK_RECORDS = "work_records"
API_PAGES = "api_pages"
REFETCHED_RECORDS = "refetched_records"
PROCESSED_BATCHES = "processed_batches"

# Natural key of the tables whose rows need heavy per-row work (regular
# expressions, JSON parsing), used to spread a scan of a single split.
SPREAD_KEYS = {
    WORK_RECORDS: ("run_ts", "page_no", "item_pos"),
    REFETCHED_RECORDS: ("run_ts", "page_no", "item_pos"),
    API_PAGES: ("file_name",),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str | CatalogueWorks, name: str, spread: bool = True) -> DataFrame:
    """The table ``name`` stored under ``folder``, or the works of a catalogue table."""
    if isinstance(folder, CatalogueWorks):
        if name != WORKS:
            raise LookupError(f"{folder.schema}.{folder.table} holds works, not {name}")
        return folder.read(spark)
    df = spark.read.parquet(table_path(folder, name))
    if not spread or name not in SPREAD_KEYS:
        return df
    if df.rdd.getNumPartitions() > 1:
        return df
    # No fixed count: adaptive execution sizes the spread partitions, so a
    # small table on a large cluster does not become thousands of empty tasks.
    return df.repartition(*SPREAD_KEYS[name])

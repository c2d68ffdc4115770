"""Load fetched records with the literal values that older works tables hold, to compare with such tables.

Those tables were loaded without turning placeholders into nulls, and with a
few slips that their readers have to expect: a DOI may begin with a space, a
null title is the word None, and a byline is one element however many names it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import bare_doi
from biblioforge.operators import clean
from biblioforge.plans.ingest import JobResult, checked_date, load_job
from biblioforge.sources.works_store import WorksStore

AUTHORS_SPLIT_AT = ", "
NULL_TEXT = "None"


def _null_as_text(texts: str) -> Column:
    """The list, but with the word None if its first element is null."""
    column = F.col(texts)
    return F.when((F.size(column) > 0) & F.get(column, 0).isNull(), F.array(F.lit(NULL_TEXT))).otherwise(column)


def legacy_rows(records: DataFrame) -> DataFrame:
    """One cleaned row per fetched record, with the DOI, title and journal texts of older tables."""
    altered = records.withColumns({
        "legacy_doi": bare_doi("doi"), "title": _null_as_text("title"), "container_title": _null_as_text("container_title")})
    flat = clean.flatten_records(altered, (*clean.ORDER_KEYS, "legacy_doi"))
    return flat.drop("doi", "author_count").withColumnRenamed("legacy_doi", "doi")


def _as_stored(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The first row per DOI text; every text stays as it is."""
    typed = rows.filter(F.col("doi") != "").select(
        *order, "doi", "title", F.split("authors", AUTHORS_SPLIT_AT).alias("authors"), *checked_date(),
        "journal", "publisher", "is_referenced_by_count", "reference_count")
    return clean.first_per_key(typed, "doi", order)


def legacy_load(records: DataFrame, store: WorksStore, loaded_at: dt.datetime) -> JobResult:
    """Clean and deduplicate ``records`` and add the works that ``store`` doesn't have, by equal DOI text."""
    return load_job(legacy_rows(records), store, clean.ORDER_KEYS, loaded_at, prepare=_as_stored)

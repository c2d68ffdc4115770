"""Cleaning fetched work records into flat, canonical rows, and deduplicating by DOI.

The input is the typed record shape (``work_records``): one row per fetched
item with ``title`` and ``container_title`` lists, an ``author`` list of
structs and four ``date_parts`` candidates. Every step is a native column
expression applied to the whole table; only deduplication shuffles, and it
does so through a grouped ``min_by`` that combines copies map-side, so a
DOI fetched millions of times never gathers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.dates import (
    DATE_FIELDS, date_text, first_nonempty_parts, first_parts_with_year, parts_date_text,
)
from biblioforge.functions.text import clean_text, collapse_whitespace, normalize_doi, unicode_strip

TITLE_MISSING = "[Title Missing]"
JOURNAL_MISSING = "[Journal Missing]"
PUBLISHER_MISSING = "[Publisher Missing]"
AUTHOR_SEPARATOR = "; "
ORDER_KEYS = ("run_ts", "page_no", "item_pos")
# What the main cleaning path reads of a record.
CLEANED_FIELDS = ("doi", "title", "container_title", "publisher", "author", *DATE_FIELDS,
                  "is_referenced_by_count", "reference_count")


def first_text(arr: Column) -> Column:
    """First list element stripped of Unicode white space; null for a null or empty list or null element."""
    return unicode_strip(F.get(arr, 0))


def _with_placeholder(text: Column, placeholder: str) -> Column:
    return F.when(text.isNull() | (text == ""), F.lit(placeholder)).otherwise(text)


def author_names(author: Column) -> Column:
    """'given family' per author (stripped parts, null as ''), nameless entries skipped."""
    def full_name(a):
        given = F.coalesce(unicode_strip(a["given"]), F.lit(""))
        family = F.coalesce(unicode_strip(a["family"]), F.lit(""))
        return unicode_strip(F.concat_ws(" ", given, family))
    return F.filter(F.transform(author, full_name), lambda n: n != "")


def joined_authors(author: Column) -> Column:
    """Author names joined with '; ' ('' when there are none)."""
    return F.coalesce(F.array_join(author_names(author), AUTHOR_SEPARATOR), F.lit(""))


def clean_author_text(authors: Column) -> Column:
    """Collapse white space, fold ';' + spaces + ';' into ';', strip."""
    return unicode_strip(F.regexp_replace(collapse_whitespace(authors), r"(?U);\s*;", ";"))


def author_piece_count(authors: Column) -> Column:
    """0 for '', else the number of ';'-separated pieces."""
    return F.when(authors == "", F.lit(0)).otherwise(F.size(F.split(authors, ";")))


def _date_parts() -> tuple[Column, Column, Column]:
    parts = first_nonempty_parts(DATE_FIELDS)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def flatten_records(records: DataFrame, keys: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """The main cleaning path: one canonical flat row per fetched record, duplicates included.

    DOI normalized; title and journal from the first list element with white
    space collapsed, or a placeholder when missing or blank; publisher
    placeholder only for null or '' (white space only becomes ''); authors
    joined and tidied with a count taken before tidying; a ``YYYY-MM-DD``
    date from the first date candidate with a non-empty part list; null
    counts become 0. The ``keys`` say where a record comes from and stay as
    they are.
    """
    raw_authors = joined_authors(F.col("author"))
    year, month, day = _date_parts()
    publisher = F.col("publisher")
    return records.select(
        *keys,
        normalize_doi("doi").alias("doi"),
        clean_text(_with_placeholder(first_text(F.col("title")), TITLE_MISSING)).alias("title"),
        clean_author_text(raw_authors).alias("authors"),
        author_piece_count(raw_authors).cast("int").alias("author_count"),
        date_text(year, month, day).alias("published_date"),
        clean_text(_with_placeholder(first_text(F.col("container_title")), JOURNAL_MISSING)).alias("journal"),
        clean_text(_with_placeholder(publisher, PUBLISHER_MISSING)).alias("publisher"),
        F.coalesce("is_referenced_by_count", F.lit(0)).cast("int").alias("is_referenced_by_count"),
        F.coalesce("reference_count", F.lit(0)).cast("int").alias("reference_count"),
    )


def transform_works_validated(records: DataFrame, as_of: dt.date) -> DataFrame:
    """The fallback cleaning path, with date-part validation and no author tidying or count filling.

    A year after the ``as_of`` year is dropped; a non-zero month outside
    1-12 or day outside 1-31 is dropped; no year drops month and day. Text
    is collapsed first and a blank value of any kind becomes its placeholder.
    """
    year, month, day = _date_parts()
    year = F.when(year > as_of.year, F.lit(None)).otherwise(year)
    month = F.when((month != 0) & ((month < 1) | (month > 12)), F.lit(None)).otherwise(month)
    day = F.when((day != 0) & ((day < 1) | (day > 31)), F.lit(None)).otherwise(day)
    month = F.when(year.isNull(), F.lit(None)).otherwise(month)
    day = F.when(year.isNull(), F.lit(None)).otherwise(day)
    names = author_names(F.col("author"))
    return records.select(
        *ORDER_KEYS,
        normalize_doi("doi").alias("doi"),
        _with_placeholder(clean_text(first_text(F.col("title"))), TITLE_MISSING).alias("title"),
        F.coalesce(F.array_join(names, AUTHOR_SEPARATOR), F.lit("")).alias("authors"),
        F.coalesce(F.size(names), F.lit(0)).cast("int").alias("author_count"),
        year.cast("int").alias("pub_year"), month.cast("int").alias("pub_month"), day.cast("int").alias("pub_day"),
        _with_placeholder(clean_text(first_text(F.col("container_title"))), JOURNAL_MISSING).alias("journal"),
        _with_placeholder(clean_text(F.col("publisher")), PUBLISHER_MISSING).alias("publisher"),
        F.col("is_referenced_by_count").cast("int"), F.col("reference_count").cast("int"),
    )


def normalize_raw_records(records: DataFrame) -> DataFrame:
    """The legacy normalization straight from raw records.

    First title and journal as given; family names only, null as '', joined
    with ', ' (blank entries kept); the DOI untouched; a date from the first
    of issued, published and published_print whose year is present.
    """
    families = F.transform("author", lambda a: F.coalesce(a["family"], F.lit("")))
    return records.select(
        *ORDER_KEYS,
        F.get("title", 0).alias("title"),
        F.coalesce(F.array_join(families, ", "), F.lit("")).alias("authors"),
        parts_date_text(first_parts_with_year()).alias("published_date"),
        F.col("doi"),
        F.get("container_title", 0).alias("journal"),
        F.col("publisher"),
        F.coalesce("is_referenced_by_count", F.lit(0)).cast("int").alias("is_referenced_by_count"),
        F.coalesce("reference_count", F.lit(0)).cast("int").alias("reference_count"),
    )


def doi_normalize(records: DataFrame) -> DataFrame:
    """Every distinct raw DOI text with its normalized form and how many records carry it."""
    return (
        records.filter(F.col("doi").isNotNull())
        .groupBy(F.col("doi").alias("doi_raw")).agg(F.count(F.lit(1)).alias("n_records"))
        .select("doi_raw", normalize_doi("doi_raw").alias("doi_norm"), "n_records")
    )


def first_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """The row first by ``order`` for each value of ``key``.

    A grouped ``min_by`` over the row struct: partial aggregation folds the
    copies of a hot key on the map side, so no group is ever gathered whole.
    Rows equal in the order columns must be equal throughout (true of
    landed copies), which makes the pick deterministic.
    """
    others = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in others])
    )


def dedup_doi(records: DataFrame) -> DataFrame:
    """First fetched record per normalized DOI; records without a DOI are dropped."""
    keyed = records.select(normalize_doi("doi").alias("doi"), *ORDER_KEYS, F.col("doi").alias("doi_raw"))
    keyed = keyed.filter(F.col("doi").isNotNull() & (F.col("doi") != ""))
    return first_per_key(keyed, "doi").select("doi", *ORDER_KEYS, "doi_raw")


def deduplicate_flat(flat: DataFrame, order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """First cleaned record per non-empty cleaned DOI."""
    keyed = flat.filter(F.col("doi").isNotNull() & (F.col("doi") != ""))
    return first_per_key(keyed, "doi", order)


def run_summary(records: DataFrame) -> DataFrame:
    """Per fetch run: fetched rows, rows with a DOI, distinct DOIs, DOIs new to the run, copied rows.

    Copies share (run_ts, page_no, item_pos), so distinct rows are counted
    on those keys. A DOI is new to the run in which it first appears, so
    new DOIs are counted by grouping DOIs on their first run; every join
    is between per-run tables of one row per run.
    """
    keyed = records.select("run_ts", "page_no", "item_pos", normalize_doi("doi").alias("doi_norm"))
    with_doi = F.col("doi_norm").isNotNull() & (F.col("doi_norm") != "")
    per_run = keyed.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("fetched_records"),
        F.count_if(with_doi).alias("records_with_doi"),
        F.count_distinct("page_no", "item_pos").alias("distinct_rows"),
    )
    run_dois = keyed.filter(with_doi).select("run_ts", "doi_norm").distinct()
    unique = run_dois.groupBy("run_ts").agg(F.count(F.lit(1)).alias("unique_dois"))
    new = (run_dois.groupBy("doi_norm").agg(F.min("run_ts").alias("run_ts"))
           .groupBy("run_ts").agg(F.count(F.lit(1)).alias("new_dois")))
    return (
        per_run.join(unique, "run_ts", "left").join(new, "run_ts", "left")
        .select("run_ts", "fetched_records", "records_with_doi",
                F.coalesce("unique_dois", F.lit(0)).alias("unique_dois"),
                F.coalesce("new_dois", F.lit(0)).alias("new_dois"),
                (F.col("fetched_records") - F.col("distinct_rows")).alias("duplicate_rows"))
        .orderBy("run_ts")
    )


def citation_history(records: DataFrame) -> DataFrame:
    """How each re-fetched DOI's citation count moved between its first and latest run.

    Rows are first reduced to one per (DOI, run) with the largest count at
    that run; the per-DOI pass then takes the extremes by run stamp.
    """
    doi = normalize_doi("doi")
    per_run = (
        records.filter(F.col("is_referenced_by_count").isNotNull())
        .select(doi.alias("doi"), "run_ts", "is_referenced_by_count")
        .filter(F.col("doi").isNotNull() & (F.col("doi") != ""))
        .groupBy("doi", "run_ts").agg(F.max("is_referenced_by_count").alias("cites"))
    )
    return (
        per_run.groupBy("doi").agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            F.min_by("cites", "run_ts").alias("first_count"),
            F.max_by("cites", "run_ts").alias("last_count"),
            F.count(F.lit(1)).alias("n_fetches"),
        )
        .filter(F.col("n_fetches") >= 2)
        .select("doi", "first_run_ts", "last_run_ts", F.col("first_count").cast("int"),
                F.col("last_count").cast("int"), "n_fetches")
    )


NORMALIZED_COLUMNS = ("title", "authors", "published_date", "doi", "journal", "publisher",
                      "is_referenced_by_count", "reference_count")
CLEANED_MARKERS = frozenset({"doi", "title", "publisher", "journal", "authors", "author_count"})


def normalize_flat(flat: DataFrame) -> DataFrame:
    """The canonical eight fields of cleaned records, keeping their run position.

    Accepts the main path's output (which already holds ``published_date``)
    or the fallback path's (date parts ``pub_year``, ``pub_month``,
    ``pub_day``, assembled here); volume, issue, page and author count are
    dropped.
    """
    if "published_date" not in flat.columns:
        flat = flat.withColumn("published_date", date_text(F.col("pub_year"), F.col("pub_month"), F.col("pub_day")))
    keep = [c for c in ORDER_KEYS if c in flat.columns]
    return flat.select(*keep, *NORMALIZED_COLUMNS)


def normalize(df: DataFrame) -> DataFrame:
    """Canonical records from either cleaned or raw records, decided once from the columns.

    Cleaned input (it has the cleaned fields and a date) goes through
    ``normalize_flat``; anything else is raw and goes through the legacy
    ``normalize_raw_records``.
    """
    cols = set(df.columns)
    if CLEANED_MARKERS <= cols and ({"published_date"} <= cols or {"pub_year"} <= cols):
        return normalize_flat(df)
    return normalize_raw_records(df)

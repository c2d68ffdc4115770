"""Staging views over the works table.

``stg_publications`` gives every works row SQL-style defaults so that marts
never see nulls; ``stg_authors`` unnests bylines into one row per named author.
Both are narrow transforms: no shuffle, and Catalyst prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import space_trim

EPOCH = dt.date(1970, 1, 1)


def _clamped_count(name: str):
    c = F.col(name)
    return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(c).cast("int").alias(name)


def stg_publications(works: DataFrame) -> DataFrame:
    """One row per works row with trimmed text, defaults for nulls and missing-value flags.

    Text is trimmed of ASCII spaces and null becomes ''; the DOI is also
    lowercased. A null byline becomes an empty list, a null date 1970-01-01.
    Null or negative counts become 0. Placeholder text such as
    '[Title Missing]' counts as present, and a byline of one blank name is
    not missing.
    """
    title = F.coalesce(space_trim("title"), F.lit(""))
    doi = F.coalesce(F.lower(space_trim("doi")), F.lit(""))
    journal = F.coalesce(space_trim("journal"), F.lit(""))
    publisher = F.coalesce(space_trim("publisher"), F.lit(""))
    published = F.coalesce(F.col("published_date"), F.lit(EPOCH))
    return works.select(
        F.col("id").cast("bigint").alias("id"),
        title.alias("title"),
        F.coalesce(F.col("authors"), F.array().cast("array<string>")).alias("authors"),
        published.alias("published_date"),
        F.year(published).cast("int").alias("published_year"),
        doi.alias("doi"),
        journal.alias("journal"),
        publisher.alias("publisher"),
        _clamped_count("is_referenced_by_count"),
        _clamped_count("reference_count"),
        (title == "").alias("is_missing_title"),
        (doi == "").alias("is_missing_doi"),
        (journal == "").alias("is_missing_journal"),
        F.coalesce(F.size("authors") == 0, F.lit(True)).alias("is_missing_authors"),
    )


def stg_authors(stg: DataFrame) -> DataFrame:
    """One row per non-blank author name per work.

    Positions are 1-based indexes into the byline taken before blank names
    are dropped, so they may have gaps. ``author_id`` is the hex MD5 of the
    lowercased trimmed name, so case variants share an id while
    ``author_name`` keeps the original case. A name repeated in one byline
    gives several rows.
    """
    exploded = stg.filter(F.size("authors") > 0).select(
        F.col("id").alias("publication_id"),
        F.posexplode("authors").alias("pos", "raw_name"),
        "doi", "title", "published_year",
    )
    name = space_trim("raw_name")
    return (
        exploded.withColumn("author_name", name)
        .filter(F.col("author_name").isNotNull() & (F.col("author_name") != ""))
        .select(
            "publication_id",
            (F.col("pos") + 1).cast("int").alias("author_position"),
            "author_name",
            F.md5(F.lower(F.col("author_name"))).alias("author_id"),
            "doi", "title", "published_year",
        )
    )


def published_between(works: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Works rows whose staged publication year lies in ``first_year..last_year``.

    The condition is stated on the stored ``published_date`` column, so the
    Parquet scan skips row groups outside the range. Undated works stage as
    1970 and are kept only when 1970 is inside the range.
    """
    d = F.col("published_date")
    cond = F.lit(True)
    if first_year is not None:
        cond = cond & (d >= F.lit(dt.date(first_year, 1, 1)))
    if last_year is not None:
        cond = cond & (d <= F.lit(dt.date(last_year, 12, 31)))
    if (first_year or EPOCH.year) <= EPOCH.year <= (last_year or EPOCH.year):
        cond = cond | d.isNull()
    return works.filter(cond)

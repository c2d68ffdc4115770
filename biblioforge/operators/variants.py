"""Spelling variants in the stored works table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import normalize_doi, space_trim


def doi_variant_groups(works: DataFrame) -> DataFrame:
    """Normalized DOIs held by two or more works rows, with their ids and raw spellings.

    A group's lists hold one entry per row sharing a normalized DOI, which
    is a handful of rows for any real DOI.
    """
    keyed = works.select("id", "doi", normalize_doi("doi").alias("doi_norm")).filter(
        F.col("doi_norm").isNotNull())
    return (
        keyed.groupBy("doi_norm").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.sort_array(F.collect_set("doi")).alias("spellings"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def journal_name_variants(works: DataFrame) -> DataFrame:
    """Journal keys (lowercased, space-trimmed) with two or more raw spellings."""
    key = F.lower(space_trim("journal"))
    keyed = works.select("journal", key.alias("journal_key")).filter(
        F.col("journal").isNotNull() & (F.col("journal_key") != ""))
    spellings = keyed.groupBy("journal_key", "journal").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("journal_key").agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sort_array(F.collect_list("journal")).alias("spellings"),
        )
        .filter(F.col("n_spellings") >= 2)
    )

"""Title vocabulary: meaningful title words and per-word topic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import space_trim
from biblioforge.operators.marts import CITES

# Stop words dropped from title words (English function words and fillers).
STOP_WORDS = (
    "and", "the", "for", "with", "from", "this", "that", "they", "were", "been",
    "have", "has", "had", "will", "would", "could", "should", "their", "there", "then",
    "than", "when", "where", "what", "which", "while", "these", "those", "such", "some",
    "more", "most", "many", "much", "very", "well", "also", "only", "just", "like",
    "into", "over", "after", "under", "about", "through",
)
MIN_TITLE_LENGTH = 10
MIN_WORD_LENGTH = 4

# Term lifecycle by the first year a word appears: label and lower bound.
TERM_LIFECYCLE = (("Emerging", 2015), ("Growing", 2010), ("Established", 2005), ("Legacy", None))


def title_terms(dim: DataFrame) -> DataFrame:
    """One row per meaningful word occurrence in titles longer than 10 characters.

    Every character other than an ASCII letter, digit or white space splits
    words, so non-ASCII letters break a word ('Étude' gives 'tude'). Words
    are lowercased, at least four letters a-z, and not stop words. Repeats
    within a title are kept.
    """
    title = space_trim("title")
    words = F.split(F.lower(F.regexp_replace(title, r"[^a-zA-Z0-9\s]", " ")), r"\s+")
    return (
        dim.filter(F.length(title) > MIN_TITLE_LENGTH)
        .select("id", F.explode(words).alias("word"), "published_year", "journal", CITES)
        .filter((F.length("word") >= MIN_WORD_LENGTH) & F.col("word").rlike("^[a-z]+$")
                & ~F.col("word").isin(*STOP_WORDS))
    )


def term_lifecycle(first_year) -> F.Column:
    expr = None
    for label, lower in TERM_LIFECYCLE:
        cond = F.lit(True) if lower is None else first_year >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def research_topics(terms: DataFrame, min_frequency: int = 5) -> DataFrame:
    """Per title word used at least ``min_frequency`` times: spread, citations, impact and lifecycle.

    Measures count occurrences, so a word twice in one title weighs twice.
    Occurrences are first combined per word and work, so that works need no
    distinct count and only journals do; the set of a word's years is short.
    """
    n = F.col("n")
    per_work = terms.groupBy("word", "id").agg(
        F.count(F.lit(1)).alias("n"), F.first("journal").alias("journal"),
        F.first("published_year").alias("published_year"), F.first(CITES).alias(CITES))
    return (
        per_work.groupBy("word").agg(
            F.sum(n).alias("word_frequency"),
            F.count(F.lit(1)).alias("papers_with_word"),
            F.count_distinct("journal").alias("journals_with_word"),
            F.size(F.collect_set("published_year")).cast("bigint").alias("years_appeared"),
            F.sum(n * F.col(CITES)).alias("total_citations_for_word"),
            (F.sum(n * F.col(CITES)) / F.sum(n)).alias("avg_citations_per_paper"),
            F.min("published_year").alias("first_appearance"),
            F.max("published_year").alias("latest_appearance"),
        )
        .filter(F.col("word_frequency") >= min_frequency)
        .select("word", "word_frequency", "papers_with_word", "journals_with_word", "years_appeared",
                "total_citations_for_word", "avg_citations_per_paper",
                F.col("total_citations_for_word").cast("double").alias("word_impact_score"),
                term_lifecycle(F.col("first_appearance")).alias("term_lifecycle"),
                "first_appearance", "latest_appearance")
        .orderBy(F.col("word_impact_score").desc(), "word")
    )

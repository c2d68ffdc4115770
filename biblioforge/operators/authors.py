"""Author dimension and co-authorship network.

Authorships come from exploding the staged byline, so the author marts need
no join back to the publications: every per-work measure (year, journal,
publisher, citations) rides along with each author row.

Pairs of co-authors grow quadratically with a byline's length, and a byline
may hold several hundred names. So pairs are never shuffled, only names are:
a hash deals names to groups, and every two groups have a partition, which
gets both groups' names of each byline and pairs them there. This spreads a
long byline, or an author of very many works, over many tasks and brings all
rows of a pair together. No byline is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import space_trim
from biblioforge.operators.marts import CITES

H_INDEX_MIN_PUBLICATIONS = 10
# Groups of names; every two of them, and each with itself, are a block of pairs.
NAME_GROUPS = 32
PAIR = ("block", "author_1", "author_2")


def authorships(pubs: DataFrame) -> DataFrame:
    """One row per non-blank author name per work with the work's measures.

    ``pubs`` holds staged works: ``id``, ``authors``, ``published_year``,
    ``journal``, ``publisher`` and citations (clamped, as the dimension has them).
    """
    exploded = pubs.filter(F.size("authors") > 0).select(
        F.col("id").alias("publication_id"), F.posexplode("authors").alias("pos", "raw_name"),
        "published_year", "journal", "publisher", CITES,
    )
    return (
        exploded.withColumn("author_name", space_trim("raw_name"))
        .filter(F.col("author_name").isNotNull() & (F.col("author_name") != ""))
        .select("publication_id", (F.col("pos") + 1).cast("int").alias("author_position"), "author_name",
                F.md5(F.lower("author_name")).alias("author_id"),
                "published_year", "journal", "publisher", CITES)
    )


def dim_authors(authors: DataFrame) -> DataFrame:
    """Author dimension keyed by lowercased name.

    Rows are first combined per (author, work), which folds a name repeated
    in one byline while keeping its citations counted once per row; the
    per-author aggregate then counts works without a distinct aggregate over
    an unbounded set.
    """
    per_work = authors.groupBy("author_id", "publication_id").agg(
        F.min("author_name").alias("author_name"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(CITES).cast("bigint").alias("cites"),
        F.count_if(F.col("author_position") == 1).alias("first_rows"),
        F.first("published_year").alias("published_year"),
        F.first("journal").alias("journal"),
        F.first("publisher").alias("publisher"),
    )
    agg = per_work.groupBy("author_id").agg(
        F.min("author_name").alias("author_name"),
        F.count(F.lit(1)).alias("total_publications"),
        F.min("published_year").alias("first_publication_year"),
        F.max("published_year").alias("latest_publication_year"),
        F.sum("cites").cast("bigint").alias("total_citations"),
        (F.sum("cites") / F.sum("rows")).alias("avg_citations_per_paper"),
        F.sum("first_rows").cast("bigint").alias("first_author_papers"),
        F.count_distinct("journal").alias("journals_published_in"),
        F.count_distinct("publisher").alias("publishers_worked_with"),
    )
    span = (F.col("latest_publication_year") - F.col("first_publication_year") + 1).cast("int")
    h_estimate = F.bround(F.sqrt(F.expr("total_citations * total_publications div 2")), 0)
    return agg.select(
        "author_id", "author_name", "total_publications", "first_publication_year",
        "latest_publication_year", span.alias("career_span_years"), "total_citations",
        "avg_citations_per_paper", "first_author_papers", "journals_published_in", "publishers_worked_with",
        F.when(F.col("total_publications") >= H_INDEX_MIN_PUBLICATIONS, h_estimate.cast("bigint"))
        .otherwise(F.col("total_publications")).alias("estimated_h_index"),
        F.when(span > 0, F.col("total_publications") / span)
        .otherwise(F.col("total_publications").cast("double")).alias("publications_per_year"),
        (F.col("first_author_papers") / F.col("total_publications")).alias("first_author_ratio"),
    )


def _name_groups(names: F.Column) -> F.Column:
    """The names of one byline by the group that each one's hash puts it in, in order of the groups."""
    def group(name):
        return F.pmod(F.xxhash64(name), F.lit(NAME_GROUPS)).cast("int")

    return F.transform(F.array_sort(F.array_distinct(F.transform(names, group))), lambda g: F.struct(
        g.alias("group"), F.filter(names, lambda name: group(name) == g).alias("names")))


def coauthor_pairs(pubs: DataFrame) -> DataFrame:
    """One row per pair of author rows of one work, oriented ``author_1 < author_2`` by binary order.

    ``pubs`` holds staged works (``id``, ``authors``, ``published_year``,
    ``journal`` and citations). Names are trimmed and compared exactly
    (case-sensitive); blank names and equal names never pair, and a name
    repeated in a byline pairs with the others once per repetition.

    All rows of a pair have the same ``block`` and lie in one partition, so
    grouping by ``PAIR`` needs no shuffle.
    """
    names = F.filter(F.transform("authors", lambda a: space_trim(a)), lambda name: name != "")
    measures = [F.col("id").alias("publication_id"), "published_year", "journal", CITES]
    kept = ["publication_id", "published_year", "journal", CITES]
    grouped = pubs.filter(F.size("authors") > 1).select(*measures, _name_groups(names).alias("groups"))
    sides = grouped.select(*kept, "groups", F.posexplode("groups").alias("pos", "one")).select(
        *kept, "one", F.explode(F.slice("groups", F.col("pos") + 1, F.size("groups"))).alias("two"))
    same, low, high = F.col("one.group") == F.col("two.group"), F.col("one.group"), F.col("two.group")
    blocks = sides.filter(~same | (F.size("one.names") > 1)).select(
        *kept, (high * (high + 1) / 2 + low).cast("int").alias("block"), same.alias("same"),
        F.col("one.names").alias("ones"), F.col("two.names").alias("twos"))
    placed = blocks.repartitionById(NAME_GROUPS * (NAME_GROUPS + 1) // 2, "block")
    pairs = placed.select(*kept, "block", "same", "twos", F.explode("ones").alias("one")).select(
        *kept, "block", "same", "one", F.explode("twos").alias("two"))
    # Within one group each two rows meet twice, once in either order.
    return pairs.filter(~F.col("same") | (F.col("one") < F.col("two"))).select(
        "publication_id", "block", F.least("one", "two").alias("author_1"), F.greatest("one", "two").alias("author_2"),
        "published_year", "journal", CITES)


def collaboration_metrics(pairs: DataFrame) -> DataFrame:
    """All co-author pairs with count, distinct years and journals, citations and first/latest year."""
    totals = pairs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("collaboration_count"),
        F.size(F.collect_set("published_year")).cast("bigint").alias("years_collaborated"),
        F.size(F.collect_set("journal")).cast("bigint").alias("journals_collaborated"),
        F.sum(CITES).cast("bigint").alias("total_collaboration_citations"),
        F.min("published_year").alias("first_collaboration"),
        F.max("published_year").alias("latest_collaboration"),
    )
    return totals.select(
        "author_1", "author_2", "collaboration_count", "years_collaborated", "journals_collaborated",
        "total_collaboration_citations",
        (F.col("total_collaboration_citations") / F.col("collaboration_count")).alias("avg_collaboration_citations"),
        "first_collaboration", "latest_collaboration",
    )


def collaboration_strength(count) -> F.Column:
    return (F.when(count >= 5, "Very Strong").when(count >= 3, "Strong")
            .when(count >= 2, "Moderate").otherwise("Weak"))


def repeated_collaborations(pairs: DataFrame, min_collaborations: int = 2) -> DataFrame:
    """Pairs sharing at least ``min_collaborations`` works, in no order."""
    return (
        collaboration_metrics(pairs)
        .filter(F.col("collaboration_count") >= min_collaborations)
        .select("author_1", "author_2", "collaboration_count",
                collaboration_strength(F.col("collaboration_count")).alias("collaboration_strength"),
                "total_collaboration_citations", "years_collaborated", "journals_collaborated")
    )


def strongest_first(collaborations: DataFrame) -> DataFrame:
    """Collaborations by count, then citations.

    A sort reads its input twice, first to find the ranges, so it is best
    given pairs that are already counted and written.
    """
    return collaborations.orderBy(F.col("collaboration_count").desc(), F.col("total_collaboration_citations").desc(),
                                  "author_1", "author_2")


def collaboration_network(pairs: DataFrame, min_collaborations: int = 2) -> DataFrame:
    """Pairs sharing at least ``min_collaborations`` works, strongest first."""
    return strongest_first(repeated_collaborations(pairs, min_collaborations))


def author_year_output(authors: DataFrame) -> DataFrame:
    """Per author and publication year: works, authorship rows, citations and distinct journals.

    A career timeline for each author id; a name repeated in one byline
    adds authorship rows and citations but counts the work once.
    """
    per_work = authors.groupBy("author_id", "published_year", "publication_id").agg(
        F.min("author_name").alias("author_name"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(CITES).alias("cites"),
        F.first("journal").alias("journal"),
    )
    return per_work.groupBy("author_id", "published_year").agg(
        F.min("author_name").alias("author_name"),
        F.count(F.lit(1)).alias("works"),
        F.sum("rows").cast("bigint").alias("authorships"),
        F.sum("cites").cast("bigint").alias("citations"),
        F.count_distinct("journal").alias("journals"),
    ).select("author_id", "author_name", "published_year", "works", "authorships", "citations", "journals")

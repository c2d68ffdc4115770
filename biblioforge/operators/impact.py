"""Fair comparison of works, authors, journals and publishers by citations, and DOI prefixes by publisher.

Every report first folds the works into small tables of counts (citation
values per entity or year, names per prefix). Windows only see those, so an
entity, year or prefix with a large share of all works is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioforge.functions.text import normalize_doi, unicode_strip

CITES = "is_referenced_by_count"


def h_index(stg: DataFrame, authorships: DataFrame) -> DataFrame:
    """The h-index of every author, journal and publisher: the largest h such that h works have h citations each.

    ``authorships`` has author_id, publication_id and the work's citations. A
    work counts once for an author. Blank journal and publisher names are left out.
    """
    authors = authorships.select(F.lit("author").alias("entity_type"), F.col("author_id").alias("entity"),
                                 "publication_id", CITES).distinct()
    counts = authors.groupBy("entity_type", "entity", CITES).agg(F.count(F.lit(1)).alias("works"))
    for name in ("journal", "publisher"):
        counts = counts.union(stg.where(F.col(name) != "").groupBy(F.lit(name), name, CITES).agg(F.count(F.lit(1))))
    most_cited = Window.partitionBy("entity_type", "entity").orderBy(F.desc(CITES))
    reached = F.sum("works").over(most_cited.rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("reached", reached).groupBy("entity_type", "entity")
            .agg(F.sum("works").alias("n_works"), F.max(F.least(F.col(CITES).cast("long"), "reached")).alias("h_index")))


def normalized_citation_impact(stg: DataFrame) -> DataFrame:
    """Each work's citations against the mean of its publication year, and the share of that year's works cited less."""
    values = stg.groupBy("published_year", CITES).agg(F.count(F.lit(1)).alias("works"))
    year = Window.partitionBy("published_year")
    total = F.sum("works").over(year)
    fewer = F.coalesce(F.sum("works").over(year.orderBy(CITES).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = values.select(
        "published_year", CITES,
        (F.sum(F.col(CITES).cast("long") * F.col("works")).over(year) / total).alias("expected_citations"),
        (fewer / total).alias("citation_percentile"))
    own = F.when(F.col("expected_citations") > 0, F.col(CITES) / F.col("expected_citations"))
    return stg.select("id", "published_year", CITES).join(placed, ["published_year", CITES]).select(
        "id", "published_year", "expected_citations", own.alias("normalized_citations"), "citation_percentile")


def _name(column: str, placeholder: str):
    """A name as it is compared: lower case without white space around it, null if there is none."""
    text = F.lower(unicode_strip(column))
    return F.when(~text.isin("", placeholder), text)


def doi_prefix_profile(works: DataFrame) -> DataFrame:
    """Works, publishers and journals per DOI registrant prefix, and works that name another than its main publisher."""
    doi = normalize_doi("doi")
    named = (works.select(F.when(F.instr(doi, "/") > 0, F.substring_index(doi, "/", 1)).alias("doi_prefix"),
                          _name("publisher", "[publisher missing]").alias("publisher"),
                          _name("journal", "[journal missing]").alias("journal"))
             .where(F.col("doi_prefix").startswith("10."))
             .groupBy("doi_prefix", "publisher", "journal").agg(F.count(F.lit(1)).alias("works")))
    journals = (named.where("journal is not null").select("doi_prefix", "journal").distinct()
                .groupBy("doi_prefix").agg(F.count(F.lit(1)).alias("n_journals")))
    publishers = named.groupBy("doi_prefix", "publisher").agg(F.sum("works").alias("works"))
    has_name = F.col("publisher").isNotNull()
    # The smallest of (-works, name) is the name on most works, and the first of equal ones.
    main = F.min(F.when(has_name, F.struct((-F.col("works")).alias("less"), "publisher")))
    profile = publishers.groupBy("doi_prefix").agg(
        F.sum("works").alias("n_works"), F.count("publisher").alias("n_publishers"), main.alias("main"),
        F.coalesce(F.sum(F.when(has_name, F.col("works"))), F.lit(0)).alias("named_works"))
    return profile.join(journals, "doi_prefix", "left").select(
        "doi_prefix", "n_works", "n_publishers", F.coalesce("n_journals", F.lit(0)).alias("n_journals"),
        F.col("main.publisher").alias("main_publisher"),
        (F.col("named_works") + F.coalesce("main.less", F.lit(0))).alias("mismatched_works"))

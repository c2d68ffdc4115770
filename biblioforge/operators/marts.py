"""Publication marts: the dimension table and the citation analytics built on it.

Every mart here is one grouped aggregate over ``dim_publications`` with
map-side partial aggregation, so a publisher or journal holding a large
share of all works is combined before the shuffle rather than landing whole
in one task. Windows without a partition (ranks, lags, shares, maxima) only
ever see the aggregated rows, one per year, journal or publisher.
Medians are exact, interpolated 50th percentiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioforge.functions.text import space_trim

CITES = "is_referenced_by_count"
REFS = "reference_count"

# Citation tiers by citation count, lowest first: label and inclusive upper bound.
CITATION_TIERS = (
    ("Uncited", 0),
    ("Low Impact", 5),
    ("Moderate Impact", 20),
    ("High Impact", 100),
    ("Exceptional Impact", None),
)
# Data-quality tiers, best first: label and inclusive lower bound of the score.
QUALITY_TIERS = (
    ("Perfect (1.0)", 1.0),
    ("High (0.75-0.99)", 0.75),
    ("Medium (0.5-0.74)", 0.5),
    ("Low (0.25-0.49)", 0.25),
    ("Very Low (0-0.24)", None),
)
FIRST_TIER_YEAR = 1990
HIGHLY_CITED = 100


def as_of_year(as_of: dt.date) -> int:
    return as_of.year


def dim_publications(stg: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged works with citation impact, age, citations per year and a 0-1 quality score.

    ``citation_impact_score`` is 10·ln(cites + 1), 0 when uncited. Age is the
    ``as_of`` year minus the publication year and may be negative.
    ``data_quality_score`` adds 0.25 for each of title, DOI, journal and
    authors that is present.
    """
    cites = F.col(CITES)
    age = (F.lit(as_of_year(as_of)) - F.col("published_year")).cast("int")
    quality = (
        F.when(~F.col("is_missing_title"), 0.25).otherwise(0.0)
        + F.when(~F.col("is_missing_doi"), 0.25).otherwise(0.0)
        + F.when(~F.col("is_missing_journal"), 0.25).otherwise(0.0)
        + F.when(~F.col("is_missing_authors"), 0.25).otherwise(0.0)
    )
    return stg.select(
        "id", "title", "published_year", "doi", "journal", "publisher", CITES, REFS,
        F.when(cites > 0, F.log(cites + 1) * 10).otherwise(F.lit(0.0)).alias("citation_impact_score"),
        age.alias("publication_age_years"),
        F.when(age > 0, cites.cast("double") / age).otherwise(cites.cast("double")).alias("citations_per_year"),
        quality.cast("double").alias("data_quality_score"),
    )


def _citation_block() -> list[Column]:
    """Aggregates shared by the year, journal and publisher marts."""
    cites = F.col(CITES)
    return [
        F.count(F.lit(1)).alias("total_publications"),
        F.sum(cites).cast("bigint").alias("total_citations"),
        F.sum(REFS).cast("bigint").alias("total_references"),
        F.avg(cites).alias("avg_citations_per_paper"),
        F.avg(REFS).alias("avg_references_per_paper"),
        F.max(cites).alias("max_citations"),
        F.percentile(cites, 0.5).alias("median_citations"),
        F.count_if(cites > 0).alias("cited_publications"),
    ]


def _ratio(num, den) -> Column:
    """num / den as double, null when den is 0 or null."""
    den = F.col(den) if isinstance(den, str) else den
    num = F.col(num) if isinstance(num, str) else num
    return F.when(den != 0, num.cast("double") / den)


def _growth_pct(cur: str, prev: str) -> Column:
    return F.when(F.col(prev) > 0, (F.col(cur) - F.col(prev)).cast("double") / F.col(prev) * 100)


def citations_by_year(dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Yearly citation statistics for 1990 up to the ``as_of`` year with growth on the previous year present."""
    yearly = (
        dim.filter(F.col("published_year").between(FIRST_TIER_YEAR, as_of_year(as_of)))
        .groupBy("published_year")
        .agg(*_citation_block(), F.min(CITES).alias("min_citations"),
             F.count_if(F.col(CITES) == 0).alias("uncited_publications"))
    )
    by_year = Window.orderBy("published_year")
    return (
        yearly.withColumn("prev_year_publications", F.lag("total_publications").over(by_year))
        .withColumn("prev_year_citations", F.lag("total_citations").over(by_year))
        .select(
            "published_year", "total_publications", "total_citations", "total_references",
            "avg_citations_per_paper", "avg_references_per_paper", "max_citations", "min_citations",
            "median_citations", "cited_publications", "uncited_publications",
            _ratio("cited_publications", "total_publications").alias("citation_rate"),
            "prev_year_publications", "prev_year_citations",
            _growth_pct("total_publications", "prev_year_publications").alias("publications_growth_rate_pct"),
            _growth_pct("total_citations", "prev_year_citations").alias("citations_growth_rate_pct"),
        )
        .orderBy("published_year")
    )


def _row_rank(metric: str, key: str) -> Column:
    return F.row_number().over(Window.orderBy(F.col(metric).desc(), F.col(key).asc())).cast("int")


def _group_profile(dim: DataFrame, key: str, extra: list[Column]) -> DataFrame:
    # Distinct years are few per group, so a set keeps the plan free of Expand.
    return (
        dim.filter(space_trim(key) != "")
        .groupBy(key)
        .agg(*_citation_block(), *extra,
             F.size(F.collect_set("published_year")).cast("bigint").alias("years_active"),
             F.min("published_year").alias("first_publication_year"),
             F.max("published_year").alias("latest_publication_year"),
             F.avg("data_quality_score").alias("avg_data_quality_score"))
    )


def citations_by_journal(dim: DataFrame, min_publications: int = 5) -> DataFrame:
    """Journals ranked by citations with a composite impact score.

    Ranks and the maxima used by ``journal_impact_score`` are computed over
    all non-blank journals; only then are journals with fewer than
    ``min_publications`` works dropped, so ranks can have gaps.
    """
    prof = _group_profile(dim, "journal", [])
    everything = Window.partitionBy()
    ranked = prof.select(
        "*",
        _row_rank("total_citations", "journal").alias("rank_by_total_citations"),
        _row_rank("avg_citations_per_paper", "journal").alias("rank_by_avg_citations"),
        _row_rank("total_publications", "journal").alias("rank_by_publication_count"),
        _ratio("cited_publications", "total_publications").alias("citation_rate"),
        _ratio("total_publications", "years_active").alias("publications_per_year"),
    )
    scored = ranked.withColumn(
        "journal_impact_score",
        (
            _ratio(F.col("avg_citations_per_paper"), F.max("avg_citations_per_paper").over(everything)) * 0.4
            + F.col("citation_rate") * 0.3
            + _ratio(F.col("publications_per_year"), F.max("publications_per_year").over(everything)) * 0.3
        ) * 100,
    )
    return (
        scored.filter(F.col("total_publications") >= min_publications)
        .select(
            "journal", "total_publications", "years_active", "first_publication_year",
            "latest_publication_year", "total_citations", "total_references", "avg_citations_per_paper",
            "avg_references_per_paper", "max_citations", "median_citations", "cited_publications",
            "avg_data_quality_score", "rank_by_total_citations", "rank_by_avg_citations",
            "rank_by_publication_count", "citation_rate", "publications_per_year", "journal_impact_score",
        )
        .orderBy(F.col("total_citations").desc(), F.col("journal"))
    )


def citations_by_publisher(dim: DataFrame, min_publications: int = 10) -> DataFrame:
    """Publishers ranked four ways, with market shares and an influence score.

    Shares divide by sums over all non-blank publishers and the influence
    score by the largest average; all of it happens before publishers with
    fewer than ``min_publications`` works are dropped.
    """
    prof = _group_profile(dim, "publisher", [F.count_distinct("journal").alias("total_journals")])
    everything = Window.partitionBy()
    ranked = prof.select(
        "*",
        _row_rank("total_citations", "publisher").alias("rank_by_total_citations"),
        _row_rank("avg_citations_per_paper", "publisher").alias("rank_by_avg_citations"),
        _row_rank("total_publications", "publisher").alias("rank_by_publication_count"),
        _row_rank("total_journals", "publisher").alias("rank_by_journal_count"),
        _ratio("cited_publications", "total_publications").alias("citation_rate"),
        _ratio("total_publications", "years_active").alias("publications_per_year"),
        _ratio("total_journals", "years_active").alias("journals_per_year"),
        _ratio(F.col("total_publications"), F.sum("total_publications").over(everything)).alias("publication_market_share"),
        _ratio(F.col("total_citations"), F.sum("total_citations").over(everything)).alias("citation_market_share"),
        _ratio(F.col("total_journals"), F.sum("total_journals").over(everything)).alias("journal_market_share"),
    )
    scored = ranked.withColumn(
        "publisher_influence_score",
        (
            _ratio(F.col("avg_citations_per_paper"), F.max("avg_citations_per_paper").over(everything)) * 0.3
            + F.col("citation_rate") * 0.25
            + F.col("publication_market_share") * 0.25
            + F.col("citation_market_share") * 0.2
        ) * 100,
    )
    return (
        scored.filter(F.col("total_publications") >= min_publications)
        .select(
            "publisher", "total_publications", "total_journals", "years_active", "total_citations",
            "avg_citations_per_paper", "median_citations", "cited_publications", "rank_by_total_citations",
            "rank_by_avg_citations", "rank_by_publication_count", "rank_by_journal_count", "citation_rate",
            "publications_per_year", "journals_per_year", "publication_market_share",
            "citation_market_share", "journal_market_share", "publisher_influence_score",
        )
        .orderBy(F.col("total_citations").desc(), F.col("publisher"))
    )


def citation_tier(cites: Column) -> Column:
    """Tier label of a citation count (see ``CITATION_TIERS``)."""
    expr = None
    for label, upper in CITATION_TIERS:
        cond = F.lit(True) if upper is None else cites <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def quality_tier(score: Column) -> Column:
    """Tier label of a 0-1 data-quality score (see ``QUALITY_TIERS``)."""
    expr = None
    for label, lower in QUALITY_TIERS:
        cond = F.lit(True) if lower is None else score >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def tiered_publications(dim: DataFrame) -> DataFrame:
    """Works from 1990 on (no upper bound) with their citation tier."""
    return dim.filter(F.col("published_year") >= FIRST_TIER_YEAR).withColumn(
        "citation_tier", citation_tier(F.col(CITES)))


def citation_distribution(dim: DataFrame) -> DataFrame:
    """Count, total, average, median, maximum and minimum citations per citation tier."""
    return tiered_publications(dim).groupBy("citation_tier").agg(
        F.count(F.lit(1)).alias("paper_count"),
        F.sum(CITES).cast("bigint").alias("total_citations"),
        F.avg(CITES).alias("avg_citations"),
        F.percentile(CITES, 0.5).alias("median_citations"),
        F.max(CITES).alias("max_citations"),
        F.min(CITES).alias("min_citations"),
    )


def citation_patterns(dim: DataFrame) -> DataFrame:
    """Works and average citations per citation tier, as metric rows."""
    return tiered_publications(dim).groupBy("citation_tier").agg(
        F.count(F.lit(1)).alias("metric_value"), F.avg(CITES).alias("secondary_metric"),
    ).select(
        F.col("citation_tier").alias("analysis_category"), "metric_value",
        F.lit("Papers in tier").alias("metric_description"), "secondary_metric",
    )


def journal_citation_patterns(dim: DataFrame, min_papers: int = 20) -> DataFrame:
    """Citation profile of non-blank journals with at least ``min_papers`` works from 1990 on."""
    cites = F.col(CITES)
    return (
        tiered_publications(dim).filter(space_trim("journal") != "")
        .groupBy("journal").agg(
            F.count(F.lit(1)).alias("total_papers"),
            F.sum(cites).cast("bigint").alias("total_journal_citations"),
            F.avg(cites).alias("avg_citations_per_paper"),
            F.percentile(cites, 0.5).alias("median_citations"),
            F.max(cites).alias("highest_cited_paper"),
            (F.count_if(cites == 0) / F.count(F.lit(1))).alias("uncited_rate"),
        )
        .filter(F.col("total_papers") >= min_papers)
    )


def citation_aging(dim: DataFrame, max_age: int = 20) -> DataFrame:
    """Works and citations by publication age 1..``max_age`` for works from 1990 on."""
    return (
        tiered_publications(dim).filter(F.col("publication_age_years").between(1, max_age))
        .groupBy("publication_age_years").agg(
            F.count(F.lit(1)).alias("papers_at_age"),
            F.avg(CITES).alias("avg_citations_at_age"),
            F.sum(CITES).cast("bigint").alias("total_citations_at_age"),
        )
        .orderBy("publication_age_years")
    )


def quality_assessment(dim: DataFrame) -> DataFrame:
    """Works per data-quality tier, best tier first, with citation and reference profile."""
    labels = F.array(*[F.lit(label) for label, _ in QUALITY_TIERS])
    cites = F.col(CITES)
    return (
        dim.withColumn("quality_tier", quality_tier(F.col("data_quality_score")))
        .groupBy("quality_tier").agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.avg(cites).alias("avg_citations"),
            F.avg(REFS).alias("avg_references"),
            F.sum(cites).cast("bigint").alias("total_citations"),
            (F.count_if(cites > 0) / F.count(F.lit(1))).alias("citation_rate"),
        )
        .select("quality_tier", F.array_position(labels, F.col("quality_tier")).cast("int").alias("tier_order"),
                "paper_count", "avg_citations", "avg_references", "total_citations", "citation_rate")
        .orderBy("tier_order")
    )


def publication_anomalies(dim: DataFrame) -> DataFrame:
    """Per-work flags for suspicious titles and counts, and the citation-to-reference ratio."""
    title_len = F.length(space_trim("title"))
    cites, refs = F.col(CITES), F.col(REFS)
    return dim.select(
        "id",
        (title_len < 10).alias("suspiciously_short_title"),
        (title_len > 300).alias("suspiciously_long_title"),
        (cites > 1000).alias("suspiciously_high_citations"),
        (refs == 0).alias("no_references_flag"),
        (refs > 200).alias("excessive_references_flag"),
        F.when(refs != 0, cites.cast("double") / refs).alias("citation_reference_ratio"),
        "data_quality_score",
    )


def publisher_quality(dim: DataFrame, min_papers: int = 100) -> DataFrame:
    """Quality and citation profile of non-blank publishers with at least ``min_papers`` works.

    The anomaly columns are derived row by row from the same dimension rows,
    so no join back to the dimension is needed.
    """
    cites, refs = F.col(CITES), F.col(REFS)
    ratio = F.when(refs != 0, cites.cast("double") / refs)
    return (
        dim.filter(space_trim("publisher") != "")
        .groupBy("publisher").agg(
            F.count(F.lit(1)).alias("total_papers"),
            F.avg("data_quality_score").alias("avg_quality_score"),
            (F.count_if(F.col("data_quality_score") >= 0.75) / F.count(F.lit(1))).alias("high_quality_rate"),
            F.avg(cites).alias("avg_citations"),
            F.avg(ratio).alias("avg_citation_ref_ratio"),
        )
        .filter(F.col("total_papers") >= min_papers)
    )


def _yearly_common() -> list[Column]:
    cites = F.col(CITES)
    return [
        F.count(F.lit(1)).alias("total_publications"),
        F.sum(cites).cast("bigint").alias("total_citations"),
        F.avg(cites).alias("avg_citations_per_paper"),
        F.count_if(cites >= HIGHLY_CITED).alias("highly_cited_count"),
        (F.count_if(cites == 0) / F.count(F.lit(1))).alias("uncited_rate"),
    ]


def temporal_trends(dim: DataFrame) -> DataFrame:
    """Per publication year (undated works in 1970), output and growth on the previous year present."""
    yearly = dim.groupBy("published_year").agg(
        *_yearly_common(), F.count_distinct("journal").alias("active_journals"))
    by_year = Window.orderBy("published_year")
    return (
        yearly.withColumn("prev_pubs", F.lag("total_publications").over(by_year))
        .withColumn("prev_cites", F.lag("total_citations").over(by_year))
        .select(
            "published_year", "total_publications", "total_citations", "avg_citations_per_paper",
            "active_journals", "highly_cited_count",
            _growth_pct("total_publications", "prev_pubs").alias("pub_growth_rate"),
            _growth_pct("total_citations", "prev_cites").alias("citation_growth_rate"),
            "uncited_rate",
        )
        .orderBy(F.col("published_year").desc())
    )


def yearly_metrics(dim: DataFrame) -> DataFrame:
    """Every yearly measure, including publishers, top paper, references and average quality."""
    return dim.groupBy("published_year").agg(
        *_yearly_common(),
        F.count_distinct("journal").alias("active_journals"),
        F.count_distinct("publisher").alias("active_publishers"),
        F.max(CITES).alias("highest_cited_paper"),
        F.sum(REFS).cast("bigint").alias("total_references"),
        F.avg(REFS).alias("avg_references_per_paper"),
        F.avg("data_quality_score").alias("avg_data_quality"),
    ).select(
        "published_year", "total_publications", "active_journals", "active_publishers", "total_citations",
        "avg_citations_per_paper", "highest_cited_paper", "total_references", "avg_references_per_paper",
        "avg_data_quality", "uncited_rate", "highly_cited_count",
    ).orderBy("published_year")


def decade_analysis(dim: DataFrame) -> DataFrame:
    """Publications and citations per true decade (1990-1999 is ``1990s``)."""
    decade = (F.floor(F.col("published_year") / 10) * 10).cast("int")
    return (
        dim.groupBy(decade.alias("decade_start")).agg(
            F.count(F.lit(1)).alias("total_publications_decade"),
            F.sum(CITES).cast("bigint").alias("total_citations_decade"),
            F.avg(CITES).alias("avg_citations_per_paper_decade"),
        )
        .select("decade_start", F.concat(F.col("decade_start").cast("string"), F.lit("s")).alias("decade_label"),
                "total_publications_decade", "total_citations_decade", "avg_citations_per_paper_decade")
        .orderBy("decade_start")
    )

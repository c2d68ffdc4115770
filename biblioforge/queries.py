"""Ready-made reports over a folder of project tables.

Each function takes a SparkSession and the folder holding the tables
(``works.parquet``, ``work_records.parquet``, ``api_pages.parquet``,
``processed_batches.parquet``) and returns a DataFrame. Reports that depend
on "today" are pinned to ``AS_OF`` unless an ``as_of`` is passed.

Staging and marts (from works): stg_publications, stg_authors,
dim_publications, dim_authors, citations_by_year, citations_by_journal,
citations_by_publisher, citation_patterns, citation_distribution,
journal_citation_patterns, citation_aging, quality_assessment,
publication_anomalies, publisher_quality, temporal_trends, yearly_metrics,
decade_analysis, title_terms, research_topics, collaboration_metrics,
collaboration_network, author_year_output.

Impact (from works): h_index, normalized_citation_impact, doi_prefix_profile.

Cleaning (from work_records): flatten_records (main path),
transform_works_validated (fallback path with date checks),
normalize_raw_records (legacy path), doi_normalize, dedup_doi, run_summary,
citation_history.

Pages (from api_pages): raw_json_scan, api_paged_scan, items_explode,
bad_record_quarantine, raw_page_sink, raw_manifest.

Jobs that write: extract_job, preprocess_job, load_job, legacy_works_load, full_ingest_job,
citation_count_refresh, analytics_build.

Checks: check_not_null, check_unique, check_range, check_values,
check_relationship, check_freshness, quality_report.

Stored-table variants: doi_variant_groups, journal_name_variants.

Graph, sketches and models: coauthor_components, coauthor_pagerank,
approx_authors_per_journal, approx_citation_quantiles,
top_coauthor_pairs_sketch, author_name_blocking, citation_tier_model,
title_topic_clusters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from biblioforge.operators import authors as author_ops
from biblioforge.operators import checks, clean, graph, impact, marts, models, names, preprints, sketches, staging, topics, variants
from biblioforge.plans import analytics, corrections, harvest, history, legacy
from biblioforge.session import new_work_folder, written
from biblioforge.sources import api_pages, landing
from biblioforge.sources.tables import API_PAGES, PROCESSED_BATCHES, REFETCHED_RECORDS, WORK_RECORDS, WORKS, read_table, table_path
from biblioforge.sources.works_store import WorksStore

AS_OF = dt.date(2025, 6, 30)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_publications(read_table(spark, folder, WORKS))


def _dim(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, first_year: int | None = None,
         last_year: int | None = None) -> DataFrame:
    works = read_table(spark, folder, WORKS)
    if first_year is not None or last_year is not None:
        works = staging.published_between(works, first_year, last_year)
    return marts.dim_publications(staging.stg_publications(works), as_of)


def stg_publications(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def stg_authors(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_authors(_staged(spark, folder))


def dim_publications(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _dim(spark, folder, as_of)


def dim_authors(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.dim_authors(author_ops.authorships(_staged(spark, folder)))


def citations_by_year(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return marts.citations_by_year(_dim(spark, folder, as_of, marts.FIRST_TIER_YEAR, as_of.year), as_of)


def citations_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    return marts.citations_by_journal(_dim(spark, folder))


def citations_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return marts.citations_by_publisher(_dim(spark, folder))


def citation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return marts.citation_patterns(_dim(spark, folder, first_year=marts.FIRST_TIER_YEAR))


def citation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return marts.citation_distribution(_dim(spark, folder, first_year=marts.FIRST_TIER_YEAR))


def journal_citation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return marts.journal_citation_patterns(_dim(spark, folder, first_year=marts.FIRST_TIER_YEAR))


def citation_aging(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return marts.citation_aging(_dim(spark, folder, as_of, marts.FIRST_TIER_YEAR))


def quality_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.quality_assessment(_dim(spark, folder))


def publication_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return marts.publication_anomalies(_dim(spark, folder))


def publisher_quality(spark: SparkSession, folder: str) -> DataFrame:
    return marts.publisher_quality(_dim(spark, folder))


def temporal_trends(spark: SparkSession, folder: str) -> DataFrame:
    return marts.temporal_trends(_dim(spark, folder))


def yearly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return marts.yearly_metrics(_dim(spark, folder))


def decade_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return marts.decade_analysis(_dim(spark, folder))


def title_terms(spark: SparkSession, folder: str) -> DataFrame:
    return topics.title_terms(_dim(spark, folder))


def research_topics(spark: SparkSession, folder: str) -> DataFrame:
    return topics.research_topics(topics.title_terms(_dim(spark, folder)))


def collaboration_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.collaboration_metrics(author_ops.coauthor_pairs(_staged(spark, folder)))


def collaboration_network(spark: SparkSession, folder: str) -> DataFrame:
    repeated = author_ops.repeated_collaborations(author_ops.coauthor_pairs(_staged(spark, folder)))
    return author_ops.strongest_first(written(repeated, "collaborations"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORK_RECORDS)


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    return clean.flatten_records(_records(spark, folder))


def transform_works_validated(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return clean.transform_works_validated(_records(spark, folder), as_of)


def normalize_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_raw_records(_records(spark, folder))


def doi_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return clean.doi_normalize(_records(spark, folder))


def dedup_doi(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_doi(_records(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clean.run_summary(_records(spark, folder))


def citation_history(spark: SparkSession, folder: str) -> DataFrame:
    return clean.citation_history(_records(spark, folder))


def doi_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return variants.doi_variant_groups(read_table(spark, folder, WORKS))


def journal_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return variants.journal_name_variants(read_table(spark, folder, WORKS))


def _models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    return analytics.build_models(read_table(spark, folder, WORKS), as_of)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.check_not_null(_models(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.check_unique(_models(spark, folder))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.check_range(_models(spark, folder))


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.check_values(_models(spark, folder))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.check_relationship(_models(spark, folder))


def check_freshness(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = as_of or dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day, tzinfo=dt.timezone.utc)
    return checks.freshness(read_table(spark, folder, WORKS), when)


def quality_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return analytics.quality_report(read_table(spark, folder, WORKS), as_of)


def analytics_build(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    out_root = new_work_folder(spark, "analytics")
    return analytics.analytics_build(read_table(spark, folder, WORKS), out_root, as_of)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_PAGES)


def raw_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.page_scan(_pages(spark, folder))


def api_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.paged_scan(_pages(spark, folder))


def items_explode(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.items_explode(_pages(spark, folder))


def bad_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejects as a table and return that table."""
    return written(api_pages.quarantine(_pages(spark, folder)), "quarantine")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _store(spark: SparkSession, folder: str) -> WorksStore:
    return WorksStore(spark, new_work_folder(spark, "works"), (table_path(folder, WORKS),))


def harvest_job(spark: SparkSession, folder: str) -> DataFrame:
    """A whole harvest from the source's answers to newly stored works."""
    root = new_work_folder(spark, "harvest")
    return harvest.harvest_job(_pages(spark, folder), _store(spark, folder), f"{root}/raw", f"{root}/run", _now()).output


def legacy_works_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records loaded into an empty works table with the literal values of older tables."""
    store = WorksStore(spark, new_work_folder(spark, "legacy-works"))
    return legacy.legacy_load(_records(spark, folder), store, _now()).output.select(*harvest.LOADED)


def works_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each DOI's metadata, kept in a history of its own."""
    kept = history.WorksHistory(spark, new_work_folder(spark, "history"))
    kept.update(_records(spark, folder))
    return kept.versions()


def works_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What the source has changed about stored works; a corrected works table is written too."""
    records = read_table(spark, folder, REFETCHED_RECORDS)
    return corrections.corrections_job(read_table(spark, folder, WORKS), records, new_work_folder(spark, "corrected")).corrections


def publication_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Preprints and the journal articles that they became."""
    return preprints.publication_versions(read_table(spark, folder, REFETCHED_RECORDS))


def raw_page_sink(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "landing")
    return landing.land_pages(_pages(spark, folder), f"{root}/raw", f"{root}/manifest")


def raw_manifest(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "landing")
    landing.land_pages(_pages(spark, folder), f"{root}/raw", f"{root}/manifest")
    return landing.raw_manifest(spark, f"{root}/raw")


def approx_authors_per_journal(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_authors_per_journal(author_ops.authorships(_staged(spark, folder)))


def approx_citation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_citation_quantiles(_dim(spark, folder))


def top_coauthor_pairs_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.top_coauthor_pairs(author_ops.coauthor_pairs(_staged(spark, folder)))


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(author_ops.authorships(_staged(spark, folder)))


def coauthor_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(author_ops.authorships(_staged(spark, folder)))


def author_name_blocking(spark: SparkSession, folder: str) -> DataFrame:
    return names.author_name_blocks(author_ops.authorships(_staged(spark, folder)))


def citation_tier_model(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    stg = _staged(spark, folder)
    dim = marts.dim_publications(stg, as_of).join(stg.select("id", "authors"), "id")
    return models.citation_tier_model(dim)


def title_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.title_topics(_dim(spark, folder))


def author_year_output(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.author_year_output(author_ops.authorships(_staged(spark, folder)))


def h_index(spark: SparkSession, folder: str) -> DataFrame:
    stg = _staged(spark, folder)
    return impact.h_index(stg, author_ops.authorships(stg))


def normalized_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    return impact.normalized_citation_impact(_staged(spark, folder))


def doi_prefix_profile(spark: SparkSession, folder: str) -> DataFrame:
    return impact.doi_prefix_profile(read_table(spark, folder, WORKS))

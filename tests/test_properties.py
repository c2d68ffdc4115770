"""Properties: partitioning does not change results, shares and tiers add up, plans stay native."""

import math
import os

import pytest
from pyspark.sql import functions as F

from biblioforge import queries as q
from biblioforge.operators import marts
from tests.compare import normalize_value

LAZY_REPORTS = (
    "stg_publications", "stg_authors", "dim_publications", "dim_authors", "citations_by_year",
    "citations_by_journal", "citations_by_publisher", "citation_patterns", "citation_distribution",
    "journal_citation_patterns", "citation_aging", "quality_assessment", "publication_anomalies",
    "publisher_quality", "temporal_trends", "yearly_metrics", "decade_analysis", "title_terms",
    "research_topics", "collaboration_metrics", "collaboration_network", "flatten_records",
    "transform_works_validated", "normalize_raw_records", "doi_normalize", "dedup_doi", "run_summary",
    "citation_history", "doi_variant_groups", "journal_name_variants", "raw_json_scan", "items_explode",
    "bad_record_quarantine", "approx_citation_quantiles", "author_year_output", "author_name_blocking",
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _rows(df):
    return sorted((tuple(normalize_value(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["citations_by_publisher", "dim_authors", "collaboration_network",
                                  "research_topics", "dedup_doi", "run_summary"])
def test_partition_count_does_not_change_results(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(q, name)(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(q, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_unfiltered_shares_sum_to_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pubs = marts.citations_by_publisher(q.dim_publications(spark, folder), min_publications=0)
    sums = pubs.agg(*[F.sum(c).alias(c) for c in ("publication_market_share", "citation_market_share",
                                                  "journal_market_share")]).first()
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums)


def test_tier_counts_sum_to_input(spark, small_dir):
    dim = q.dim_publications(spark, small_dir)
    total = dim.filter(F.col("published_year") >= 1990).count()
    assert q.citation_patterns(spark, small_dir).agg(F.sum("metric_value")).first()[0] == total
    assert q.quality_assessment(spark, small_dir).agg(F.sum("paper_count")).first()[0] == dim.count()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plans_have_no_cartesian_product_or_python_eval(spark, small_dir, name):
    plan = getattr(q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_year_bounded_reports_push_the_range_into_the_scan(spark, small_dir):
    plan = q.citations_by_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(published_date,1990-01-01)" in plan

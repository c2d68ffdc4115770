"""A five-work table with hand-worked answers, boundaries, and empty or uncited tables."""

import datetime as dt
import math

import pytest

from biblioforge.operators import authors as author_ops
from biblioforge.operators import marts, staging, topics

AS_OF = dt.date(2025, 6, 30)
WORKS_SCHEMA = ("id bigint, title string, authors array<string>, published_date date, doi string, "
                "journal string, publisher string, is_referenced_by_count int, reference_count int")
# Works made up for the test, with answers worked out by hand.
HAND_WORKS = [
    (1, "Graph learning for graph data", ["Ada", "Bo"], dt.date(2020, 3, 1), "10.1/a", "JA", "PA", 10, 20),
    (2, "Short", ["Bo", "Ada", "Cy"], dt.date(2020, 1, 1), "10.1/b", "JA", "PA", 0, 0),
    (3, None, [], None, None, None, None, -4, None),
    (4, " Étude of COVID-19 ", [" ", " ada "], dt.date(2023, 5, 1), " 10.1/D ", "JB", "PA", 30, 201),
    (5, "[Title Missing]", [""], dt.date(2203, 1, 1), "10.1/e", "[Journal Missing]", "PB", 1001, 7),
]


@pytest.fixture
def hand(spark):
    works = spark.createDataFrame(HAND_WORKS, WORKS_SCHEMA)
    stg = staging.stg_publications(works)
    return works, stg, marts.dim_publications(stg, AS_OF)


def test_dimension(hand):
    _, _, dim = hand
    rows = {r.id: r for r in dim.collect()}
    assert [rows[i].data_quality_score for i in range(1, 6)] == [1.0, 1.0, 0.0, 1.0, 1.0]
    assert [rows[i].publication_age_years for i in range(1, 6)] == [5, 5, 55, 2, -178]
    assert [rows[i].citations_per_year for i in range(1, 6)] == [2.0, 0.0, 0.0, 15.0, 1001.0]
    assert math.isclose(rows[1].citation_impact_score, 23.978953, rel_tol=1e-6)
    assert rows[3].is_referenced_by_count == 0 and rows[3].published_year == 1970


def test_authors_and_pairs(hand):
    _, stg, _ = hand
    auth = staging.stg_authors(stg).collect()
    assert len(auth) == 6
    assert [(r.author_name, r.author_position) for r in auth if r.publication_id == 4] == [("ada", 2)]
    dims = {r.author_id: r for r in author_ops.dim_authors(author_ops.authorships(stg)).collect()}
    assert len(dims) == 3
    ada = next(r for r in dims.values() if r.author_name == "Ada")
    assert (ada.total_publications, ada.career_span_years, ada.total_citations,
            ada.first_author_papers, ada.journals_published_in) == (3, 4, 40, 1, 2)
    net = author_ops.collaboration_network(author_ops.coauthor_pairs(stg)).collect()
    assert [(r.author_1, r.author_2, r.collaboration_count, r.collaboration_strength,
             r.total_collaboration_citations, r.years_collaborated, r.journals_collaborated) for r in net] == [
        ("Ada", "Bo", 2, "Moderate", 10, 1, 1)]


def test_yearly_reports(hand):
    _, _, dim = hand
    years = {r.published_year: r for r in marts.citations_by_year(dim, AS_OF).collect()}
    assert sorted(years) == [2020, 2023]
    assert (years[2020].total_publications, years[2020].total_citations, years[2020].median_citations) == (2, 10, 5.0)
    assert (years[2023].publications_growth_rate_pct, years[2023].citations_growth_rate_pct) == (-50.0, 200.0)
    trends = marts.temporal_trends(dim).collect()
    assert [r.published_year for r in trends] == [2203, 2023, 2020, 1970]
    t2020 = next(r for r in trends if r.published_year == 2020)
    assert t2020.pub_growth_rate == 100.0 and t2020.citation_growth_rate is None


def test_tiers_rankings_and_words(hand):
    _, _, dim = hand
    tiers = {r.analysis_category: r.metric_value for r in marts.citation_patterns(dim).collect()}
    assert tiers == {"Uncited": 1, "Moderate Impact": 1, "High Impact": 1, "Exceptional Impact": 1}
    assert marts.citations_by_journal(dim).count() == 0
    assert marts.citations_by_publisher(dim).count() == 0
    assert topics.research_topics(topics.title_terms(dim)).count() == 0
    words = sorted(r.word for r in topics.title_terms(dim).collect())
    assert words == sorted(["graph", "graph", "learning", "data", "tude", "covid", "title", "missing"])


def test_boundaries(spark):
    rows = []
    for i, cites in enumerate([0, 1, 5, 6, 20, 21, 99, 100, 101, 1000, 1001]):
        rows.append((i + 1, "x" * (9 + i % 3), ["A"], dt.date(1989 + i % 2, 1, 1), f"d{i}", "J", "P", cites, 1))
    dim = marts.dim_publications(staging.stg_publications(spark.createDataFrame(rows, WORKS_SCHEMA)), AS_OF)
    tiered = {r.is_referenced_by_count: r.citation_tier for r in marts.tiered_publications(dim).collect()}
    expected = {0: "Uncited", 1: "Low Impact", 5: "Low Impact", 6: "Moderate Impact", 20: "Moderate Impact",
                21: "High Impact", 99: "High Impact", 100: "High Impact", 101: "Exceptional Impact",
                1000: "Exceptional Impact", 1001: "Exceptional Impact"}
    assert all(expected[c] == t for c, t in tiered.items())
    assert all(r.published_year == 1990 for r in marts.tiered_publications(dim).collect())
    anomalies = {r.id: r for r in marts.publication_anomalies(dim).collect()}
    assert [anomalies[i].suspiciously_short_title for i in (1, 2, 3)] == [True, False, False]
    assert anomalies[11].suspiciously_high_citations and not anomalies[10].suspiciously_high_citations


def test_h_index_rounds_half_even_not_truncating(spark):
    rows = [(i, f"t{i}", ["Solo"], dt.date(2020, 1, 1), f"d{i}", "J", "P", 3 if i == 0 else 0, 1)
            for i in range(10)]
    stg = staging.stg_publications(spark.createDataFrame(rows, WORKS_SCHEMA))
    solo = author_ops.dim_authors(author_ops.authorships(stg)).collect()[0]
    assert solo.total_publications == 10 and solo.estimated_h_index == 4


def test_h_index_estimate_halves_the_product(spark):
    rows = [(i, f"t{i}", ["Solo"], dt.date(2020, 1, 1), f"d{i}", "J", "P", 101 if i == 0 else 0, 1) for i in range(11)]
    stg = staging.stg_publications(spark.createDataFrame(rows, WORKS_SCHEMA))
    solo = author_ops.dim_authors(author_ops.authorships(stg)).collect()[0]
    # 101 * 11 = 1111, half of it without the fraction 555, and its root 23.56
    assert solo.total_publications == 11 and solo.estimated_h_index == 24


def test_empty_and_uncited_tables(spark):
    empty = marts.dim_publications(staging.stg_publications(spark.createDataFrame([], WORKS_SCHEMA)), AS_OF)
    assert marts.citations_by_year(empty, AS_OF).count() == 0
    assert marts.citations_by_publisher(empty).count() == 0
    rows = [(i, f"t{i}", ["A"], dt.date(2020, 1, 1), f"d{i}", "J", "P", 0, 0) for i in range(12)]
    dim = marts.dim_publications(staging.stg_publications(spark.createDataFrame(rows, WORKS_SCHEMA)), AS_OF)
    pub = marts.citations_by_publisher(dim).collect()[0]
    assert pub.citation_market_share is None and pub.publisher_influence_score is None
    jour = marts.citations_by_journal(dim).collect()[0]
    assert jour.journal_impact_score is None

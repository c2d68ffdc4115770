"""Plain-SQL statements of the staging and mart reports, for cross-checking.

Each constant is a self-contained DuckDB query over a view named ``works``
that states what the matching operator returns, with the reporting date
pinned to 2025-06-30 (current year 2025). They are test oracles, not an
execution path.
"""

from biblioforge.operators.topics import STOP_WORDS

# Staged works and the publication dimension, shared by every statement below.
STAGED_WORKS_CTE = """
WITH stg AS (
  SELECT
    CAST(id AS BIGINT) AS id,
    coalesce(trim(title, ' '), '') AS title,
    coalesce(authors, CAST([] AS VARCHAR[])) AS authors,
    coalesce(published_date, DATE '1970-01-01') AS published_date,
    CAST(year(coalesce(published_date, DATE '1970-01-01')) AS INTEGER) AS published_year,
    coalesce(lower(trim(doi, ' ')), '') AS doi,
    coalesce(trim(journal, ' '), '') AS journal,
    coalesce(trim(publisher, ' '), '') AS publisher,
    CAST(CASE WHEN is_referenced_by_count IS NULL OR is_referenced_by_count < 0 THEN 0
              ELSE is_referenced_by_count END AS INTEGER) AS is_referenced_by_count,
    CAST(CASE WHEN reference_count IS NULL OR reference_count < 0 THEN 0
              ELSE reference_count END AS INTEGER) AS reference_count,
    coalesce(trim(title, ' '), '') = '' AS is_missing_title,
    coalesce(lower(trim(doi, ' ')), '') = '' AS is_missing_doi,
    coalesce(trim(journal, ' '), '') = '' AS is_missing_journal,
    coalesce(len(authors), 0) = 0 AS is_missing_authors
  FROM works
),
dim AS (
  SELECT id, title, published_year, doi, journal, publisher, is_referenced_by_count, reference_count,
    CASE WHEN is_referenced_by_count > 0 THEN ln(is_referenced_by_count + 1) * 10 ELSE 0.0 END
      AS citation_impact_score,
    CAST(2025 - published_year AS INTEGER) AS publication_age_years,
    CASE WHEN 2025 - published_year > 0 THEN CAST(is_referenced_by_count AS DOUBLE) / (2025 - published_year)
         ELSE CAST(is_referenced_by_count AS DOUBLE) END AS citations_per_year,
    CAST((CASE WHEN NOT is_missing_title THEN 1 ELSE 0 END + CASE WHEN NOT is_missing_doi THEN 1 ELSE 0 END
        + CASE WHEN NOT is_missing_journal THEN 1 ELSE 0 END + CASE WHEN NOT is_missing_authors THEN 1 ELSE 0 END)
        AS DOUBLE) / 4 AS data_quality_score
  FROM stg
),
authorship AS (
  SELECT s.id AS publication_id, CAST(u.pos AS INTEGER) AS author_position, trim(u.name, ' ') AS author_name,
         md5(lower(trim(u.name, ' '))) AS author_id, s.doi, s.title, s.published_year
  FROM stg s, LATERAL (SELECT unnest(s.authors) AS name, generate_subscripts(s.authors, 1) AS pos) u
  WHERE len(s.authors) > 0 AND trim(u.name, ' ') <> ''
),
tiered AS (
  SELECT *, CASE WHEN is_referenced_by_count = 0 THEN 'Uncited'
                 WHEN is_referenced_by_count <= 5 THEN 'Low Impact'
                 WHEN is_referenced_by_count <= 20 THEN 'Moderate Impact'
                 WHEN is_referenced_by_count <= 100 THEN 'High Impact'
                 ELSE 'Exceptional Impact' END AS citation_tier
  FROM dim WHERE published_year >= 1990
),
pairs AS (
  SELECT a1.publication_id, a1.author_name AS author_1, a2.author_name AS author_2,
         d.published_year, d.journal, d.is_referenced_by_count
  FROM authorship a1 JOIN authorship a2
    ON a1.publication_id = a2.publication_id AND a1.author_name < a2.author_name
  JOIN dim d ON d.id = a1.publication_id
),
terms AS (
  SELECT id, word, published_year, journal, is_referenced_by_count FROM (
    SELECT id, published_year, journal, is_referenced_by_count,
      unnest(regexp_split_to_array(lower(regexp_replace(trim(title, ' '), '[^a-zA-Z0-9\\s]', ' ', 'g')), '\\s+'))
        AS word
    FROM dim WHERE length(trim(title, ' ')) > 10)
  WHERE length(word) >= 4 AND regexp_full_match(word, '[a-z]+')
    AND word NOT IN (""" + ", ".join(f"'{word}'" for word in STOP_WORDS) + """)
)
"""

STG_PUBLICATIONS_SQL = STAGED_WORKS_CTE + """
SELECT id, title, authors, published_date, published_year, doi, journal, publisher,
       is_referenced_by_count, reference_count, is_missing_title, is_missing_doi, is_missing_journal,
       is_missing_authors
FROM stg
"""

STG_AUTHORS_SQL = STAGED_WORKS_CTE + """
SELECT publication_id, author_position, author_name, author_id, doi, title, published_year FROM authorship
"""

DIM_PUBLICATIONS_SQL = STAGED_WORKS_CTE + "SELECT * FROM dim"

DIM_AUTHORS_SQL = STAGED_WORKS_CTE + """
, per_author AS (
  SELECT a.author_id, min(a.author_name) AS author_name,
    count(DISTINCT a.publication_id) AS total_publications,
    min(d.published_year) AS first_publication_year, max(d.published_year) AS latest_publication_year,
    CAST(max(d.published_year) - min(d.published_year) + 1 AS INTEGER) AS career_span_years,
    CAST(sum(d.is_referenced_by_count) AS BIGINT) AS total_citations,
    avg(d.is_referenced_by_count) AS avg_citations_per_paper,
    count(*) FILTER (WHERE a.author_position = 1) AS first_author_papers,
    count(DISTINCT d.journal) AS journals_published_in,
    count(DISTINCT d.publisher) AS publishers_worked_with
  FROM authorship a LEFT JOIN dim d ON a.publication_id = d.id
  GROUP BY a.author_id
)
SELECT author_id, author_name, total_publications, first_publication_year, latest_publication_year,
  career_span_years, total_citations, avg_citations_per_paper, first_author_papers, journals_published_in,
  publishers_worked_with,
  CAST(CASE WHEN total_publications >= 10
       THEN round_even(sqrt((total_citations * total_publications) // 2), 0)
       ELSE total_publications END AS BIGINT) AS estimated_h_index,
  CASE WHEN career_span_years > 0 THEN total_publications / career_span_years
       ELSE CAST(total_publications AS DOUBLE) END AS publications_per_year,
  CAST(first_author_papers AS DOUBLE) / total_publications AS first_author_ratio
FROM per_author
"""

CITATIONS_BY_YEAR_SQL = STAGED_WORKS_CTE + """
, yearly AS (
  SELECT published_year, count(*) AS total_publications,
    CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
    CAST(sum(reference_count) AS BIGINT) AS total_references,
    avg(is_referenced_by_count) AS avg_citations_per_paper, avg(reference_count) AS avg_references_per_paper,
    max(is_referenced_by_count) AS max_citations, min(is_referenced_by_count) AS min_citations,
    quantile_cont(is_referenced_by_count, 0.5) AS median_citations,
    count(*) FILTER (WHERE is_referenced_by_count > 0) AS cited_publications,
    count(*) FILTER (WHERE is_referenced_by_count = 0) AS uncited_publications
  FROM dim WHERE published_year BETWEEN 1990 AND 2025 GROUP BY published_year
), lagged AS (
  SELECT *, lag(total_publications) OVER (ORDER BY published_year) AS prev_year_publications,
            lag(total_citations) OVER (ORDER BY published_year) AS prev_year_citations
  FROM yearly
)
SELECT published_year, total_publications, total_citations, total_references, avg_citations_per_paper,
  avg_references_per_paper, max_citations, min_citations, median_citations, cited_publications,
  uncited_publications, CAST(cited_publications AS DOUBLE) / total_publications AS citation_rate,
  prev_year_publications, prev_year_citations,
  CASE WHEN prev_year_publications > 0
       THEN CAST(total_publications - prev_year_publications AS DOUBLE) / prev_year_publications * 100
  END AS publications_growth_rate_pct,
  CASE WHEN prev_year_citations > 0
       THEN CAST(total_citations - prev_year_citations AS DOUBLE) / prev_year_citations * 100
  END AS citations_growth_rate_pct
FROM lagged
"""

_GROUP_PROFILE = """
  count(*) AS total_publications,
  count(DISTINCT published_year) AS years_active,
  min(published_year) AS first_publication_year, max(published_year) AS latest_publication_year,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
  CAST(sum(reference_count) AS BIGINT) AS total_references,
  avg(is_referenced_by_count) AS avg_citations_per_paper, avg(reference_count) AS avg_references_per_paper,
  max(is_referenced_by_count) AS max_citations,
  quantile_cont(is_referenced_by_count, 0.5) AS median_citations,
  count(*) FILTER (WHERE is_referenced_by_count > 0) AS cited_publications,
  avg(data_quality_score) AS avg_data_quality_score
"""

CITATIONS_BY_JOURNAL_SQL = STAGED_WORKS_CTE + """
, prof AS (SELECT journal, """ + _GROUP_PROFILE + """ FROM dim WHERE trim(journal, ' ') <> '' GROUP BY journal),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (ORDER BY total_citations DESC, journal) AS INTEGER) AS rank_by_total_citations,
    CAST(row_number() OVER (ORDER BY avg_citations_per_paper DESC, journal) AS INTEGER) AS rank_by_avg_citations,
    CAST(row_number() OVER (ORDER BY total_publications DESC, journal) AS INTEGER) AS rank_by_publication_count,
    CAST(cited_publications AS DOUBLE) / total_publications AS citation_rate,
    CAST(total_publications AS DOUBLE) / years_active AS publications_per_year
  FROM prof
)
SELECT journal, total_publications, years_active, first_publication_year, latest_publication_year,
  total_citations, total_references, avg_citations_per_paper, avg_references_per_paper, max_citations,
  median_citations, cited_publications, avg_data_quality_score, rank_by_total_citations,
  rank_by_avg_citations, rank_by_publication_count, citation_rate, publications_per_year,
  (avg_citations_per_paper / nullif(max(avg_citations_per_paper) OVER (), 0) * 0.4 + citation_rate * 0.3
   + publications_per_year / nullif(max(publications_per_year) OVER (), 0) * 0.3) * 100 AS journal_impact_score
FROM ranked
QUALIFY total_publications >= 5
"""

CITATIONS_BY_PUBLISHER_SQL = STAGED_WORKS_CTE + """
, prof AS (SELECT publisher, count(DISTINCT journal) AS total_journals, """ + _GROUP_PROFILE + """
  FROM dim WHERE trim(publisher, ' ') <> '' GROUP BY publisher),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (ORDER BY total_citations DESC, publisher) AS INTEGER) AS rank_by_total_citations,
    CAST(row_number() OVER (ORDER BY avg_citations_per_paper DESC, publisher) AS INTEGER) AS rank_by_avg_citations,
    CAST(row_number() OVER (ORDER BY total_publications DESC, publisher) AS INTEGER) AS rank_by_publication_count,
    CAST(row_number() OVER (ORDER BY total_journals DESC, publisher) AS INTEGER) AS rank_by_journal_count,
    CAST(cited_publications AS DOUBLE) / total_publications AS citation_rate,
    CAST(total_publications AS DOUBLE) / years_active AS publications_per_year,
    CAST(total_journals AS DOUBLE) / years_active AS journals_per_year,
    CAST(total_publications AS DOUBLE) / nullif(sum(total_publications) OVER (), 0) AS publication_market_share,
    CAST(total_citations AS DOUBLE) / nullif(sum(total_citations) OVER (), 0) AS citation_market_share,
    CAST(total_journals AS DOUBLE) / nullif(sum(total_journals) OVER (), 0) AS journal_market_share
  FROM prof
)
SELECT publisher, total_publications, total_journals, years_active, total_citations, avg_citations_per_paper,
  median_citations, cited_publications, rank_by_total_citations, rank_by_avg_citations,
  rank_by_publication_count, rank_by_journal_count, citation_rate, publications_per_year, journals_per_year,
  publication_market_share, citation_market_share, journal_market_share,
  (avg_citations_per_paper / nullif(max(avg_citations_per_paper) OVER (), 0) * 0.3 + citation_rate * 0.25
   + publication_market_share * 0.25 + citation_market_share * 0.2) * 100 AS publisher_influence_score
FROM ranked
QUALIFY total_publications >= 10
"""

CITATION_PATTERNS_SQL = STAGED_WORKS_CTE + """
SELECT citation_tier AS analysis_category, count(*) AS metric_value, 'Papers in tier' AS metric_description,
       avg(is_referenced_by_count) AS secondary_metric
FROM tiered GROUP BY citation_tier
"""

CITATION_DISTRIBUTION_SQL = STAGED_WORKS_CTE + """
SELECT citation_tier, count(*) AS paper_count, CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
  avg(is_referenced_by_count) AS avg_citations, quantile_cont(is_referenced_by_count, 0.5) AS median_citations,
  max(is_referenced_by_count) AS max_citations, min(is_referenced_by_count) AS min_citations
FROM tiered GROUP BY citation_tier
"""

JOURNAL_CITATION_PATTERNS_SQL = STAGED_WORKS_CTE + """
SELECT journal, count(*) AS total_papers, CAST(sum(is_referenced_by_count) AS BIGINT) AS total_journal_citations,
  avg(is_referenced_by_count) AS avg_citations_per_paper,
  quantile_cont(is_referenced_by_count, 0.5) AS median_citations,
  max(is_referenced_by_count) AS highest_cited_paper,
  CAST(count(*) FILTER (WHERE is_referenced_by_count = 0) AS DOUBLE) / count(*) AS uncited_rate
FROM tiered WHERE trim(journal, ' ') <> '' GROUP BY journal HAVING count(*) >= 20
"""

CITATION_AGING_SQL = STAGED_WORKS_CTE + """
SELECT publication_age_years, count(*) AS papers_at_age, avg(is_referenced_by_count) AS avg_citations_at_age,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations_at_age
FROM tiered WHERE publication_age_years BETWEEN 1 AND 20 GROUP BY publication_age_years
"""

QUALITY_ASSESSMENT_SQL = STAGED_WORKS_CTE + """
, q AS (
  SELECT *, CASE WHEN data_quality_score = 1 THEN 'Perfect (1.0)'
                 WHEN data_quality_score >= 0.75 THEN 'High (0.75-0.99)'
                 WHEN data_quality_score >= 0.5 THEN 'Medium (0.5-0.74)'
                 WHEN data_quality_score >= 0.25 THEN 'Low (0.25-0.49)'
                 ELSE 'Very Low (0-0.24)' END AS quality_tier
  FROM dim
)
SELECT quality_tier,
  CAST(CASE quality_tier WHEN 'Perfect (1.0)' THEN 1 WHEN 'High (0.75-0.99)' THEN 2
       WHEN 'Medium (0.5-0.74)' THEN 3 WHEN 'Low (0.25-0.49)' THEN 4 ELSE 5 END AS INTEGER) AS tier_order,
  count(*) AS paper_count, avg(is_referenced_by_count) AS avg_citations, avg(reference_count) AS avg_references,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
  CAST(count(*) FILTER (WHERE is_referenced_by_count > 0) AS DOUBLE) / count(*) AS citation_rate
FROM q GROUP BY quality_tier
"""

PUBLICATION_ANOMALIES_SQL = STAGED_WORKS_CTE + """
SELECT id,
  length(trim(title, ' ')) < 10 AS suspiciously_short_title,
  length(trim(title, ' ')) > 300 AS suspiciously_long_title,
  is_referenced_by_count > 1000 AS suspiciously_high_citations,
  reference_count = 0 AS no_references_flag,
  reference_count > 200 AS excessive_references_flag,
  CASE WHEN reference_count <> 0 THEN CAST(is_referenced_by_count AS DOUBLE) / reference_count END
    AS citation_reference_ratio,
  data_quality_score
FROM dim
"""

PUBLISHER_QUALITY_SQL = STAGED_WORKS_CTE + """
SELECT publisher, count(*) AS total_papers, avg(data_quality_score) AS avg_quality_score,
  CAST(count(*) FILTER (WHERE data_quality_score >= 0.75) AS DOUBLE) / count(*) AS high_quality_rate,
  avg(is_referenced_by_count) AS avg_citations,
  avg(CASE WHEN reference_count <> 0 THEN CAST(is_referenced_by_count AS DOUBLE) / reference_count END)
    AS avg_citation_ref_ratio
FROM dim WHERE trim(publisher, ' ') <> '' GROUP BY publisher HAVING count(*) >= 100
"""

TEMPORAL_TRENDS_SQL = STAGED_WORKS_CTE + """
, yearly AS (
  SELECT published_year, count(*) AS total_publications,
    CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
    avg(is_referenced_by_count) AS avg_citations_per_paper, count(DISTINCT journal) AS active_journals,
    count(*) FILTER (WHERE is_referenced_by_count >= 100) AS highly_cited_count,
    CAST(count(*) FILTER (WHERE is_referenced_by_count = 0) AS DOUBLE) / count(*) AS uncited_rate
  FROM dim GROUP BY published_year
), lagged AS (
  SELECT *, lag(total_publications) OVER (ORDER BY published_year) AS prev_pubs,
            lag(total_citations) OVER (ORDER BY published_year) AS prev_cites
  FROM yearly
)
SELECT published_year, total_publications, total_citations, avg_citations_per_paper, active_journals,
  highly_cited_count,
  CASE WHEN prev_pubs > 0 THEN CAST(total_publications - prev_pubs AS DOUBLE) / prev_pubs * 100 END
    AS pub_growth_rate,
  CASE WHEN prev_cites > 0 THEN CAST(total_citations - prev_cites AS DOUBLE) / prev_cites * 100 END
    AS citation_growth_rate,
  uncited_rate
FROM lagged
"""

YEARLY_METRICS_SQL = STAGED_WORKS_CTE + """
SELECT published_year, count(*) AS total_publications, count(DISTINCT journal) AS active_journals,
  count(DISTINCT publisher) AS active_publishers, CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations,
  avg(is_referenced_by_count) AS avg_citations_per_paper, max(is_referenced_by_count) AS highest_cited_paper,
  CAST(sum(reference_count) AS BIGINT) AS total_references, avg(reference_count) AS avg_references_per_paper,
  avg(data_quality_score) AS avg_data_quality,
  CAST(count(*) FILTER (WHERE is_referenced_by_count = 0) AS DOUBLE) / count(*) AS uncited_rate,
  count(*) FILTER (WHERE is_referenced_by_count >= 100) AS highly_cited_count
FROM dim GROUP BY published_year
"""

DECADE_ANALYSIS_SQL = STAGED_WORKS_CTE + """
SELECT CAST(floor(published_year / 10) * 10 AS INTEGER) AS decade_start,
  CAST(CAST(floor(published_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade_label,
  count(*) AS total_publications_decade, CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations_decade,
  avg(is_referenced_by_count) AS avg_citations_per_paper_decade
FROM dim GROUP BY 1, 2
"""

TITLE_TERMS_SQL = STAGED_WORKS_CTE + "SELECT id, word, published_year, journal, is_referenced_by_count FROM terms"

RESEARCH_TOPICS_SQL = STAGED_WORKS_CTE + """
, agg AS (
  SELECT word, count(*) AS word_frequency, count(DISTINCT id) AS papers_with_word,
    count(DISTINCT journal) AS journals_with_word, count(DISTINCT published_year) AS years_appeared,
    CAST(sum(is_referenced_by_count) AS BIGINT) AS total_citations_for_word,
    avg(is_referenced_by_count) AS avg_citations_per_paper,
    min(published_year) AS first_appearance, max(published_year) AS latest_appearance
  FROM terms GROUP BY word HAVING count(*) >= 5
)
SELECT word, word_frequency, papers_with_word, journals_with_word, years_appeared, total_citations_for_word,
  avg_citations_per_paper, CAST(total_citations_for_word AS DOUBLE) AS word_impact_score,
  CASE WHEN first_appearance >= 2015 THEN 'Emerging' WHEN first_appearance >= 2010 THEN 'Growing'
       WHEN first_appearance >= 2005 THEN 'Established' ELSE 'Legacy' END AS term_lifecycle,
  first_appearance, latest_appearance
FROM agg
"""

COLLABORATION_METRICS_SQL = STAGED_WORKS_CTE + """
SELECT author_1, author_2, count(*) AS collaboration_count, count(DISTINCT published_year) AS years_collaborated,
  count(DISTINCT journal) AS journals_collaborated,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS total_collaboration_citations,
  avg(is_referenced_by_count) AS avg_collaboration_citations,
  min(published_year) AS first_collaboration, max(published_year) AS latest_collaboration
FROM pairs GROUP BY author_1, author_2
"""

COLLABORATION_NETWORK_SQL = STAGED_WORKS_CTE + """
SELECT author_1, author_2, count(*) AS collaboration_count,
  CASE WHEN count(*) >= 5 THEN 'Very Strong' WHEN count(*) >= 3 THEN 'Strong' ELSE 'Moderate' END
    AS collaboration_strength,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS total_collaboration_citations,
  count(DISTINCT published_year) AS years_collaborated, count(DISTINCT journal) AS journals_collaborated
FROM pairs GROUP BY author_1, author_2 HAVING count(*) >= 2
"""

AUTHOR_YEAR_OUTPUT_SQL = STAGED_WORKS_CTE + """
SELECT a.author_id, min(a.author_name) AS author_name, d.published_year,
  count(DISTINCT a.publication_id) AS works, count(*) AS authorships,
  CAST(sum(d.is_referenced_by_count) AS BIGINT) AS citations, count(DISTINCT d.journal) AS journals
FROM authorship a JOIN dim d ON a.publication_id = d.id
GROUP BY a.author_id, d.published_year
"""

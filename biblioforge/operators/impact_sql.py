"""Plain-SQL statements of the citation-impact and DOI-prefix reports, for cross-checking."""

from biblioforge.operators.clean_sql import _strip, normalized_doi_sql
from biblioforge.operators.marts_sql import STAGED_WORKS_CTE

H_INDEX_SQL = STAGED_WORKS_CTE + """
, entities AS (
  SELECT DISTINCT 'author' AS entity_type, a.author_id AS entity, s.id, s.is_referenced_by_count AS cites
  FROM authorship a JOIN stg s ON a.publication_id = s.id
  UNION ALL SELECT 'journal', journal, id, is_referenced_by_count FROM stg WHERE journal <> ''
  UNION ALL SELECT 'publisher', publisher, id, is_referenced_by_count FROM stg WHERE publisher <> ''
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY entity_type, entity ORDER BY cites DESC) AS place FROM entities
)
SELECT entity_type, entity, count(*) AS n_works, count(*) FILTER (WHERE cites >= place) AS h_index
FROM placed GROUP BY entity_type, entity
"""

NORMALIZED_CITATION_IMPACT_SQL = STAGED_WORKS_CTE + """
, years AS (SELECT published_year, avg(is_referenced_by_count) AS expected, count(*) AS n FROM stg GROUP BY 1)
SELECT s.id, s.published_year, y.expected AS expected_citations,
  CASE WHEN y.expected > 0 THEN s.is_referenced_by_count / y.expected END AS normalized_citations,
  (rank() OVER (PARTITION BY s.published_year ORDER BY s.is_referenced_by_count) - 1) / y.n AS citation_percentile
FROM stg s JOIN years y ON s.published_year = y.published_year
"""

DOI_PREFIX_PROFILE_SQL = f"""
WITH named AS (
  SELECT split_part({normalized_doi_sql('doi')}, '/', 1) AS doi_prefix,
    nullif(nullif(lower({_strip('publisher')}), ''), '[publisher missing]') AS publisher,
    nullif(nullif(lower({_strip('journal')}), ''), '[journal missing]') AS journal
  FROM works WHERE contains({normalized_doi_sql('doi')}, '/')
),
ranked AS (
  SELECT doi_prefix, publisher, row_number() OVER (PARTITION BY doi_prefix ORDER BY count(*) DESC, publisher) AS place
  FROM named WHERE publisher IS NOT NULL GROUP BY doi_prefix, publisher
)
SELECT n.doi_prefix, count(*) AS n_works, count(DISTINCT n.publisher) AS n_publishers,
  count(DISTINCT n.journal) AS n_journals, min(r.publisher) AS main_publisher,
  count(*) FILTER (WHERE n.publisher <> r.publisher) AS mismatched_works
FROM named n LEFT JOIN ranked r ON n.doi_prefix = r.doi_prefix AND r.place = 1
WHERE starts_with(n.doi_prefix, '10.') GROUP BY n.doi_prefix
"""

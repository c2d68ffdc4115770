"""Plain-SQL statements of the standalone data checks, for cross-checking (DuckDB, view ``works``)."""

from biblioforge.operators.marts_sql import STAGED_WORKS_CTE

CHECK_NOT_NULL_SQL = STAGED_WORKS_CTE + """
SELECT 'works' AS model, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM works
UNION ALL SELECT 'stg_publications', 'id', count(*) FILTER (WHERE id IS NULL) FROM stg
UNION ALL SELECT 'stg_publications', 'title', count(*) FILTER (WHERE title IS NULL) FROM stg
UNION ALL SELECT 'stg_publications', 'published_date', count(*) FILTER (WHERE published_date IS NULL) FROM stg
UNION ALL SELECT 'stg_publications', 'published_year', count(*) FILTER (WHERE published_year IS NULL) FROM stg
UNION ALL SELECT 'stg_publications', 'is_referenced_by_count',
  count(*) FILTER (WHERE is_referenced_by_count IS NULL) FROM stg
UNION ALL SELECT 'stg_publications', 'reference_count', count(*) FILTER (WHERE reference_count IS NULL) FROM stg
UNION ALL SELECT 'stg_authors', 'publication_id', count(*) FILTER (WHERE publication_id IS NULL) FROM authorship
UNION ALL SELECT 'stg_authors', 'author_name', count(*) FILTER (WHERE author_name IS NULL) FROM authorship
UNION ALL SELECT 'stg_authors', 'author_position', count(*) FILTER (WHERE author_position IS NULL) FROM authorship
UNION ALL SELECT 'dim_publications', 'id', count(*) FILTER (WHERE id IS NULL) FROM dim
UNION ALL SELECT 'dim_publications', 'citation_impact_score',
  count(*) FILTER (WHERE citation_impact_score IS NULL) FROM dim
UNION ALL SELECT 'dim_publications', 'data_quality_score', count(*) FILTER (WHERE data_quality_score IS NULL) FROM dim
"""

CHECK_UNIQUE_SQL = STAGED_WORKS_CTE + """
SELECT 'works' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS count
  FROM works WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'works', 'doi', doi, count(*) FROM works WHERE doi IS NOT NULL AND doi <> ''
  GROUP BY doi HAVING count(*) > 1
UNION ALL SELECT 'stg_publications', 'id', CAST(id AS VARCHAR), count(*) FROM stg GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stg_publications', 'doi', doi, count(*) FROM stg WHERE doi <> '' GROUP BY doi HAVING count(*) > 1
UNION ALL SELECT 'dim_publications', 'id', CAST(id AS VARCHAR), count(*) FROM dim GROUP BY id HAVING count(*) > 1
"""

CHECK_RANGE_SQL = STAGED_WORKS_CTE + """
SELECT 'works' AS model, 'is_referenced_by_count' AS column_name,
  count(*) FILTER (WHERE is_referenced_by_count < 0) AS failures FROM works
UNION ALL SELECT 'works', 'reference_count', count(*) FILTER (WHERE reference_count < 0) FROM works
UNION ALL SELECT 'stg_publications', 'is_referenced_by_count',
  count(*) FILTER (WHERE is_referenced_by_count < 0) FROM stg
UNION ALL SELECT 'stg_publications', 'reference_count', count(*) FILTER (WHERE reference_count < 0) FROM stg
UNION ALL SELECT 'stg_authors', 'author_position', count(*) FILTER (WHERE author_position < 1) FROM authorship
UNION ALL SELECT 'dim_publications', 'citation_impact_score', count(*) FILTER (WHERE citation_impact_score < 0) FROM dim
UNION ALL SELECT 'dim_publications', 'data_quality_score',
  count(*) FILTER (WHERE data_quality_score < 0 OR data_quality_score > 1) FROM dim
"""

CHECK_VALUES_SQL = STAGED_WORKS_CTE + """
SELECT published_year, count(*) AS failures FROM stg
WHERE published_year < 1900 OR published_year > 2029 GROUP BY published_year
"""

CHECK_RELATIONSHIP_SQL = STAGED_WORKS_CTE + """
SELECT publication_id, count(*) AS failures FROM authorship a
WHERE publication_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg s WHERE s.id = a.publication_id)
GROUP BY publication_id
"""

CHECK_FRESHNESS_SQL = """
SELECT max(loaded_at) AS max_loaded_at,
  epoch(TIMESTAMPTZ '2025-06-30 00:00:00+00' - max(loaded_at)) / 3600.0 AS age_hours,
  CASE WHEN max(loaded_at) IS NULL THEN 'fail'
       WHEN epoch(TIMESTAMPTZ '2025-06-30 00:00:00+00' - max(loaded_at)) / 3600.0 <= 24 THEN 'pass'
       WHEN epoch(TIMESTAMPTZ '2025-06-30 00:00:00+00' - max(loaded_at)) / 3600.0 <= 48 THEN 'warn'
       ELSE 'fail' END AS status
FROM works
"""

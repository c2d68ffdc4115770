"""Plain-SQL statement of the citation count refresh, for cross-checking (DuckDB, views ``works``, ``work_records``)."""

from biblioforge.operators.clean_sql import normalized_doi_sql

CITATION_COUNT_REFRESH_SQL = f"""
WITH latest AS (
  SELECT d, cites, refs, run_ts FROM (
    SELECT {normalized_doi_sql('doi')} AS d, is_referenced_by_count AS cites, reference_count AS refs, run_ts,
      row_number() OVER (PARTITION BY {normalized_doi_sql('doi')} ORDER BY run_ts DESC, page_no DESC, item_pos DESC) AS rn
    FROM work_records WHERE is_referenced_by_count IS NOT NULL AND {normalized_doi_sql('doi')} <> '')
  WHERE rn = 1
)
SELECT w.id, l.d AS doi, w.is_referenced_by_count AS old_is_referenced_by_count,
  CAST(l.cites AS INTEGER) AS is_referenced_by_count,
  CAST(coalesce(l.refs, w.reference_count) AS INTEGER) AS reference_count, l.run_ts AS source_run_ts
FROM works w JOIN latest l ON {normalized_doi_sql('w.doi')} = l.d
"""

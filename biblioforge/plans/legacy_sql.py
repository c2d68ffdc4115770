"""Plain-SQL statement of a load with older tables' literal values (DuckDB, view ``work_records``)."""

from biblioforge.operators.clean_sql import FLATTEN_RECORDS_SQL, bare_doi_sql

_ALTERED = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN len({c}) > 0 AND {c}[1] IS NULL THEN ['None'] ELSE {c} END AS {c}"
    for c in ("title", "container_title")) + ") FROM work_records"

LEGACY_WORKS_LOAD_SQL = f"""
WITH altered AS ({_ALTERED}),
flat AS ({FLATTEN_RECORDS_SQL.replace("work_records", "altered")}),
named AS (SELECT DISTINCT run_ts, page_no, item_pos, {bare_doi_sql("doi")} AS bare FROM work_records),
ranked AS (
  SELECT flat.*, bare, row_number() OVER (PARTITION BY bare ORDER BY run_ts, page_no, item_pos) AS rn
  FROM flat JOIN named USING (run_ts, page_no, item_pos) WHERE bare <> '')
SELECT bare AS doi, title, string_split(authors, ', ') AS authors, TRY_CAST(published_date AS DATE) AS published_date,
  journal, publisher, is_referenced_by_count, reference_count
FROM ranked WHERE rn = 1
"""

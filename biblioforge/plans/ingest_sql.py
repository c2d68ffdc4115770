"""Plain-SQL statement of the preprocessing job's output, for cross-checking (DuckDB, view ``work_records``)."""

from biblioforge.operators.clean_sql import FLATTEN_RECORDS_SQL

PREPROCESS_JOB_SQL = (
    "WITH f AS (" + FLATTEN_RECORDS_SQL + "), r AS (SELECT *, row_number() OVER (PARTITION BY doi "
    "ORDER BY run_ts, page_no, item_pos) AS rn FROM f WHERE doi <> '') SELECT doi, title, authors, "
    "published_date, journal, publisher, is_referenced_by_count, reference_count, run_ts, page_no, "
    "item_pos FROM r WHERE rn = 1"
)

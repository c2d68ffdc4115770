"""Plain-SQL statements (DuckDB) of the metadata history and of the corrections of stored works."""

from biblioforge.operators.clean_sql import FLATTEN_RECORDS_SQL, _clean, _strip, normalized_doi_sql

_VALUES = ("title", "authors", "published_date", "journal", "publisher", "is_referenced_by_count", "reference_count")

WORKS_SNAPSHOT_SQL = f"""
WITH flat AS ({FLATTEN_RECORDS_SQL}),
runs AS (
  SELECT * FROM flat WHERE doi <> ''
  QUALIFY row_number() OVER (PARTITION BY doi, run_ts ORDER BY page_no DESC, item_pos DESC) = 1
),
starts AS (
  SELECT * FROM runs
  WINDOW w AS (PARTITION BY doi ORDER BY run_ts)
  QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'lag({v}) OVER w IS DISTINCT FROM {v}' for v in _VALUES)}
)
SELECT doi, run_ts AS valid_from, lead(run_ts) OVER (PARTITION BY doi ORDER BY run_ts) AS valid_to, {', '.join(_VALUES)}
FROM starts
"""


def _present(expr: str, placeholder: str = "") -> str:
    return f"nullif(nullif({expr}, ''), '{placeholder}')"


def _day(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND {text} >= '0001' "
            f"AND try_strptime({text}, '%Y-%m-%d') IS NOT NULL THEN {text} END")


_STORED_AUTHORS = _strip("regexp_replace(" + _clean(
    "array_to_string(list_filter(list_transform(authors, lambda a: " + _strip("a") + "), lambda a: a <> ''), '; ')")
    + r", ';\s*;', ';', 'g')")

WORKS_CORRECTIONS_SQL = f"""
WITH flat AS ({FLATTEN_RECORDS_SQL.replace('FROM work_records', 'FROM refetched_records')}),
stored AS (
  SELECT id, loaded_at, {normalized_doi_sql('doi')} AS doi, {_present(_clean('title'), '[Title Missing]')} AS title,
    {_present(_STORED_AUTHORS)} AS authors, strftime(published_date, '%Y-%m-%d') AS published_date,
    {_present(_clean('journal'), '[Journal Missing]')} AS journal,
    {_present(_clean('publisher'), '[Publisher Missing]')} AS publisher
  FROM works
),
matched AS (
  SELECT s.*, f.run_ts AS source_run_ts, {_present('f.title', '[Title Missing]')} AS n_title,
    {_present('f.authors')} AS n_authors, {_day('f.published_date')} AS n_published_date,
    {_present('f.journal', '[Journal Missing]')} AS n_journal, {_present('f.publisher', '[Publisher Missing]')} AS n_publisher
  FROM stored s JOIN flat f ON s.doi = f.doi AND s.doi <> '' AND f.run_ts > s.loaded_at
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY f.run_ts DESC, f.page_no DESC, f.item_pos DESC) = 1
)
""" + " UNION ALL ".join(
    f"SELECT id, '{f}' AS field, {f} AS old_value, n_{f} AS new_value, source_run_ts FROM matched "
    f"WHERE n_{f} IS NOT NULL AND {f} IS DISTINCT FROM n_{f}"
    for f in ("title", "authors", "published_date", "journal", "publisher"))

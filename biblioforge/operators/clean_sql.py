r"""Plain-SQL statements of the record-cleaning reports, for cross-checking.

DuckDB's regular expressions treat ``\s`` as ASCII white space only, so the
statements spell out the Unicode white-space class the cleaning uses. Each
constant is a DuckDB query over views named after the tables.
"""

# Unicode white space as one RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(expr: str) -> str:
    return _strip(f"regexp_replace({expr}, '{_WS}+', ' ', 'g')")


def bare_doi_sql(expr: str) -> str:
    """SQL for a lowercase DOI without its prefixes, not stripped again."""
    s = f"lower({_strip(expr)})"
    s = f"regexp_replace({s}, '^(https?://)?(dx\\.)?doi\\.org/', '')"
    return f"regexp_replace({s}, '^doi:', '')"


def normalized_doi_sql(expr: str) -> str:
    """SQL for the normalized form of a DOI expression."""
    return _strip(bare_doi_sql(expr))


def _date(parts: str) -> str:
    y, m, d = f"{parts}[1]", f"{parts}[2]", f"{parts}[3]"
    return (f"CASE WHEN {y} IS NULL THEN NULL WHEN {m} IS NULL THEN printf('%04d-01-01', {y}) "
            f"WHEN {d} IS NULL THEN printf('%04d-%02d-01', {y}, {m}) "
            f"ELSE printf('%04d-%02d-%02d', {y}, {m}, {d}) END")


_PARTS = ("coalesce(" + ", ".join(
    f"CASE WHEN len({f}.date_parts[1]) > 0 THEN {f}.date_parts[1] END"
    for f in ("issued", "published", "published_print", "published_online")) + ")")

_NAMES = ("list_filter(list_transform(author, lambda a: " +
          _strip("concat_ws(' ', coalesce(" + _strip("a.given") + ", ''), coalesce(" + _strip("a.family") + ", ''))")
          + "), lambda n: n <> '')")

DOI_NORMALIZE_SQL = f"""
SELECT doi AS doi_raw, {normalized_doi_sql('doi')} AS doi_norm, count(*) AS n_records
FROM work_records WHERE doi IS NOT NULL GROUP BY doi
"""

DEDUP_DOI_SQL = f"""
SELECT doi, run_ts, page_no, item_pos, doi_raw FROM (
  SELECT {normalized_doi_sql('doi')} AS doi, run_ts, page_no, item_pos, doi AS doi_raw,
         row_number() OVER (PARTITION BY {normalized_doi_sql('doi')} ORDER BY run_ts, page_no, item_pos) AS rn
  FROM work_records WHERE {normalized_doi_sql('doi')} <> '')
WHERE rn = 1
"""

CITATION_HISTORY_SQL = f"""
WITH per_run AS (
  SELECT {normalized_doi_sql('doi')} AS doi, run_ts, max(is_referenced_by_count) AS cites
  FROM work_records WHERE is_referenced_by_count IS NOT NULL AND {normalized_doi_sql('doi')} <> ''
  GROUP BY 1, 2
)
SELECT doi, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
  CAST(arg_min(cites, run_ts) AS INTEGER) AS first_count, CAST(arg_max(cites, run_ts) AS INTEGER) AS last_count,
  count(*) AS n_fetches
FROM per_run GROUP BY doi HAVING count(*) >= 2
"""

RUN_SUMMARY_SQL = f"""
WITH k AS (SELECT run_ts, page_no, item_pos, {normalized_doi_sql('doi')} AS d FROM work_records),
firsts AS (SELECT d, min(run_ts) AS run_ts FROM k WHERE d <> '' GROUP BY d)
SELECT run_ts, count(*) AS fetched_records, count(*) FILTER (WHERE d <> '') AS records_with_doi,
  count(DISTINCT d) FILTER (WHERE d <> '') AS unique_dois,
  (SELECT count(*) FROM firsts f WHERE f.run_ts = k.run_ts) AS new_dois,
  count(*) - count(DISTINCT (page_no, item_pos)) AS duplicate_rows
FROM k GROUP BY run_ts
"""

DOI_VARIANT_GROUPS_SQL = f"""
SELECT doi_norm, count(*) AS n_rows, list(id ORDER BY id) AS ids, list(DISTINCT doi ORDER BY doi) AS spellings
FROM (SELECT id, doi, {normalized_doi_sql('doi')} AS doi_norm FROM works WHERE doi IS NOT NULL)
GROUP BY doi_norm HAVING count(*) >= 2
"""

JOURNAL_NAME_VARIANTS_SQL = """
SELECT lower(trim(journal, ' ')) AS journal_key, count(DISTINCT journal) AS n_spellings, count(*) AS n_rows,
  list(DISTINCT journal ORDER BY journal) AS spellings
FROM works WHERE journal IS NOT NULL AND trim(journal, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT journal) >= 2
"""

FLATTEN_RECORDS_SQL = f"""
WITH base AS (
  SELECT *, coalesce(array_to_string({_NAMES}, '; '), '') AS raw_authors, {_PARTS} AS parts
  FROM work_records
), t AS (
  SELECT *, {_strip('title[1]')} AS t1, {_strip('container_title[1]')} AS j1 FROM base
)
SELECT run_ts, page_no, item_pos, {normalized_doi_sql('doi')} AS doi,
  {_clean("CASE WHEN t1 IS NULL OR t1 = '' THEN '[Title Missing]' ELSE t1 END")} AS title,
  {_strip("regexp_replace(regexp_replace(raw_authors, '" + _WS + "+', ' ', 'g'), ';" + _WS + "*;', ';', 'g')")}
    AS authors,
  CAST(CASE WHEN raw_authors = '' THEN 0 ELSE len(string_split(raw_authors, ';')) END AS INTEGER) AS author_count,
  {_date('parts')} AS published_date,
  {_clean("CASE WHEN j1 IS NULL OR j1 = '' THEN '[Journal Missing]' ELSE j1 END")} AS journal,
  {_clean("CASE WHEN publisher IS NULL OR publisher = '' THEN '[Publisher Missing]' ELSE publisher END")}
    AS publisher,
  CAST(coalesce(is_referenced_by_count, 0) AS INTEGER) AS is_referenced_by_count,
  CAST(coalesce(reference_count, 0) AS INTEGER) AS reference_count
FROM t
"""

NORMALIZE_RAW_RECORDS_SQL = f"""
SELECT run_ts, page_no, item_pos, title[1] AS title,
  coalesce(array_to_string(list_transform(author, lambda a: coalesce(a.family, '')), ', '), '') AS authors,
  {_date("coalesce(" + ", ".join(
      f"CASE WHEN {f}.date_parts[1][1] IS NOT NULL THEN {f}.date_parts[1] END"
      for f in ("issued", "published", "published_print")) + ")")} AS published_date,
  doi, container_title[1] AS journal, publisher,
  CAST(coalesce(is_referenced_by_count, 0) AS INTEGER) AS is_referenced_by_count,
  CAST(coalesce(reference_count, 0) AS INTEGER) AS reference_count
FROM work_records
"""

TRANSFORM_WORKS_VALIDATED_SQL = f"""
WITH base AS (
  SELECT *, {_NAMES} AS names, {_PARTS} AS parts FROM work_records
), p AS (
  SELECT *, CASE WHEN parts[1] > 2025 THEN NULL ELSE parts[1] END AS y,
    CASE WHEN parts[2] <> 0 AND (parts[2] < 1 OR parts[2] > 12) THEN NULL ELSE parts[2] END AS m0,
    CASE WHEN parts[3] <> 0 AND (parts[3] < 1 OR parts[3] > 31) THEN NULL ELSE parts[3] END AS d0,
    {_clean(_strip('title[1]'))} AS t1, {_clean(_strip('container_title[1]'))} AS j1, {_clean('publisher')} AS p1
  FROM base
)
SELECT run_ts, page_no, item_pos, {normalized_doi_sql('doi')} AS doi,
  CASE WHEN t1 IS NULL OR t1 = '' THEN '[Title Missing]' ELSE t1 END AS title,
  coalesce(array_to_string(names, '; '), '') AS authors,
  CAST(coalesce(len(names), 0) AS INTEGER) AS author_count,
  CAST(y AS INTEGER) AS pub_year, CAST(CASE WHEN y IS NULL THEN NULL ELSE m0 END AS INTEGER) AS pub_month,
  CAST(CASE WHEN y IS NULL THEN NULL ELSE d0 END AS INTEGER) AS pub_day,
  CASE WHEN j1 IS NULL OR j1 = '' THEN '[Journal Missing]' ELSE j1 END AS journal,
  CASE WHEN p1 IS NULL OR p1 = '' THEN '[Publisher Missing]' ELSE p1 END AS publisher,
  is_referenced_by_count, reference_count
FROM p
"""

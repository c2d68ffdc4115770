"""Plain-SQL statement (DuckDB) of the preprint matches: every pair compared."""

from biblioforge.operators.clean_sql import _strip, normalized_doi_sql

PUBLICATION_VERSIONS_SQL = f"""
WITH firsts AS (
  SELECT {normalized_doi_sql('doi')} AS doi, work_type,
    list_distinct(list_transform(regexp_extract_all(
      regexp_replace(title[1], '<[\\p{{L}}/][^>]*>', '', 'g'), '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w))) AS words,
    list_distinct(list_filter(list_transform(author, lambda a: lower({_strip('a.family')})), lambda n: n <> '')) AS names
  FROM refetched_records WHERE {normalized_doi_sql('doi')} <> ''
  QUALIFY row_number() OVER (PARTITION BY {normalized_doi_sql('doi')} ORDER BY run_ts, page_no, item_pos) = 1
),
pairs AS (
  SELECT p.doi AS preprint_doi, a.doi AS article_doi, len(list_intersect(p.words, a.words)) AS shared,
    len(p.words) + len(a.words) AS both_sides, len(list_intersect(p.names, a.names)) AS shared_names,
    least(len(p.names), len(a.names)) AS fewer_names
  FROM firsts p JOIN firsts a ON p.work_type = 'posted-content' AND a.work_type = 'journal-article'
    AND len(p.words) > 0 AND len(a.words) > 0 AND len(p.names) > 0 AND len(a.names) > 0
)
SELECT preprint_doi, article_doi, shared / (both_sides - shared) AS title_overlap, shared_names / fewer_names AS author_overlap
FROM pairs WHERE shared / (both_sides - shared) >= 0.7 AND shared_names / fewer_names >= 0.5
"""

"""Plain-SQL statements of the page reports, for cross-checking (DuckDB, view ``api_pages``)."""

_PARSED = """
WITH p AS (
  SELECT file_name, run_ts, page_no, request_offset, http_status,
    body IS NOT NULL AND json_valid(body) AS parsed,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body, '$.message') = 'OBJECT'
          AND json_type(body, '$.message.items') = 'ARRAY' THEN json_extract(body, '$.message.items[*]') END AS items
  FROM api_pages
), s AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT parsed THEN 'unparsable'
                 WHEN items IS NULL THEN 'no_envelope' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM p
), cut AS (
  SELECT run_ts, min(page_no) FILTER (WHERE status <> 'ok') AS first_bad FROM s GROUP BY run_ts
), it AS (
  SELECT s.file_name, s.run_ts, s.page_no, s.status, u.pos - 1 AS item_pos, u.item
  FROM s, LATERAL (SELECT unnest(s.items) AS item, generate_subscripts(s.items, 1) AS pos) u
  WHERE s.items IS NOT NULL
)
"""

RAW_JSON_SCAN_SQL = _PARSED + """
SELECT file_name, parsed, items IS NOT NULL AS has_envelope, CAST(len(items) AS INTEGER) AS item_count FROM s
"""

API_PAGED_SCAN_SQL = _PARSED + """
SELECT s.file_name, s.run_ts, s.page_no, s.request_offset, s.status,
  s.status = 'ok' AND (c.first_bad IS NULL OR s.page_no < c.first_bad) AS kept
FROM s JOIN cut c USING (run_ts)
"""

ITEMS_EXPLODE_SQL = _PARSED + """
SELECT file_name, CAST(item_pos AS INTEGER) AS item_pos, json_extract_string(item, '$.DOI') AS doi,
  json_type(item, '$.title') IS NOT NULL AS has_title,
  CASE json_type(item, '$.title') WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
       WHEN NULL THEN 'absent' ELSE coalesce2 END AS title_kind
FROM (SELECT *, CASE WHEN json_type(item, '$.title') IS NULL THEN 'absent' ELSE 'other' END AS coalesce2 FROM it)
WHERE json_type(item) = 'OBJECT'
"""

BAD_RECORD_QUARANTINE_SQL = _PARSED + """
SELECT file_name, CAST(NULL AS INTEGER) AS item_pos, status AS reason FROM s
WHERE status IN ('http_error', 'unparsable', 'no_envelope')
UNION ALL
SELECT file_name, CAST(item_pos AS INTEGER), 'not_object' FROM it WHERE json_type(item) <> 'OBJECT'
"""


EXTRACT_JOB_SQL = _PARSED + """
SELECT it.file_name, it.run_ts, it.page_no, CAST(it.item_pos AS INTEGER) AS item_pos,
  json_extract_string(it.item, '$.DOI') AS doi, CAST(it.item AS VARCHAR) AS item_json
FROM it JOIN cut c USING (run_ts)
WHERE it.status = 'ok' AND (c.first_bad IS NULL OR it.page_no < c.first_bad) AND json_type(it.item) = 'OBJECT'
"""

# Landed size: one-line JSON in the original key order, or the body as received.
_LANDED_BYTES = ("CASE WHEN json_valid(body) THEN octet_length(encode(CAST(json(body) AS VARCHAR))) "
                 "ELSE octet_length(encode(body)) END")

RAW_PAGE_SINK_SQL = f"""
SELECT strftime(run_ts, '%Y%m%d_%H%M%S') || '_page_' || page_no || '_data.json' AS file_name, run_ts, page_no,
  CAST({_LANDED_BYTES} AS BIGINT) AS bytes
FROM api_pages WHERE body IS NOT NULL
"""

RAW_MANIFEST_SQL = f"""
SELECT strftime(run_ts, '%Y%m%d_%H%M%S') || '_page_' || page_no || '_data.json' AS file_name,
  strftime(run_ts, '%Y%m%d_%H%M%S') AS run_stamp, page_no, CAST({_LANDED_BYTES} AS BIGINT) AS bytes
FROM api_pages WHERE body IS NOT NULL
"""

"""Ingestion jobs: load semantics, reruns, preprocessing and page round trips."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from biblioforge.sources import api_pages, landing
from biblioforge.sources.tables import read_table, table_path
from biblioforge.sources.works_store import WorksStore
from tests.compare import duck_rows

LOADED_AT = dt.datetime(2025, 6, 30, 6, 0, tzinfo=dt.timezone.utc)

# Rows the load should insert, stated in SQL: first row per stripped DOI not stored yet.
EXPECTED_LOAD_SQL = r"""
WITH b AS (
  SELECT *, regexp_replace(doi, '^ +| +$', '', 'g') AS d,
    row_number() OVER (PARTITION BY regexp_replace(doi, '^ +| +$', '', 'g') ORDER BY batch_ts, seq) AS rn
  FROM processed_batches
)
SELECT d AS doi, CASE WHEN title = '[Title Missing]' THEN NULL ELSE title END AS title,
  CASE WHEN authors = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(authors, '; ') END AS authors,
  CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') AND year(try_strptime(published_date, '%Y-%m-%d')) >= 1
       THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS published_date,
  CASE WHEN journal = '[Journal Missing]' THEN NULL ELSE journal END AS journal,
  CASE WHEN publisher = '[Publisher Missing]' THEN NULL ELSE publisher END AS publisher,
  is_referenced_by_count, reference_count
FROM b WHERE rn = 1 AND d <> '' AND d NOT IN (SELECT doi FROM works WHERE doi IS NOT NULL)
"""


def _store(spark, folder):
    root = tempfile.mkdtemp(prefix="store-")
    return WorksStore(spark, f"file://{root}/works", (table_path(folder, "works"),))


def test_extract_items_round_trip_and_stop_rule(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pages = read_table(spark, folder, "api_pages")
    items = api_pages.extract_items(pages)
    kept = {r.file_name for r in api_pages.paged_scan(pages).filter("kept").collect()}
    got = items.select("file_name").distinct().collect()
    assert {r.file_name for r in got} <= kept
    # Each re-serialized item equals the item in the page body.
    bodies = {r.file_name: json.loads(r.body) for r in pages.filter(F.col("file_name").isin(*list(kept)[:3]))
              .select("file_name", "body").collect()}
    for r in items.filter(F.col("file_name").isin(*bodies)).collect():
        assert json.loads(r.item_json) == bodies[r.file_name]["message"]["items"][r.item_pos]
    _, expected = duck_rows(folder, "WITH x AS (SELECT file_name, unnest(json_extract(body, '$.message.items[*]')) AS it "
                            "FROM api_pages WHERE json_valid(body)) SELECT file_name, count(*) FROM x "
                            "WHERE json_type(it) = 'OBJECT' GROUP BY file_name")
    per_file = {f: n for f, n in expected}
    counts = {r.file_name: r["count"] for r in items.groupBy("file_name").count().collect()}
    assert counts == {f: per_file[f] for f in kept}


def test_landed_pages_read_back_equal(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    root = tempfile.mkdtemp(prefix="land-")
    pages = read_table(spark, folder, "api_pages")
    written = landing.land_pages(pages, f"file://{root}/raw", f"file://{root}/manifest")
    body_rows = pages.filter(F.col("body").isNotNull()).select("file_name", "body").collect()
    assert written.count() == len(body_rows)
    for r in body_rows:
        with open(os.path.join(root, "raw", r.file_name), encoding="utf-8") as fh:
            text = fh.read()
        try:
            expected = json.loads(r.body)
        except ValueError:
            assert text == r.body
            continue
        assert json.loads(text) == expected
    listed = landing.raw_manifest(spark, f"file://{root}/raw")
    assert {(x.file_name, x.bytes) for x in listed.collect()} == {(x.file_name, x.bytes) for x in written.collect()}


def test_item_json_keeps_key_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, folder, "api_pages")
    items = api_pages.extract_items(pages)
    page = pages.select("file_name", "body").first()
    expected = [json.dumps(i, separators=(",", ":"), ensure_ascii=False)
                for i in json.loads(page.body)["message"]["items"] if isinstance(i, dict)]
    got = [r.item_json for r in items.filter(F.col("file_name") == page.file_name).orderBy("item_pos").collect()]
    assert got == expected


def test_landed_pages_read_back_as_pages(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    root = tempfile.mkdtemp(prefix="land-")
    pages = read_table(spark, folder, "api_pages")
    landing.land_pages(pages, f"file://{root}/raw", f"file://{root}/manifest")
    back = landing.read_landed_pages(spark, f"file://{root}/raw")
    landed = pages.filter(F.col("body").isNotNull())
    assert back.count() == landed.count()
    keys = {(r.file_name, r.run_ts, r.page_no, r.request_offset) for r in back.collect()}
    assert keys == {(r.file_name, r.run_ts, r.page_no, r.request_offset) for r in landed.collect()}
    scan_back = {tuple(r) for r in api_pages.page_scan(back).collect()}
    scan_orig = {tuple(r) for r in api_pages.page_scan(landed).collect()}
    assert scan_back == scan_orig


def test_page_names_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 4, 6, 6, 0, 29, tzinfo=dt.timezone.utc), 3)],
                                   "run_ts timestamp, page_no int")
        row = df.select(landing.page_file_name(F.col("run_ts"), F.col("page_no"), "America/New_York")
                        .alias("name"), landing.parse_utc_stamp(F.lit("20240406_060029")).alias("ts"),
                        "run_ts").first()
        assert row.name == "20240406_060029_page_3_data.json"
        assert row.ts == row.run_ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

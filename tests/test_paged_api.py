"""The paged API source fetches every offset and the stop rule keeps pages up to the first bad one."""

import json
import os
import tempfile

from biblioforge.sources import api_pages
from biblioforge.sources.paged_api import register_paged_api


def _file_fetch(folder):
    # Serves page bodies from files named by offset; a missing file is a failed request.
    def fetch(offset, rows):
        path = os.path.join(folder, f"{offset}.json")
        if not os.path.exists(path):
            return 503, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()
    return fetch


def test_fetch_and_stop_rule(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # Made-up pages: two full pages, an empty page, then another full page.
    bodies = {0: [{"DOI": "10.1/a"}], 2: [{"DOI": "10.1/b"}, 5], 4: [], 6: [{"DOI": "10.1/c"}]}
    for page_offset, items in bodies.items():
        with open(os.path.join(folder, f"{page_offset}.json"), "w", encoding="utf-8") as fh:
            json.dump({"message": {"items": items}}, fh)
    register_paged_api(spark, _file_fetch(folder))
    pages = (spark.read.format("paged_api").option("max_pages", 5).option("page_size", 2)
             .option("max_parallel_requests", 2).option("run_ts", "2025-06-30T06:00:00").load())
    rows = {r.page_no: r for r in pages.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].file_name == "20250630_060000_page_1_data.json" and rows[5].http_status == 503
    kept = {r.page_no: (r.status, r.kept) for r in api_pages.paged_scan(pages).collect()}
    assert kept == {1: ("ok", True), 2: ("ok", True), 3: ("empty", False), 4: ("ok", False),
                    5: ("http_error", False)}
    items = sorted((r.page_no, r.item_pos, r.doi) for r in api_pages.extract_items(pages).collect())
    assert items == [(1, 0, "10.1/a"), (2, 0, "10.1/b")]

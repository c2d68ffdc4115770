"""Page reports match their SQL statements on the largest folder, which holds failed and broken pages."""

import os

import pytest

from biblioforge import queries as q
from biblioforge.oracles import load_oracles
from tests.compare import assert_same_rows

ORACLES = load_oracles()
PAGE_QUERIES = ("raw_json_scan", "api_paged_scan", "items_explode", "bad_record_quarantine",
                "raw_page_sink", "raw_manifest")


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_pages_match_sql_with_bad_pages(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.1")
    assert_same_rows(getattr(q, name)(spark, folder), folder, ORACLES[name])

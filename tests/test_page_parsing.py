"""A page body counts as parsed only if it is one complete JSON document. The bodies are made up for the test."""

import pytest

from biblioforge.sources import api_pages

SCHEMA = "file_name string, run_ts timestamp, page_no int, request_offset int, http_status int, body string"


@pytest.mark.parametrize("body, parsed, items", [
    ('{"message":{"items":[{"DOI":"10.1/a"}, 7]}}', True, 2),
    ('{"message":{"items":[]}} trailing', False, None),
    ('{"message":{"items":[1]},"message":{"items":[1]}}', True, 1),
    ('{"a":1},"b":{"c":2}', False, None),
    ('{"message":', False, None),
    ("[1, 2]", True, None),
    ("", False, None),
    (None, False, None),
])
def test_parsed_means_one_complete_document(spark, body, parsed, items):
    row = api_pages.page_scan(spark.createDataFrame([("f", None, 1, 0, 200, body)], SCHEMA)).first()
    assert (row.parsed, row.item_count) == (parsed, items)

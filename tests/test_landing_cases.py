"""Landed page bodies: one-line JSON where that is possible, the body as received otherwise."""

from biblioforge.sources.landing import compact_json


def test_compact_json():
    # Page bodies made up for the test.
    assert compact_json('{ "b": 1,\n "a": "é" }') == '{"b":1,"a":"é"}'.encode()
    assert compact_json('{"a": [1, ') == b'{"a": [1, '
    assert compact_json('{ "a": "\\ud800" }') == b'{ "a": "\\ud800" }'

"""Hand-built records covering the cleaning rules and their odd inputs."""

import datetime as dt

from biblioforge.operators import clean
from biblioforge.sources import api_pages

RECORD_SCHEMA = (
    "run_ts timestamp, page_no int, item_pos int, doi string, title array<string>, "
    "container_title array<string>, publisher string, reference_count int, is_referenced_by_count int, "
    "author array<struct<given:string,family:string,name:string,sequence:string>>, "
    "issued struct<date_parts:array<array<int>>>, published struct<date_parts:array<array<int>>>, "
    "published_print struct<date_parts:array<array<int>>>, published_online struct<date_parts:array<array<int>>>"
)
T0 = dt.datetime(2024, 1, 1, 6, 0)


# Records built below are made up for the test.
def _rec(pos, doi=None, title=None, journal=None, publisher=None, author=None, issued=None,
         published=None, online=None, cites=None, refs=None):
    def d(parts):
        return None if parts is None else {"date_parts": parts}
    return (T0, 1, pos, doi, title, journal, publisher, refs, cites, author, d(issued), d(published), None,
            d(online))


def _flat(spark, rows):
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    return {r.item_pos: r for r in clean.flatten_records(df).collect()}


def test_doi_forms(spark):
    rows = [_rec(0, doi=" HTTPS://DX.DOI.ORG/10.1/AB "), _rec(1, doi="DOI:10.1/AB"), _rec(2, doi="doi: 10.1/ab"),
            _rec(3, doi="doi:https://doi.org/10.1/ab"), _rec(4, doi=None), _rec(5, doi=" 10.1/ab\t")]
    out = _flat(spark, rows)
    assert [out[i].doi for i in range(6)] == ["10.1/ab", "10.1/ab", "10.1/ab", "https://doi.org/10.1/ab",
                                              None, "10.1/ab"]


def test_titles_journals_publishers(spark):
    rows = [_rec(0, title=["  A \n B ", "C"], journal=["  X  Y "], publisher="  P  Q "),
            _rec(1, title=[], journal=None, publisher="  "),
            _rec(2, title=[" "], journal=[], publisher=""),
            _rec(3, title=[None], journal=[None], publisher=None)]
    out = _flat(spark, rows)
    assert (out[0].title, out[0].journal, out[0].publisher) == ("A B", "X Y", "P Q")
    assert (out[1].title, out[1].journal, out[1].publisher) == ("[Title Missing]", "[Journal Missing]", "")
    assert (out[2].title, out[2].journal, out[2].publisher) == (
        "[Title Missing]", "[Journal Missing]", "[Publisher Missing]")
    assert out[3].title == "[Title Missing]" and out[3].publisher == "[Publisher Missing]"


def test_authors(spark):
    def a(given, family, name=None):
        return {"given": given, "family": family, "name": name, "sequence": None}
    rows = [_rec(0, author=[a("Ada", "Lovelace"), a(None, "Wu"), a(None, None, "Lab")]),
            _rec(1, author=[a(None, "A;"), a(None, "B")]),
            _rec(2, author=None), _rec(3, author=[]), _rec(4, author=[a("  ", " "), None])]
    out = _flat(spark, rows)
    assert (out[0].authors, out[0].author_count) == ("Ada Lovelace; Wu", 2)
    assert (out[1].authors, out[1].author_count) == ("A; B", 3)
    for i in (2, 3, 4):
        assert (out[i].authors, out[i].author_count) == ("", 0)
    legacy = {r.item_pos: r for r in clean.normalize_raw_records(
        spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert legacy[0].authors == "Lovelace, Wu, "


def test_dates(spark):
    rows = [_rec(0, issued=[[2020]]), _rec(1, issued=[[2020, 5]]), _rec(2, issued=[[2020, None, 9]]),
            _rec(3, issued=[[None]], published=[[2019]]), _rec(4, online=[[2021]]),
            _rec(5, issued=[[2203, 1, 1]]), _rec(6, issued=[[2023, 2, 30]]), _rec(7, issued=[], published=[[7, 3]])]
    out = _flat(spark, rows)
    assert [out[i].published_date for i in range(8)] == [
        "2020-01-01", "2020-05-01", "2020-01-01", None, "2021-01-01", "2203-01-01", "2023-02-30", "0007-03-01"]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    legacy = {r.item_pos: r.published_date for r in clean.normalize_raw_records(df).collect()}
    assert legacy[3] == "2019-01-01" and legacy[4] is None
    checked = {r.item_pos: r for r in clean.transform_works_validated(df, dt.date(2025, 6, 30)).collect()}
    assert (checked[5].pub_year, checked[5].pub_month, checked[5].pub_day) == (None, None, None)
    assert (checked[6].pub_year, checked[6].pub_month, checked[6].pub_day) == (2023, 2, 30)


def test_dedup_keeps_first_and_drops_missing(spark):
    rows = [_rec(0, doi="a"), _rec(1, doi=""), _rec(2, doi=None), _rec(3, doi="A "), _rec(4, doi="b"),
            _rec(4, doi="b")]
    out = {r.doi: r.item_pos for r in clean.dedup_doi(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert out == {"a": 0, "b": 4}


# Page bodies below are made up for the test.
def test_page_rules(spark):
    t = dt.datetime(2024, 3, 1, 6, 0)
    full = '{"message": {"items": [{"DOI": "1"}, 7, null, {"DOI": "2"}]}}'
    pages = spark.createDataFrame([
        ("r1_p1", t, 1, 0, 200, full), ("r1_p2", t, 2, 200, 200, '{"message": {"items": []}}'),
        ("r1_p3", t, 3, 400, 200, full),
        ("r2_p1", t.replace(day=2), 1, 0, 500, '{"message": {"items": [{"DOI": "3"}]}}'),
        ("r3_p1", t.replace(day=3), 1, 0, 200, '{"message": {"items": [{"DOI'),
        ("r4_p1", t.replace(day=4), 1, 0, 200, '{"items": [{"DOI": "4"}]}'),
        ("r5_p1", t.replace(day=5), 1, 0, 200, None),
    ], "file_name string, run_ts timestamp, page_no int, request_offset int, http_status int, body string")
    scan = {r.file_name: (r.status, r.kept) for r in api_pages.paged_scan(pages).collect()}
    assert scan == {"r1_p1": ("ok", True), "r1_p2": ("empty", False), "r1_p3": ("ok", False),
                    "r2_p1": ("http_error", False), "r3_p1": ("unparsable", False),
                    "r4_p1": ("no_envelope", False), "r5_p1": ("unparsable", False)}
    items = api_pages.extract_items(pages).collect()
    assert sorted((r.file_name, r.item_pos, r.doi) for r in items) == [("r1_p1", 0, "1"), ("r1_p1", 3, "2")]
    rejects = {(r.file_name, r.item_pos, r.reason) for r in api_pages.quarantine(pages).collect()}
    assert rejects == {("r1_p1", 1, "not_object"), ("r1_p1", 2, "not_object"), ("r1_p3", 1, "not_object"),
                       ("r1_p3", 2, "not_object"), ("r2_p1", None, "http_error"), ("r3_p1", None, "unparsable"),
                       ("r4_p1", None, "no_envelope"), ("r5_p1", None, "unparsable")}
    scan2 = {r.file_name: (r.parsed, r.has_envelope, r.item_count) for r in api_pages.page_scan(pages).collect()}
    assert scan2["r1_p1"] == (True, True, 4) and scan2["r4_p1"] == (True, False, None)
    assert scan2["r5_p1"] == (False, False, None)


def test_normalize_dispatch(spark):
    rows = [_rec(0, doi="10.1/A", title=["T"], issued=[[2020, 5, 9]])]
    raw = spark.createDataFrame(rows, RECORD_SCHEMA)
    flat = clean.flatten_records(raw)
    validated = clean.transform_works_validated(raw, dt.date(2025, 6, 30))
    from_flat = clean.normalize(flat).collect()[0]
    from_validated = clean.normalize(validated).collect()[0]
    from_raw = clean.normalize(raw).collect()[0]
    assert list(clean.normalize(flat).columns[3:]) == list(clean.NORMALIZED_COLUMNS)
    assert from_flat.doi == "10.1/a" and from_flat.published_date == "2020-05-09"
    assert from_validated.published_date == "2020-05-09"
    assert from_raw.doi == "10.1/A" and from_raw.authors == ""

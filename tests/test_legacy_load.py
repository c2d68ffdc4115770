"""Literal values of older works tables, worked by hand."""

import datetime as dt
import os
import tempfile

from biblioforge.plans.legacy import legacy_load
from biblioforge.sources.tables import read_table
from biblioforge.sources.works_store import WorksStore

RUN = dt.datetime(2025, 6, 1)


def test_literal_values(spark, odd_dir):
    schema = read_table(spark, odd_dir, "work_records").schema
    # Records made up for the test.
    given = [
        {"doi": "doi: 10.1/X", "title": [None, "Second"], "container_title": [], "author": [
            {"given": "Ada", "family": "Lee"}, {"given": "Bo", "family": "Ray, Jr."}]},
        {"doi": "10.1/x", "title": ["  A  title "], "container_title": [None], "publisher": "Press"},
        {"doi": "https://doi.org/10.1/x", "title": ["Later"]},
        {"doi": "doi:", "title": ["No identifier"]},
    ]
    rows = [tuple({"run_ts": RUN, "page_no": 1, "item_pos": i, "work_type": "article", **r}.get(f.name) for f in schema)
            for i, r in enumerate(given)]
    rows = [tuple(tuple(tuple(p.get(f) for f in schema["author"].dataType.elementType.names) for p in v)
                  if f.name == "author" and v else v for f, v in zip(schema, row)) for row in rows]
    store = WorksStore(spark, "file://" + os.path.join(tempfile.mkdtemp(prefix="legacy-"), "works"))
    records = spark.createDataFrame([[list(v) if isinstance(v, tuple) else v for v in row] for row in rows], schema)
    found = {r.doi: r for r in legacy_load(records, store, RUN).output.collect()}
    assert found.keys() == {" 10.1/x", "10.1/x"}
    spaced, plain = found[" 10.1/x"], found["10.1/x"]
    assert (spaced.title, spaced.journal, spaced.publisher) == ("None", "[Journal Missing]", "[Publisher Missing]")
    assert spaced.authors == ["Ada Lee; Bo Ray", "Jr."]
    assert (plain.title, plain.journal, plain.publisher, plain.authors) == ("A title", "None", "Press", [""])
    assert legacy_load(records, store, RUN).counts["inserted"] == 0

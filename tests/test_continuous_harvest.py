"""A source that grows and fails while it is followed, and pages that can't be landed."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from biblioforge.plans.harvest import continuous_harvest
from biblioforge.sources import landing
from biblioforge.sources.paged_api import make_paged_api_source, register_paged_api
from biblioforge.sources.works_store import WorksStore


def _source(folder):
    """A fetch function over a file with the works and the offset whose request fails."""
    def fetch(offset, rows):
        with open(os.path.join(folder, "source.json"), encoding="utf-8") as fh:
            source = json.load(fh)
        if offset == source["fails"]:
            return 503, None
        return 200, json.dumps({"message": {"items": source["works"][offset:offset + rows]}})
    return fetch


def _publish(folder, count, fails=None):
    # Works made up for the test.
    works = [{"DOI": f"10.1/{n}", "title": [f"Work {n}"]} for n in range(count)]
    with open(os.path.join(folder, "source.json"), "w", encoding="utf-8") as fh:
        json.dump({"works": works, "fails": fails}, fh)


def test_places_after_bad_and_short_pages():
    folder = tempfile.mkdtemp(prefix="source-")
    reader = make_paged_api_source(_source(folder))({"page_size": "2", "pages_per_batch": "3"}).simpleStreamReader(None)
    _publish(folder, 9)
    start = reader.initialOffset()
    rows, full = reader.read(start)
    assert [r[3] for r in rows] == [0, 2, 4] and (full["page"], full["works"]) == (4, 6)
    _publish(folder, 9, fails=8)
    rows, stopped = reader.read(full)
    assert [r[3] for r in rows] == [6] and stopped["works"] == 8
    rows, same = reader.read(stopped)
    assert list(rows) == [] and same == stopped
    _publish(folder, 9)
    rows, short = reader.read(stopped)
    first = [r[:5] + r[6:] for r in rows]
    assert short["works"] == 9
    _publish(folder, 12)
    assert [r[:5] + r[6:] for r in reader.readBetweenOffsets(stopped, short)] == first
    rows, last = reader.read(short)
    assert [(r[2], r[3]) for r in rows] == [(6, 9), (7, 11)] and last["works"] == 12


def test_harvest_resumes_at_the_first_bad_page(spark):
    folder, root = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="follow-")
    store = WorksStore(spark, f"file://{root}/works")
    register_paged_api(spark, _source(folder))

    def follow():
        pages = spark.readStream.format("paged_api").option("page_size", 2).option("pages_per_batch", 2).load()
        query = continuous_harvest(pages, store, f"file://{root}/raw", f"file://{root}/state", "0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sorted(r.doi for r in store.read().select("doi").collect())

    _publish(folder, 5, fails=2)
    assert follow() == ["10.1/0", "10.1/1"]
    _publish(folder, 5)
    assert follow() == [f"10.1/{n}" for n in range(5)]
    _publish(folder, 8)
    assert follow() == [f"10.1/{n}" for n in range(8)]
    names = [n for n in os.listdir(f"{root}/raw") if n.endswith(".json")]
    assert len(names) == 5 and len({n.split("_page_")[0] for n in names}) == 1


def test_no_page_appears_when_one_cannot_be_written(spark):
    root = tempfile.mkdtemp(prefix="land-")
    run = dt.datetime(2025, 6, 30)
    pages = spark.createDataFrame([(run, n, "{}") for n in range(1, 9)], "run_ts timestamp, page_no int, body string").repartition(4)
    broken = pages.withColumn("body", F.when(F.col("page_no") == 5, F.raise_error(F.lit("page 5 is lost"))).otherwise(F.col("body")))
    with pytest.raises(Exception, match="page 5 is lost"):
        landing.land_pages(broken, f"file://{root}/raw", f"file://{root}/first")
    assert os.listdir(f"{root}/raw") == []
    landed = landing.land_pages(pages, f"file://{root}/raw", f"file://{root}/second")
    assert sorted(r.file_name for r in landed.collect()) == sorted(n for n in os.listdir(f"{root}/raw") if n.endswith(".json"))
    again = landing.land_pages(pages, f"file://{root}/raw", f"file://{root}/third")
    assert again.count() == 8 == landing.raw_manifest(spark, f"file://{root}/raw").count()

"""A whole harvest in two runs, against the pages' JSON read in plain Python."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from biblioforge.functions.text import normalize_doi
from biblioforge.plans.harvest import harvest_job
from biblioforge.sources.tables import read_table, table_path
from biblioforge.sources.works_store import WorksStore

LOADED_AT = dt.datetime(2025, 6, 30, 6, 0, tzinfo=dt.timezone.utc)


def usable_items(pages):
    """(raw DOI, file, position) of the objects on the pages that each run keeps, in order."""
    stopped = set()
    for page in sorted(pages, key=lambda p: (p.run_ts, p.page_no)):
        try:
            items = json.loads(page.body)["message"]["items"] if page.http_status == 200 else []
        except (ValueError, KeyError, TypeError):
            items = []
        if not items or page.run_ts in stopped:
            stopped.add(page.run_ts)
            continue
        yield from ((item.get("DOI"), page.file_name, i) for i, item in enumerate(items) if isinstance(item, dict))


def test_two_harvests_and_a_rerun(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="harvest-")
    store = WorksStore(spark, f"file://{root}/works", (table_path(odd_dir, "works"),))
    pages = read_table(spark, odd_dir, "api_pages")
    middle = pages.agg(F.percentile_approx(F.unix_micros("run_ts"), 0.5)).first()[0]
    first = pages.filter(F.unix_micros("run_ts") <= middle)

    items = list(usable_items(pages.collect()))
    dois = spark.createDataFrame([(d,) for d in {d for d, *_ in items}], "raw string")
    clean = {r.raw: r.doi for r in dois.select("raw", normalize_doi("raw").alias("doi")).collect()}
    stored = {r.doi for r in store.stored_dois().collect()}
    expected = {}
    for raw, file_name, position in items:
        if clean.get(raw) and clean[raw] not in stored:
            expected.setdefault(clean[raw], (file_name, position))

    found = {}
    for number, answers in enumerate([first, pages]):
        done = harvest_job(answers, store, f"file://{root}/raw", f"file://{root}/{number}", LOADED_AT)
        rows = done.output.collect()
        assert done.counts["inserted"] == len(rows) > 0
        assert not found.keys() & {r.doi for r in rows}
        found |= {r.doi: (r.file_name, r.item_pos) for r in rows}
    assert found == expected
    landed = {name for name in os.listdir(f"{root}/raw") if name.endswith(".json")}
    assert {file_name for _, file_name, _ in items} <= landed
    again = harvest_job(pages, store, f"file://{root}/raw", f"file://{root}/again", LOADED_AT)
    assert again.output.count() == 0 and again.counts["deduplicated"] >= len(expected)

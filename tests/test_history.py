"""Versions of metadata, and corrections of stored works. All records are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from biblioforge.plans import corrections, history
from biblioforge.plans.history_sql import WORKS_CORRECTIONS_SQL, WORKS_SNAPSHOT_SQL
from biblioforge.sources.tables import read_table
from biblioforge.sources.works_store import WORKS_SCHEMA
from tests.compare import assert_same_rows

DATE = "struct<date_parts: array<array<int>>>"
RECORD = ("run_ts timestamp, page_no int, item_pos int, doi string, title array<string>, container_title array<string>, "
          "publisher string, reference_count int, is_referenced_by_count int, "
          f"author array<struct<given: string, family: string>>, issued {DATE}, published {DATE}, "
          f"published_print {DATE}, published_online {DATE}")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def record(run: int, doi, title, cites=0, pos=0, parts=(2020, 5, 1), family="Okoro"):
    return (day(run), 1, pos, doi, [title], ["Journal"], "Press", 3, cites, [("Ada", family)], ([list(parts)],), None, None, None)


@pytest.fixture
def folder():
    return f"file://{tempfile.mkdtemp(prefix='history-')}"


def periods(versions):
    return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.title) for r in versions.orderBy("doi", "valid_from").collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_matches_its_sql_in_one_update_or_many(spark, request, folder, which):
    tables = request.getfixturevalue(which)
    records = read_table(spark, tables, "work_records")
    once = history.WorksHistory(spark, f"{folder}/once")
    once.update(records)
    assert_same_rows(once.versions(), tables, WORKS_SNAPSHOT_SQL)
    middle = records.agg(F.percentile_approx(F.unix_micros("run_ts"), 0.5)).first()[0]
    early = F.unix_micros("run_ts") <= middle
    parts = history.WorksHistory(spark, f"{folder}/parts")
    parts.update(records.filter(early))
    parts.update(records.filter(~early))
    assert_same_rows(parts.versions(), tables, WORKS_SNAPSHOT_SQL)


def test_a_return_to_earlier_values_is_a_new_version_and_a_rerun_changes_nothing(spark, folder):
    rows = [record(1, "10.1/a", "Old"), record(2, "10.1/a", "Old"), record(3, "doi:10.1/A", "New"), record(5, "10.1/a", "Old"),
            record(2, "10.1/b", "First", pos=1), record(2, "10.1/b", "Last", pos=2), record(2, "", "No doi", pos=3)]
    records = spark.createDataFrame(rows, RECORD)
    kept = history.WorksHistory(spark, folder)
    assert kept.versions().count() == 0
    assert kept.update(records.filter(F.col("run_ts") <= day(2))) == 2
    assert kept.update(records) == 2
    assert periods(kept.versions()) == [(1, 3, "Old"), (3, 5, "New"), (5, None, "Old"), (2, None, "Last")]
    assert kept.update(records) == 0 and len(os.listdir(folder.removeprefix("file://"))) == 2
    assert {(r.doi, r.title) for r in kept.as_of(day(4)).collect()} == {("10.1/a", "New"), ("10.1/b", "Last")}
    assert kept.as_of(day(1)).count() == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_corrections_match_their_sql_and_reach_the_works(spark, request, folder, which):
    tables = request.getfixturevalue(which)
    works, records = read_table(spark, tables, "works"), read_table(spark, tables, "refetched_records")
    done = corrections.corrections_job(works, records, f"{folder}/corrected")
    assert_same_rows(done.corrections, tables, WORKS_CORRECTIONS_SQL)
    assert done.works.columns == works.columns and done.works.count() == works.count()
    # what has been corrected needs no correction any more
    assert corrections.works_corrections(done.works, records).count() == 0


def test_corrections_fill_gaps_and_ignore_what_the_source_lacks(spark):
    loaded = dt.datetime(2024, 1, 2, 12)
    works = spark.createDataFrame([
        (1, "Titel", ["Ada  Okoro", " "], dt.date(2020, 5, 1), "10.1/A", None, "Press", 0, 0, loaded),
        (2, "Title", ["Ada Okoro"], dt.date(2020, 5, 1), "https://doi.org/10.1/a", "Journal", "Press", 0, 0, loaded),
        (3, "Kept", ["Ada Okoro"], dt.date(2020, 5, 1), "10.1/b", "Journal", "Press", 0, 0, loaded),
        (4, "No doi", [], None, None, None, None, 0, 0, loaded)], WORKS_SCHEMA)
    records = spark.createDataFrame([
        record(1, "10.1/a", "Before the load"), record(3, "10.1/a", "Title"), record(4, "10.1/b", " ", parts=(2023, 2, 30)),
        record(1, "10.1/b", "Before the load"), record(5, None, "No doi")], RECORD)
    found = corrections.works_corrections(works, records)
    assert {(r.id, r.field, r.old_value, r.new_value) for r in found.collect()} == {
        (1, "title", "Titel", "Title"), (1, "journal", None, "Journal")}
    fixed = {r.id: r for r in corrections.apply_corrections(works, found).collect()}
    assert (fixed[1].title, fixed[1].journal, fixed[1].authors) == ("Title", "Journal", ["Ada  Okoro", " "])
    assert fixed[3].title == "Kept" and fixed[3].published_date == dt.date(2020, 5, 1)

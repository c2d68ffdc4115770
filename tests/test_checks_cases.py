"""Each declared check kind passes on clean rows and fails on seeded faults."""

import datetime as dt

from biblioforge.operators import checks
from biblioforge.operators.checks import NOT_NULL, RANGE, RELATIONSHIP, UNIQUE, VALUES, Check

UTC = dt.timezone.utc


def _models(spark):
    # Rows made up for the test, each fault placed on purpose.
    parent = spark.createDataFrame([(1, "a", 0.5), (2, "b", 1.0), (3, "b", 2.0), (3, None, -0.1)],
                                   "id long, doi string, score double")
    child = spark.createDataFrame([(1, 1), (2, 1), (9, 1), (9, 0), (None, 2)], "publication_id long, pos int")
    years = spark.createDataFrame([(1899,), (1900,), (2029,), (2030,), (None,)], "published_year int")
    return {"parent": parent, "child": child, "years": years}


def test_each_kind_counts_its_faults(spark):
    declared = [
        Check("parent", "id", UNIQUE), Check("parent", "doi", NOT_NULL), Check("parent", "doi", UNIQUE),
        Check("parent", "score", RANGE, low=0, high=1), Check("child", "pos", RANGE, low=1),
        Check("child", "publication_id", RELATIONSHIP, parent="parent", parent_column="id"),
        Check("years", "published_year", VALUES, low=1900, high=2029),
        Check("parent", "missing_column", NOT_NULL), Check("nowhere", "id", UNIQUE),
    ]
    out = {(r.model, r.column_name, r.check): (r.failures, r.check_error)
           for r in checks.run_checks(_models(spark), declared).collect()}
    assert out[("parent", "id", UNIQUE)] == (1, False)
    assert out[("parent", "doi", NOT_NULL)] == (1, False)
    assert out[("parent", "doi", UNIQUE)] == (1, False)
    assert out[("parent", "score", RANGE)] == (2, False)
    assert out[("child", "pos", RANGE)] == (1, False)
    assert out[("child", "publication_id", RELATIONSHIP)] == (2, False)
    assert out[("years", "published_year", VALUES)] == (2, False)
    assert out[("parent", "missing_column", NOT_NULL)] == (None, True)
    assert out[("nowhere", "id", UNIQUE)] == (None, True)


def test_clean_rows_pass(spark):
    clean = spark.createDataFrame([(1, "a", 0.0), (2, "b", 1.0)], "id long, doi string, score double")
    declared = [Check("m", "id", UNIQUE), Check("m", "doi", NOT_NULL), Check("m", "score", RANGE, low=0, high=1)]
    assert {r.failures for r in checks.run_checks({"m": clean}, declared).collect()} == {0}


def test_orphans_and_values(spark):
    m = _models(spark)
    assert {(r.publication_id, r.failures) for r in checks.orphans(m["child"], "publication_id", m["parent"], "id")
            .collect()} == {(9, 2)}
    assert {(r.published_year, r.failures) for r in checks.values_outside(m["years"], "published_year", 1900, 2029)
            .collect()} == {(1899, 1), (2030, 1)}


def test_freshness_states(spark):
    as_of = dt.datetime(2025, 6, 30, tzinfo=UTC)

    def status(hours_old):
        loaded = [(as_of - dt.timedelta(hours=h),) for h in hours_old]
        df = spark.createDataFrame(loaded, "loaded_at timestamp")
        return checks.freshness(df, as_of).first()

    assert status([23, 100]).status == "pass"
    assert status([25]).status == "warn"
    assert status([49]).status == "fail"
    assert abs(status([25]).age_hours - 25.0) < 1e-9
    empty = checks.freshness(spark.createDataFrame([], "loaded_at timestamp"), as_of).first()
    assert (empty.status, empty.max_loaded_at, empty.age_hours) == ("fail", None, None)

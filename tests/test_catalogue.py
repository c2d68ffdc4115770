"""Works tables and published models in the catalogue."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from biblioforge import queries
from biblioforge.plans import analytics
from biblioforge.sources import catalogue
from biblioforge.sources.tables import read_table


@pytest.fixture
def schema(spark):
    name = "test_works"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalogue.quoted(name)}")
    yield name
    spark.sql(f"DROP SCHEMA {catalogue.quoted(name)} CASCADE")


def save(spark, works, schema, table):
    path = tempfile.mkdtemp(prefix="table-")
    works.write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE TABLE {catalogue.quoted(schema, table)} USING parquet LOCATION 'file://{path}'")


def test_reports_read_a_table_whatever_its_column_order(spark, odd_dir, schema):
    works = read_table(spark, odd_dir, "works")
    save(spark, works.select(*reversed(works.columns), F.lit(1).alias("extra")), schema, "a_table")
    found = catalogue.works_table(spark, schema, "a_table")
    assert found.columns == list(catalogue.WORK_COLUMNS)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, works.select(*found.columns).collect()))
    source = catalogue.CatalogueWorks(schema, "a_table")
    for report in (queries.citations_by_year, queries.dim_authors):
        assert sorted(map(tuple, report(spark, source).collect())) == sorted(map(tuple, report(spark, odd_dir).collect()))


def test_a_missing_table_or_column_is_named(spark, small_dir, schema):
    with pytest.raises(LookupError, match="nowhere"):
        catalogue.works_table(spark, schema, "nowhere")
    save(spark, read_table(spark, small_dir, "works").drop("journal"), schema, "short")
    with pytest.raises(LookupError, match="journal"):
        catalogue.works_table(spark, schema, "short")


def test_a_failed_rebuild_leaves_the_published_models(spark, small_dir, schema):
    works, as_of = read_table(spark, small_dir, "works"), dt.date(2025, 6, 30)
    root = f"file://{tempfile.mkdtemp(prefix='models-')}"
    analytics.analytics_build(works, f"{root}/1", as_of, schema)
    names = {t.name for t in spark.catalog.listTables(catalogue.quoted(schema))}
    assert {"stg_publications", "dim_authors", "temporal_trends"} <= names
    staged = spark.table(catalogue.quoted(schema, "stg_publications"))
    assert staged.count() == works.count()
    # a title that can't be read stops the second rebuild half way
    broken = works.withColumn("journal", F.when(F.col("id") > 0, F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        analytics.analytics_build(broken, f"{root}/2", as_of, schema).collect()
    assert spark.table(catalogue.quoted(schema, "stg_publications")).count() == works.count()
    analytics.analytics_build(works.filter("id % 2 = 0"), f"{root}/3", as_of, schema)
    assert spark.table(catalogue.quoted(schema, "stg_publications")).count() < works.count()

"""Co-author pairs are made where they are counted, so that no pair is shuffled."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from biblioforge import queries
from biblioforge.operators import authors, sketches, staging
from biblioforge.plans.analytics import build_models

WORKS = ("id long, title string, authors array<string>, published_date date, doi string, journal string, "
         "publisher string, is_referenced_by_count int, reference_count int, loaded_at timestamp")


@pytest.fixture(scope="module")
def works(spark):
    # Made-up bylines: a long one, repeated and blank names, names that differ by case.
    bylines = [[f"Name {i}" for i in range(90)], ["Name 1", " Name 2 ", "", None, "Name 1", "name 1"], ["Name 3"], None,
               ["Name 2", "Name 1"]]
    return spark.createDataFrame([(i, "t", b, dt.date(2000 + i % 2, 1, 1), None, f"J{i}", None, i, 0, None)
                                  for i, b in enumerate(bylines)], WORKS)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_metrics_count_every_pair_after_one_shuffle(works):
    metrics = authors.collaboration_metrics(authors.coauthor_pairs(staging.stg_publications(works)))
    assert _shuffles(metrics) == 1
    expected, years = Counter(), {}
    for row in works.collect():
        names = [n.strip() for n in row.authors or [] if n and n.strip()]
        for pair in (tuple(sorted(p)) for p in combinations(names, 2) if p[0] != p[1]):
            expected[pair] += 1
            years.setdefault(pair, set()).add(row.published_date.year)
    got = {(r.author_1, r.author_2): r for r in metrics.collect()}
    assert {pair: r.collaboration_count for pair, r in got.items()} == expected
    assert {pair: r.years_collaborated for pair, r in got.items()} == {pair: len(y) for pair, y in years.items()}


def test_network_only_shuffles_its_rows_to_sort_them(works):
    pairs = authors.coauthor_pairs(staging.stg_publications(works))
    assert _shuffles(authors.collaboration_network(pairs)) == 2


def test_built_network_only_shuffles_its_rows_to_sort_them(works):
    assert _shuffles(build_models(works, dt.date(2025, 6, 30))["collaboration_network"]) == 2


def test_pairs_are_counted_before_the_network_is_sorted(spark, works, tmp_path):
    works.write.parquet(f"{tmp_path}/works.parquet")
    network = queries.collaboration_network(spark, str(tmp_path))
    assert "Aggregate" not in network._jdf.queryExecution().executedPlan().toString()
    expected = authors.collaboration_network(authors.coauthor_pairs(staging.stg_publications(works))).collect()
    assert network.collect() == expected and len(expected) == 2


def test_sketch_loses_little_to_small_batches(spark):
    pairs = spark.range(0, 200_000, 1, 1).select(
        F.col("id").cast("string").alias("author_1"), F.lit("z").alias("author_2"))
    often = spark.range(0, 50, 1, 1).select(F.lit("a").alias("author_1"), F.lit("z").alias("author_2"))
    best = sketches.top_coauthor_pairs(pairs.union(often).coalesce(1), capacity=1000, top=1).first()
    assert (best.author_1, best.estimated_count, best.upper_bound) == ("a", 49, 50)

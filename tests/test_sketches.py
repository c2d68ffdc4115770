"""Approximate reports stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from biblioforge import queries as q
from biblioforge.operators import authors as author_ops
from biblioforge.operators import sketches, staging
from biblioforge.sources.tables import read_table


def test_distinct_authors_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r.journal: r for r in q.approx_authors_per_journal(spark, folder).collect()}
    exact = (author_ops.authorships(staging.stg_publications(read_table(spark, folder, "works")))
             .filter(F.trim("journal") != "").groupBy("journal")
             .agg(F.count_distinct("author_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(approx) == len(exact)
    good = sum(abs(approx[r.journal].approx_distinct_authors - r.d) <= 0.05 * r.d for r in exact)
    assert good >= 0.95 * len(exact)
    assert all(approx[r.journal].n_authorships == r.n for r in exact)


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    dim = q.dim_publications(spark, folder)
    approx = {r.published_year: r for r in q.approx_citation_quantiles(spark, folder).collect()}
    values = {}
    for r in dim.select("published_year", "is_referenced_by_count").collect():
        values.setdefault(r.published_year, []).append(r.is_referenced_by_count)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[year]
        assert got.n == n
        for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            target = p * n
            lo = vals.index(v) if v in vals else None
            assert lo is not None
            hi = n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pair_sketch_bounds_hold(spark, small_dir):
    stg = staging.stg_publications(read_table(spark, small_dir, "works"))
    pairs = author_ops.coauthor_pairs(stg)
    exact = {(r.author_1, r.author_2): r["count"] for r in pairs.groupBy("author_1", "author_2").count().collect()}
    # A tiny capacity forces decrements, so the bounds are exercised.
    top = sketches.top_coauthor_pairs(pairs, capacity=50, top=20).collect()
    assert top
    for r in top:
        true = exact[(r.author_1, r.author_2)]
        assert r.estimated_count <= true <= r.upper_bound
    roomy = sketches.top_coauthor_pairs(pairs, capacity=10_000_000, top=5).collect()
    best = sorted(exact.values(), reverse=True)[:5]
    assert [r.estimated_count for r in roomy] == best

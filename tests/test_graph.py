"""Co-author components and PageRank against brute-force versions built from explicit pairs."""

import itertools

import numpy as np
import pytest

from biblioforge.operators import authors as author_ops
from biblioforge.operators import graph, staging
from biblioforge.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def incidence_rows(spark, request):
    folder = request.getfixturevalue(request.param)
    auth = author_ops.authorships(staging.stg_publications(read_table(spark, folder, "works")))
    rows = graph.incidence(auth).collect()
    return auth, rows


def _works(rows):
    works = {}
    for r in rows:
        works.setdefault(r.publication_id, set()).add(r.author_id)
    return works


def test_components_match_union_find(spark, incidence_rows):
    auth, rows = incidence_rows
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in rows:
        parent.setdefault(r.author_id, r.author_id)
    for members in _works(rows).values():
        first, *rest = sorted(members)
        for m in rest:
            ra, rb = find(first), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.author_id: (r.component_id, r.component_size)
           for r in graph.connected_components(auth).collect()}
    assert got == expected


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_pagerank_matches_dense_power_iteration(spark, incidence_rows, bound):
    auth, rows = incidence_rows
    ids = sorted({r.author_id for r in rows})
    index = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for members in _works(rows).values():
        for a, b in itertools.combinations(sorted(members), 2):
            w[index[a], index[b]] += 1
            w[index[b], index[a]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.divide(r, out, out=np.zeros(n), where=out > 0) @ w
        nxt = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.author_id: row.pagerank for row in graph.pagerank(auth, max_broadcast_nodes=bound).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    worst = max(abs(got[a] - r[index[a]]) / r[index[a]] for a in ids)
    assert worst < 1e-4


def test_a_long_chain_of_authors_is_one_component(spark):
    works = [(w, f"a{a:03}") for w in range(150) for a in (w, w + 1)]
    auth = spark.createDataFrame([*works, (999, "alone")], "publication_id long, author_id string")
    got = {(r.component_id, r.component_size) for r in graph.connected_components(auth).collect()}
    assert got == {("a000", 151), ("alone", 1)}


def test_graph_queries_accept_an_empty_table(spark):
    auth = spark.createDataFrame([], "publication_id long, author_id string")
    assert graph.connected_components(auth).count() == 0
    assert graph.pagerank(auth).count() == 0


def test_pagerank_needs_few_steps(spark):
    # Made-up authors in a row: ranks spread slowly from end to end.
    works = [(w, f"a{a:03}") for w in range(60) for a in (w, w + 1)]
    auth = spark.createDataFrame([*works, (999, "alone")], "publication_id long, author_id string")
    got = {r.author_id: r.pagerank for r in graph.pagerank(auth, max_iter=35).collect()}
    assert len(got) == 62 and abs(sum(got.values()) - 1) < 1e-9
    # An author without co-authors only gets what is spread over all.
    assert got["alone"] == pytest.approx(0.15 / (62 - 0.85))
    assert got["a000"] == pytest.approx(got["alone"] + 0.85 * got["a001"] / 2, rel=1e-5)

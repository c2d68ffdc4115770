"""The Merkle manifest against trees built in plain Python. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from biblioforge.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, row int, at string, tree string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and per leaf the siblings before and after it on each level."""
    ways, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for way, place in zip(ways, places):
            run = level[place // 16 * 16:place // 16 * 16 + 16]
            way.append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        places = [p // 16 for p in places]
        level = [h(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], ways


def expected(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        rows = sorted((d for d in docs if d[1] == source), key=lambda d: d[0])
        trees[source] = (rows, [leaf(*d[:5]) for d in rows])
    tops = {s: tree(leaves) for s, (_, leaves) in trees.items()}
    root, ways = tree([tops[s][0] for s in sources])
    found = {}
    for source, up in zip(sources, ways):
        for doc, own, way in zip(*trees[source], tops[source][1]):
            folded = leaf(*doc[:4], doc[4] and doc[4].replace("X", "x"))
            for before, after in way + up:
                folded = h(before, folded, after)
            found[doc[0]] = (own, tops[source][0], root, h(*(a + b for a, b in way + up)), folded, folded == root)
    return found


@pytest.mark.parametrize("sizes", [[1], [2, 1], [17, 1, 16], [300, 33, 1, 4], [1] * 20])
def test_proofs_equal_trees_in_plain_python(spark, sizes):
    names = [None, "", "é", "Z", *map(str, range(20))]
    docs = [(100 * s - i, names[s], None, i or None, [None, "", "Text X", "né"][i % 4], "clash", 1, "clash", "clash")
            for s, size in enumerate(sizes) for i in range(size)]
    rows = spark.createDataFrame(docs, SCHEMA).repartition(5).withColumn("later", F.replace("text", F.lit("X"), F.lit("x")))
    got = manifest.verify(rows, {"text": "later"}).collect()
    assert len(got) == len(docs) and {r[0]: tuple(r)[1:] for r in got} == expected(docs)


def test_repeated_and_missing_ids(spark):
    docs = [(None, "a", None, None, "one"), (7, "a", None, None, "two"), (7, "a", None, None, "two"), (7, "a", None, None, "three")]
    got = manifest.verify(spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string"), {}).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def test_no_rows(spark):
    assert manifest.verify(spark.createDataFrame([], SCHEMA), {}).count() == 0

"""Preprints and their journal versions, against a comparison of all pairs. All records are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from biblioforge.operators import preprints
from biblioforge.operators.preprints_sql import PUBLICATION_VERSIONS_SQL
from biblioforge.sources.tables import read_table
from tests.compare import assert_same_rows

SCHEMA = ("run_ts timestamp, page_no int, item_pos int, doi string, work_type string, title array<string>, "
          "author array<struct<given: string, family: string>>")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_all_pairs_in_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(preprints.publication_versions(read_table(spark, folder, "refetched_records")), folder, PUBLICATION_VERSIONS_SQL)


def rows_of(works):
    return [(dt.datetime(2024, 1, 1), 1, i, f"10.1/{i}", kind, [title], [("A", f) for f in names])
            for i, (kind, title, names) in enumerate(works)]


def test_matches_all_pairs_of_random_titles_with_hot_words_and_names(spark):
    random.seed(4)
    words, names = ["the", "of", "erratum", *map(str, range(9))], ["Wang", "Li", "Ode", "Fry"]
    works = [(random.choice(["posted-content", "journal-article"]), " ".join(random.choices(words, [9, 9, 5] + [1] * 9, k=random.randint(1, 6))),
              random.choices(names, [9, 3, 1, 1], k=random.randint(1, 4))) for _ in range(300)]
    expected = set()
    for i, (kind, title, family) in enumerate(works):
        for j, (other, title2, family2) in enumerate(works):
            if (kind, other) == ("posted-content", "journal-article"):
                a, b, f, g = set(title.split()), set(title2.split()), set(family), set(family2)
                if 10 * len(a & b) >= 7 * len(a | b) and 2 * len(f & g) >= min(len(f), len(g)):
                    expected.add((f"10.1/{i}", f"10.1/{j}"))
    found = preprints.publication_versions(spark.createDataFrame(rows_of(works), SCHEMA)).collect()
    assert len(found) == len(expected) > 100 and {(r.preprint_doi, r.article_doi) for r in found} == expected


def test_markup_case_and_missing_names(spark):
    works = [("posted-content", "On H<sub>2</sub>O, again: A < B", ["Öz", " "]), ("journal-article", "on h2o AGAIN a b", ["öz "]),
             ("journal-article", "on h2o AGAIN a b", [None]), ("journal-article", "--", ["Öz"]), ("book-chapter", "on h2o again a b", ["Öz"])]
    found = preprints.publication_versions(spark.createDataFrame(rows_of(works), SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("10.1/0", "10.1/1", 1.0, 1.0)]
    assert preprints.publication_versions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_titles_of_any_length_from_few_words_match_as_by_brute_force(spark):
    # Made-up titles: variants of each other, up to 40 words long.
    draw = random.Random(5)
    works = []
    for length in (1, 2, 3, 4, 5, 6, 8, 10, 12, 13, 16, 30, 31, 40):
        for _ in range(6):
            base = draw.sample(range(60), length)
            for _ in range(4):
                words = set(base) - set(draw.sample(base, draw.randint(0, length // 5))) | set(draw.sample(range(60), draw.randint(0, 1 + length // 5)))
                works.append((f"d{len(works)}", [f"w{w}" for w in sorted(words)]))
    sides = spark.createDataFrame(works, "doi string, words array<string>")
    for percent in (30, 70, 100):
        rare = preprints._rare_words(sides, percent)
        met = {(r.a, r.b) for r in rare.select(F.col("doi").alias("a"), "rare").join(
            rare.select(F.col("doi").alias("b"), "rare"), "rare").filter("a < b").distinct().collect()}
        alike = {(a, b) for a, x in works for b, y in works
                 if a < b and 100 * len(set(x) & set(y)) >= percent * len(set(x) | set(y))}
        assert alike <= met


def test_titles_that_share_one_rare_word_are_not_compared(spark):
    works = [(f"d{i}", ["rare", *(f"w{i}-{k}" for k in range(5))]) for i in range(20)]
    rare = preprints._rare_words(spark.createDataFrame(works, "doi string, words array<string>"), 70)
    assert rare.groupBy("rare").count().filter("count > 1").count() == 0

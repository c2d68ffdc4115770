"""Learned reports: held-out accuracy of the tier model and topic purity on built titles."""

import os
import random

from pyspark.sql import functions as F

from biblioforge import queries as q
from biblioforge.operators import models


def test_tier_model_beats_majority_on_holdout(spark, data_root):
    out = q.citation_tier_model(spark, os.path.join(data_root, "sf0.01"))
    held = out.filter("holdout")
    n = held.count()
    assert n > 0
    correct = held.filter(F.col("citation_tier") == F.col("predicted_tier")).count()
    majority = held.groupBy("citation_tier").count().agg(F.max("count")).first()[0]
    assert correct >= majority
    train = out.filter(~F.col("holdout")).count()
    assert 0.1 < n / (n + train) < 0.3


def test_tier_model_learns_from_rare_journals(spark):
    # Works made up for the test: 300 small journals, each with works of one tier only.
    rows = [(i, 2020, f"Journal {i % 300}", 50 if i % 2 else 0, 10, ["A"]) for i in range(6000)]
    dim = spark.createDataFrame(rows, "id long, published_year int, journal string, is_referenced_by_count int, "
                                      "reference_count int, authors array<string>")
    held = models.citation_tier_model(dim).filter("holdout")
    assert held.filter("citation_tier = predicted_tier").count() >= 0.95 * held.count()


def test_topics_separate_disjoint_vocabularies(spark):
    rng = random.Random(3)
    # Two made-up title vocabularies with no word in common.
    a = ["graphene", "lattice", "phonon", "crystal", "magnetic", "spintronic", "quantum", "electron"]
    b = ["cohort", "clinical", "patient", "therapy", "trial", "dosage", "placebo", "biomarker"]
    rows = []
    for i in range(400):
        words = a if i % 2 == 0 else b
        rows.append((i, " ".join(rng.choice(words) for _ in range(6)), 2020, "J", "P", 1, 1))
    dim = spark.createDataFrame(rows, "id long, title string, published_year int, journal string, "
                                      "publisher string, is_referenced_by_count int, reference_count int")
    out = models.title_topics(dim, k=2, min_df=1.0, max_iter=30).collect()
    assert len(out) == 400
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, []).append(r.id % 2)
    purity = sum(max(v.count(0), v.count(1)) for v in by_topic.values()) / 400
    assert purity >= 0.9


def test_rare_title_words_give_a_topic_too(spark):
    # Made-up titles: more different words than features, most of them in one title only.
    words = ["".join(chr(97 + i // 26 ** n % 26) for n in range(4)) for i in range(300)]
    rows = [(i, f"crystal lattice {w}") for i, w in enumerate(words[:250])] + [(i, w) for i, w in enumerate(words[250:], 250)]
    out = models.title_topics(spark.createDataFrame(rows, "id long, title string"), k=2, vocab_size=64, max_iter=5).collect()
    assert len(out) == 300 and all(r.topic_weight >= 0.5 for r in out)
    assert "crystal" in {w for r in out for w in r.topic_terms}

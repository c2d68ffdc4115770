"""Learned reports with Spark ML: citation-tier prediction and title topics.

Both fit distributed estimators on the whole table. Hold-out rows are
chosen by a hash of the work id, so the split is the same on every run and
on any partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioforge.operators.marts import CITATION_TIERS, CITES, REFS, citation_tier
from biblioforge.operators.topics import MIN_WORD_LENGTH, STOP_WORDS
from biblioforge.session import materialize

TIER_LABELS = tuple(label for label, _ in CITATION_TIERS)


def holdout_flag(id_col: str = "id", percent: int = 20) -> F.Column:
    """True for about ``percent`` % of ids, chosen by a stable hash."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < percent


def tier_features(dim_with_authors: DataFrame) -> DataFrame:
    """Per work: id, label (tier index), year, journal, log reference count, author count, holdout flag."""
    labels = F.array(*[F.lit(t) for t in TIER_LABELS])
    return dim_with_authors.select(
        "id",
        (F.array_position(labels, citation_tier(F.col(CITES))) - 1).cast("double").alias("label"),
        F.col("published_year").cast("double").alias("year"),
        "journal",
        F.log1p(F.col(REFS).cast("double")).alias("log_refs"),
        F.coalesce(F.size("authors"), F.lit(0)).cast("double").alias("author_count"),
        holdout_flag().alias("holdout"),
    )


def with_journal_tier(feats: DataFrame, folds: int = 5, prior_works: float = 20.0) -> DataFrame:
    """``feats`` with ``journal_tier``, the mean tier of the journal's training works outside the row's own fold.

    Journals with few such works are drawn towards the mean of all training
    works, and a journal without any has that mean. Held-out rows use all folds.
    """
    placed = feats.withColumn("fold", F.when(~F.col("holdout"), F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds))))
    sums = (placed.where("fold is not null").groupBy("journal", "fold")
            .agg(F.sum("label").alias("tiers"), F.count(F.lit(1)).alias("works")))
    whole = sums.groupBy("journal").agg(F.sum("tiers").alias("all_tiers"), F.sum("works").alias("all_works"))
    overall = sums.agg((F.sum("tiers") / F.sum("works")).alias("mean_tier"))
    tiers = F.coalesce(F.col("all_tiers") - F.coalesce("tiers", F.lit(0.0)), F.lit(0.0))
    works = F.coalesce(F.col("all_works") - F.coalesce("works", F.lit(0)), F.lit(0))
    return (placed.join(whole, "journal", "left").join(sums, ["journal", "fold"], "left")
            .join(F.broadcast(overall))  # one row
            .withColumn("journal_tier", (tiers + F.col("mean_tier") * prior_works) / (works + prior_works))
            .select(*feats.columns, "journal_tier"))


def citation_tier_model(dim_with_authors: DataFrame, trees: int = 50, depth: int = 6, seed: int = 1) -> DataFrame:
    """Fit a random forest of citation tier on the training rows and score every work.

    A journal enters as the mean tier of its training works, so every journal
    counts, however many there are. Returns id, holdout, actual and predicted
    tier labels and the predicted tier's probability.
    """
    feats = with_journal_tier(tier_features(dim_with_authors))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["year", "log_refs", "author_count", "journal_tier"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
    ])
    scored = pipeline.fit(feats.filter(~F.col("holdout"))).transform(feats)
    labels = F.array(*[F.lit(t) for t in TIER_LABELS])
    return scored.select(
        "id", "holdout",
        F.element_at(labels, F.col("label").cast("int") + 1).alias("citation_tier"),
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_tier"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def title_topics(dim: DataFrame, k: int = 8, vocab_size: int = 1 << 18, min_df: float = 1.0,
                 max_iter: int = 20, seed: int = 7, top_terms: int = 5) -> DataFrame:
    """Topics learned from title words with LDA; each work's most likely topic and that topic's top words.

    Titles are tokenized like the topic report (ASCII letters only, words of
    four letters or more, stop words removed). Every word counts, however
    rare: words are hashed into ``vocab_size`` features. Only a ``min_df``
    other than 1 leaves out words, those in fewer titles (below 1: in a
    smaller share of them). A topic's top words are the most frequent in its
    works' titles. Works whose titles keep no word have a null topic.
    """
    docs = dim.select("id", F.coalesce("title", F.lit("")).alias("title"))
    tokenizer = RegexTokenizer(inputCol="title", outputCol="raw_words", pattern="[^a-zA-Z]+",
                               minTokenLength=MIN_WORD_LENGTH, toLowercase=True)
    remover = StopWordsRemover(inputCol="raw_words", outputCol="words", stopWords=list(STOP_WORDS))
    titles = remover.transform(tokenizer.transform(docs)).select("id", "words").filter(F.size("words") > 0)
    if min_df != 1:
        least = min_df if min_df > 1 else min_df * docs.count()
        words = titles.select("id", F.explode("words").alias("word"))
        often = words.groupBy("word").agg(F.count_distinct("id").alias("titles")).filter(F.col("titles") >= least)
        titles = words.join(often, "word", "left_semi").groupBy("id").agg(F.collect_list("word").alias("words"))
    bag = HashingTF(inputCol="words", outputCol="counts", numFeatures=vocab_size).transform(titles)
    fitted = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="counts", optimizer="online").fit(bag)
    dist = vector_to_array(F.col("topicDistribution"))
    assigned = materialize(fitted.transform(bag).select(
        "id", "words", (F.array_position(dist, F.array_max(dist)) - 1).cast("int").alias("topic"),
        F.array_max(dist).alias("topic_weight")))
    # The rank limit is applied in each task before the words of a topic are brought together.
    by_count = Window.partitionBy("topic").orderBy(F.desc("times"), "word")
    topics = (assigned.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count("*").alias("times"))
              .withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= top_terms)
              .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("topic_terms")))
    named = assigned.drop("words").join(F.broadcast(topics), "topic")
    return docs.select("id").join(named, "id", "left").select("topic", "id", "topic_weight", "topic_terms")

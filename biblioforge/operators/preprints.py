"""Matching preprints to their journal versions, which have DOIs of their own.

Two works are versions of each other if their titles share most words and
their bylines share enough family names. Comparing all pairs is out of
question, so candidates come from an index. Titles that overlap enough must
share ``percent`` percent of their words, and so k of the rarest ones: of n
words, all but the commonest ``percent`` percent of n, and k - 1 more. They must
also share a family name. A candidate pair therefore meets in a group of k rare
words together with one name. With one word, groups would grow large where
titles draw on a small vocabulary; up to four are used, fewer for long titles,
which have too many choices of four. No pair that counts is lost; candidates are
then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import normalize_doi, unicode_strip
from biblioforge.operators import clean
from biblioforge.operators.joins import join_small
from biblioforge.session import written

PREPRINT, ARTICLE = "posted-content", "journal-article"
MARKUP_TAG = r"<[\p{L}/][^>]*>"
WORD = r"[\p{L}\p{Nd}]+"


def title_words(title: Column) -> Column:
    """Distinct words of a title without its markup."""
    words = F.regexp_extract_all(F.regexp_replace(title, MARKUP_TAG, ""), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.lower(w)))


def family_names(author: Column) -> Column:
    """Distinct family names of a byline."""
    names = F.transform(author, lambda a: F.lower(unicode_strip(a["family"])))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def _choices(words: Column, size: int) -> Column:
    """All choices of ``size`` of the given words, each in the words' order."""
    places = F.sequence(F.lit(1), F.size(words))
    chosen = F.transform(places, lambda i: F.array(i))
    for _ in range(size - 1):
        chosen = F.flatten(F.transform(chosen, lambda c: F.transform(
            F.filter(places, lambda i: i > F.element_at(c, -1)), lambda i: F.concat(c, F.array(i)))))
    return F.transform(chosen, lambda c: F.transform(c, lambda i: F.element_at(words, i)))


def _rare_words(sides: DataFrame, percent: int) -> DataFrame:
    """``doi`` and ``rare``: choices of each title's rarest words, enough to find every title that overlaps it."""
    words = sides.select("doi", F.explode("words").alias("word"))
    counts = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "title-word-counts")
    rated = join_small(words, counts, "word").groupBy("doi").agg(
        F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words"))

    def must_share(n: Column) -> Column:
        return F.ceil(n * percent / 100).cast("int")

    def together(n: Column) -> Column:
        return F.least(must_share(n), F.when(n <= 12, 4).when(n <= 30, 2).otherwise(1))

    # The shorter of two titles tells how many words they are looked up by, so the longer one is listed for each such number.
    n = F.size("words")
    sizes = F.array_distinct(F.transform(F.sequence(must_share(n), n), together))
    rarest = rated.select("doi", "words", F.explode(sizes).alias("size")).select(
        "doi", "size", F.slice("words", F.lit(1), n - must_share(n) + F.col("size")).alias("words"))
    choices = F.when(F.col("size") == 1, _choices(F.col("words"), 1)).when(
        F.col("size") == 2, _choices(F.col("words"), 2)).when(
        F.col("size") == 3, _choices(F.col("words"), 3)).otherwise(_choices(F.col("words"), 4))
    return rarest.select("doi", F.explode(choices).alias("rare"))


def publication_versions(records: DataFrame, title_percent: int = 70, author_percent: int = 50) -> DataFrame:
    """All pairs of a preprint and a journal article whose titles and bylines overlap enough.

    ``title_overlap``: shared words by all words of both titles.
    ``author_overlap``: shared family names by those of the shorter byline.
    The first record of each DOI counts.
    """
    keyed = records.select(normalize_doi("doi").alias("doi"), *clean.ORDER_KEYS, "work_type",
                           title_words(F.get("title", F.lit(0))).alias("words"), family_names(F.col("author")).alias("names"))
    first = clean.first_per_key(keyed.filter(F.col("doi") != ""), "doi")
    sides = written(first.filter(F.col("work_type").isin(PREPRINT, ARTICLE) & (F.size("words") > 0) & (F.size("names") > 0))
                    .select("doi", "work_type", "words", "names"), "version-sides")

    names = sides.select("doi", "work_type", F.explode("names").alias("name"))
    keys = written(_rare_words(sides, title_percent).join(names, "doi")
                   .select("doi", "work_type", F.xxhash64("rare", "name").alias("key")), "version-keys")
    preprints = keys.filter(F.col("work_type") == PREPRINT).select("key", F.col("doi").alias("preprint_doi"))
    articles = keys.filter(F.col("work_type") == ARTICLE).select("key", F.col("doi").alias("article_doi"))
    candidates = preprints.join(articles, "key").select("preprint_doi", "article_doi").distinct()

    def side(prefix: str) -> DataFrame:
        return sides.select(F.col("doi").alias(f"{prefix}_doi"), F.col("words").alias(f"{prefix}_words"),
                            F.col("names").alias(f"{prefix}_names"))

    pairs = candidates.join(side("preprint"), "preprint_doi").join(side("article"), "article_doi").select(
        "preprint_doi", "article_doi",
        F.size(F.array_intersect("preprint_words", "article_words")).alias("shared_words"),
        F.size(F.array_union("preprint_words", "article_words")).alias("all_words"),
        F.size(F.array_intersect("preprint_names", "article_names")).alias("shared_names"),
        F.least(F.size("preprint_names"), F.size("article_names")).alias("fewer_names"))
    return pairs.filter((F.col("shared_words") * 100 >= F.col("all_words") * title_percent)
                        & (F.col("shared_names") * 100 >= F.col("fewer_names") * author_percent)).select(
        "preprint_doi", "article_doi", (F.col("shared_words") / F.col("all_words")).alias("title_overlap"),
        (F.col("shared_names") / F.col("fewer_names")).alias("author_overlap"))

"""Remove passages of several lines that documents repeat, cut where their content says.

A hash over each line and the next one decides whether a chunk begins there.
So a passage's own lines cut it, alike wherever it stands. A chunk reaches to
the first line of the next one. Chunks that stand earlier too are settled as a
whole; in all others every two neighbouring lines are compared with those of
every other text. Any passage of two lines or more that stands earlier is made
of such pairs, so it goes whole, however short it is and whatever stands around
it. The earliest place is the one with the smallest doc_id and then the first
line. Hashes only select what is compared; lines count as equal when their
bytes are.

Defined results: a null text counts as empty, which is one empty line. White
space alone is no passage, but blank lines between removed lines go with them.
A line that is repeated at once doesn't make a pair repeat itself: the two
places may not overlap. Rows that repeat both doc_id and text get the same
result, as one row. An empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.operators.joins import join_small
from biblioforge.session import written

#: One line in so many begins a chunk, on average.
MEAN_LINES = 8


def cut_lines(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row, lines, pairs (a hash of each line and the next; null for white space) and begins (of chunks)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
             .select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.split("text", "\n").alias("lines")))
    pair = F.zip_with(F.slice("lines", 1, F.size("lines") - 1), F.slice("lines", 2, F.size("lines") - 1),
                      lambda line, after: F.when(line.rlike(r"\S") | after.rlike(r"\S"), F.xxhash64(line, after)))
    begins = F.filter(F.transform("pairs", lambda code, at: F.when((at == 0) | (F.pmod(code, F.lit(MEAN_LINES)) == 0), at)),
                      lambda at: at.isNotNull())
    return written(split.withColumn("pairs", pair).withColumn("begins", begins), "cut-lines")


def _standing_earlier(parts: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """The row, at and size of the parts whose text stands earlier too; a part is ``size`` pairs of lines from ``at`` on.

    ``settled`` parts are left out. Texts only move once their codes are known to repeat, as far as these can be broadcast.
    """
    def unsettled(some: DataFrame) -> DataFrame:
        return some if settled is None else some.join(settled, ["row", "at"], "left_anti")

    often = written(unsettled(parts.select("row", "at", "code")).groupBy("code").agg(F.count("*").alias("times"))
                    .where("times > 1").select("code"), "repeated-codes")
    compared = written(unsettled(join_small(parts, often, "code", "left_semi")), "repeated-lines")
    first = (compared.groupBy("code", "text").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    return (compared.join(first, ["code", "text"])
            .where((F.col("row") != F.col("first.row")) | (F.col("at") > F.col("first.at") + 1)).select("row", "at", "size"))


def repeated_pairs(cut: DataFrame) -> DataFrame:
    """The row and place of each pair of lines that stands earlier too."""
    size = F.coalesce(F.get("begins", F.col("k") + 1), F.size("pairs")) - F.col("at")
    chunks = (cut.select("doc_id", "row", "lines", "pairs", "begins", F.posexplode("begins").alias("k", "at"))
              .select("doc_id", "row", "at", size.alias("size"), F.xxhash64(F.slice("pairs", F.col("at") + 1, size)).alias("code"),
                      F.array_join(F.slice("lines", F.col("at") + 1, size + 1), "\n").alias("text")))
    whole = written(_standing_earlier(chunks).select("row", F.explode(F.expr("sequence(at, at + size - 1)")).alias("at")), "repeated-chunks")
    pairs = (cut.select("doc_id", "row", "lines", F.posexplode("pairs").alias("at", "code")).where("code is not null")
             .select("doc_id", "row", "at", F.lit(1).alias("size"), "code",
                     F.concat_ws("\n", F.get("lines", F.col("at")), F.get("lines", F.col("at") + 1)).alias("text")))
    return whole.union(_standing_earlier(pairs, whole).select("row", "at"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the text that stays, n_lines of the whole text, its n_chunks and the n_removed lines."""
    cut = cut_lines(docs)
    removed = repeated_pairs(cut).groupBy("row").agg(F.collect_set("at").alias("removed"))
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.filter("removed", lambda at: F.get("pairs", at).isNotNull()), lambda at: F.array(at, at + 1)))))

    def between(a, b):
        part = F.slice("lines", a + 2, b - a - 1)
        return F.when((a == -1) | (b == F.size("lines")) | F.exists(part, lambda line: line.rlike(r"\S")), part).otherwise(F.slice("lines", 1, 0))

    stays = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.size("lines"))), between)))
    return (cut.join(removed, "row", "left").withColumn("gone", gone).withColumn("stays", stays).select(
        "doc_id", F.array_join("stays", "\n").alias("text"), F.size("lines").alias("n_lines"),
        F.greatest(F.size("begins"), F.lit(1)).alias("n_chunks"), (F.size("lines") - F.size("stays")).alias("n_removed")))


def passage_free_documents(spark, folder: str) -> DataFrame:
    """A table folder's documents without the passages that an earlier one has."""
    return without_repeated_passages(documents(spark, folder))

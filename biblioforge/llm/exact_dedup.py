"""Find equal texts by deterministic naming of blocks, without trusting a hash.

Texts that differ in length or in their first bytes can't be equal, so a text
alone in both is settled first and never moved. The others are cut into
blocks of a fixed size. The distinct blocks are sorted and numbered, then the
distinct pairs of neighbouring numbers, and so on, until each text has one
number. Equal numbers mean equal texts, byte for byte. A text with a block or
pair that occurs nowhere else is settled as soon as that is seen.

Texts count as equal when they are identical after lower-casing A-Z only.

Defined results: a null text counts as empty. Of equal texts the row with the
largest doc_id stays; a null doc_id is smaller than any other. Rows that
repeat both doc_id and text share their verdict. An empty table gives an empty
result. Other columns are ignored by ``equal_texts`` and kept by ``without_copies``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.session import written

BLOCK_BYTES = 4096
HEAD_BYTES = 64


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _numbered(places: DataFrame, value: str) -> DataFrame:
    """Replace ``value`` by a number that equal values share; places whose value occurs once get none.

    The numbers follow the sorted distinct values. They are stored before use,
    so that a recomputed task can't number them anew.
    """
    shared = places.groupBy(value).agg(F.count("*").alias("times")).where("times > 1")
    numbers = written(shared.orderBy(value).select(value, F.monotonically_increasing_id().alias("number")), "block-numbers")
    return places.join(numbers, value, "left").drop(value)


def _unsettled(places: DataFrame) -> DataFrame:
    """One row per pair of neighbouring blocks of the texts whose blocks all occur elsewhere too.

    A text can't be left with some of its pairs only: pairs keep a null for a
    block without number, and never equal another text's pair because of it.
    """
    odd = F.col("at") % 2 == 1
    return (places.groupBy("row", F.expr("at div 2").alias("at"))
            .agg(F.min(F.when(~odd, F.col("number"))).alias("left"), F.min(F.when(odd, F.col("number"))).alias("right"),
                 F.max(odd).alias("two"), F.bool_or(F.col("number").isNull()).alias("alone")))


def text_numbers(texts: DataFrame) -> DataFrame:
    """``row`` and ``number`` of the texts that equal another row's; columns row and text."""
    blocks = written(
        texts.select("row", F.posexplode(F.expr(
            f"transform(sequence(0, greatest(octet_length(text) - 1, 0) div {BLOCK_BYTES}), "
            f"i -> substring(cast(text as binary), i * {BLOCK_BYTES} + 1, {BLOCK_BYTES}))")).alias("at", "block")), "text-blocks")
    named = written(_numbered(blocks, "block"), "named-blocks")
    most = named.agg(F.max("at")).first()[0] or 0
    while most > 0:
        pairs = _unsettled(named)
        lone = pairs.where("alone").select("row").distinct()
        pairs = pairs.where(~F.col("alone")).join(lone, "row", "left_anti")
        pairs = pairs.select("row", "at", F.struct("left", F.when(F.col("two"), F.col("right")).alias("right")).alias("pair"))
        named = written(_numbered(pairs, "pair"), "named-pairs")
        most //= 2
    return named.where("number is not null").select("row", "number").distinct()


def equal_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id (of the row that stays), group_size, kept and text_sha256."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ascii_lower(F.col("text")).alias("text"))
    sha = F.sha2("text", 256)
    outline = [F.octet_length("text").alias("bytes"), F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES).alias("head")]
    rows = written(texts.select("doc_id", sha.alias("text_sha256"), *outline), "text-outlines")

    alike = rows.groupBy("bytes", "head").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    open_ = (texts.select(F.struct("doc_id", sha.alias("text_sha256")).alias("row"), "text", *outline)
             .join(alike, ["bytes", "head"], "left_semi").select("row", "text"))
    numbered = (rows.select(F.struct("doc_id", "text_sha256").alias("row"))
                .join(text_numbers(open_), "row", "left").select("row.*", "number"))
    groups = (numbered.where("number is not null").groupBy("number")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (numbered.join(groups, "number", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = equal_texts(docs).where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    same_text = F.sha2(ascii_lower(docs["text"]), 256) == dropped["text_sha256"]
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & same_text, "left_anti")


def equal_documents(spark, folder: str) -> DataFrame:
    """Groups of equal texts among the documents of a table folder."""
    return equal_texts(documents(spark, folder))

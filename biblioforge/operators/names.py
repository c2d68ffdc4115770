"""Blocking of author name spellings that likely denote one person.

A name's block key is the first initial of its given names plus its family
name ("Family, Given" is understood too), compared under Spark's
``UNICODE_CI_AI`` collation, so case and accents do not separate spellings:
"José García", "JOSE GARCIA" and "J. Garcia" share a block. Where different
full given names have the same initial and family name, as with "Jane Garcia",
each has a block of its own, and names with initials only, which may be
either, stay apart from both. Blocks are candidates for review or matching,
not merged identities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.text import clean_text

BLOCK_COLLATION = "UNICODE_CI_AI"


def name_parts(name) -> tuple:
    """(given, family) of a display name: 'Family, Given' or 'Given ... Family'."""
    has_comma = F.instr(name, ",") > 0
    tokens = F.split(name, " ")
    family = F.when(has_comma, F.trim(F.substring_index(name, ",", 1))).otherwise(F.element_at(tokens, -1))
    given = F.when(has_comma, F.trim(F.substring_index(name, ",", -1))).otherwise(
        F.when(F.size(tokens) > 1, F.element_at(tokens, 1)).otherwise(F.lit("")))
    return given, family


def letters(text) -> F.Column:
    return F.regexp_replace(text, r"(?U)[\W_]", "")


def author_name_blocks(authors: DataFrame, min_spellings: int = 2) -> DataFrame:
    """One row per distinct author spelling in a block of at least ``min_spellings`` spellings.

    Columns: author_name, block_key (the block's smallest key text,
    lowercased), block_spellings and block_authorships. Spellings are
    counted once per distinct text, so the per-block step is a grouped
    count and a join; no block's spellings are collected into one row.
    """
    given, family = name_parts(F.col("author_name"))
    is_full = (F.length(letters(given)) > 1) & ~F.contains(given, F.lit("."))
    initial = F.concat_ws(" ", F.substring(letters(given), 1, 1), family)
    spellings = (
        authors.select(clean_text("author_name").alias("author_name"))
        .groupBy("author_name").agg(F.count(F.lit(1)).alias("authorships"))
        .select("author_name", "authorships", initial.alias("initial_text"),
                F.when(is_full, F.concat_ws(" ", letters(given), family)).alias("full_text"),
                F.collate(initial, BLOCK_COLLATION).alias("initial_key"))
    )
    people = (spellings.where("full_text is not null")
              .select("initial_key", F.collate("full_text", BLOCK_COLLATION).alias("full_key")).distinct()
              .groupBy("initial_key").agg(F.count(F.lit(1)).alias("people")))
    text = F.when(F.col("people") > 1, F.coalesce("full_text", "initial_text")).otherwise(F.col("initial_text"))
    keyed = (spellings.join(people, "initial_key", "left")
             .select("author_name", "authorships", text.alias("text"), F.collate(text, BLOCK_COLLATION).alias("key")))
    blocks = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("block_spellings"),
        F.sum("authorships").alias("block_authorships"),
        F.lower(F.min("text")).alias("block_key"),
    ).filter(F.col("block_spellings") >= min_spellings)
    return keyed.join(blocks, "key").select(
        "author_name", "block_key", "block_spellings", F.col("block_authorships").cast("bigint"))

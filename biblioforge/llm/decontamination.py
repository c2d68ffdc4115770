"""Find documents that contain passages of benchmark items, by winnowed word fingerprints.

Of every window of ``window`` words, both sides keep the smallest hash of
``GRAM`` consecutive words. Equal windows keep the same one, so every shared
span of at least a window has a fingerprint in common. Fingerprints meet in a
join, and each meeting is extended word by word on the texts themselves, so
hashes only propose and never decide.

Documents first pass their fingerprints through a bitmap of the benchmark's,
whose size is fixed, and carry the words around the few that remain.

Defined results: words are runs of digits, ASCII letters (compared in lower
case) and characters outside ASCII. A null or empty text has no words. An item
of fewer words than a window counts as one window. Items without words are
never found. Rows that repeat a doc_id count as one document, and rows that
repeat an item_id as one item; only ``clean_documents`` judges each row by its
own text. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents, read, row_code
from biblioforge.llm.text_arrays import ALNUM_WORD, Words, byte_column, gram_hashes, slices
from biblioforge.session import written

WINDOW = 10
GRAM = 5
FILTER_BITS = 1 << 23

MARK = "struct<size:int,hash:long,at:int,before:array<string>,after:array<string>>"


def winnow(grams: np.ndarray, windows: int) -> np.ndarray:
    """Places of the first smallest hash in each run of ``windows`` consecutive hashes."""
    if len(grams) < windows:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, windows)
    return np.unique(np.arange(len(runs)) + runs.argmin(axis=1))


def _in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def fingerprints(texts: DataFrame, key: str, window: int, short: list[int] | None, bits=None) -> DataFrame:
    """Per row: ``key``, its number of words and its marks with the words around them.

    ``short`` lists the lengths below a window whose every run of words is
    marked. None marks a text of fewer words than a window as a whole.
    ``bits`` is the filter that a mark must pass.
    """
    gram = min(GRAM, window)

    def marks(words: Words, first: int, last: int, hashes: np.ndarray) -> list[dict]:
        found = []
        lengths = short if short is not None else [last - first] if 0 < last - first < window else []
        for size in [window, *lengths]:
            full = size == window
            grams = gram_hashes(hashes[first:last], gram if full else size)
            at = winnow(grams, window - gram + 1) if full else np.arange(len(grams))
            if bits is not None:
                at = at[_in_filter(grams[at], bits.value)]
            for place, code in zip((at + first).tolist(), grams[at].view(np.int64).tolist()):
                around = window - gram if full else 0
                found.append({
                    "size": size, "hash": code, "at": place - first,
                    "before": [words.text(w) for w in range(place - 1, max(first, place - around) - 1, -1)],
                    "after": [words.text(w) for w in range(place, min(last, place + size))],
                })
        return found

    schema = pa.schema([
        ("key", pa.int64()), ("n_words", pa.int64()),
        ("marks", pa.list_(pa.struct([("size", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()),
                                      ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            for a, b in slices(offsets):
                words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ALNUM_WORD)
                hashes, ends = words.hashes(), words.bounds
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(a, b - a), pa.array(np.diff(ends), pa.int64()),
                    pa.array([marks(words, ends[d], ends[d + 1], hashes) for d in range(b - a)], schema.field("marks").type),
                ], schema=schema)

    return (texts.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, f"key long, n_words long, marks array<{MARK}>"))


def _filter_of(marks: DataFrame) -> np.ndarray:
    """The bitmap of the marks' hashes: one megabyte, whatever the number of marks."""
    bit = F.expr(f"cast(pmod(hash, {FILTER_BITS}) as int)")  # equals the remainder of the unsigned hash
    bytes_ = (marks.select(bit.alias("bit")).groupBy(F.expr("bit div 8").alias("byte"))
              .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("value")).toPandas())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[bytes_["byte"].to_numpy(np.int64)] = bytes_["value"].to_numpy(np.int64).astype(np.uint8)
    return bits


def _same_start(a: str, b: str) -> Column:
    """How many leading entries two arrays share."""
    return F.expr(f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, "
                  f"least(size({a}), size({b})))")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, the word ranges covered by item windows, and the items found."""
    spark = docs.sparkSession
    item_marks = written(
        fingerprints(items, "item_id", window, None)
        .select(F.col("key").alias("item_id"), F.explode("marks").alias("mark")).select("item_id", "mark.*")
        .select("size", "hash", "item_id", F.col("before").alias("item_before"), F.col("after").alias("item_after")),
        "benchmark-marks")
    short = [r[0] for r in item_marks.where(F.col("size") < window).select("size").distinct().collect()]  # below ``window``
    bits = spark.sparkContext.broadcast(_filter_of(item_marks))

    marked = (fingerprints(docs, "doc_id", window, sorted(short), bits)
              .select("key", "n_words", F.explode_outer("marks").alias("mark")).select("key", "n_words", "mark.*"))
    met = (marked.join(item_marks, ["size", "hash"], "left")
           .withColumn("back", _same_start("before", "item_before"))
           .withColumn("ahead", _same_start("after", "item_after")))
    hit = F.col("item_id").isNotNull() & (F.col("back") + F.col("ahead") >= F.col("size"))
    span = F.struct((F.col("at") - F.col("back")).cast("long").alias("first"), (F.col("at") + F.col("ahead")).cast("long").alias("last"))
    return (met.groupBy(F.col("key").alias("doc_id"))
            .agg(F.max("n_words").alias("n_words"),
                 F.array_sort(F.collect_set(F.when(hit, span))).alias("spans"),
                 F.array_sort(F.collect_set(F.when(hit, F.col("item_id").cast("string")))).alias("items")))


def covered(spans: str) -> Column:
    """The number of places in at least one of the sorted ranges [first, last)."""
    return F.expr(f"aggregate({spans}, struct(0L as total, 0L as upto), (a, s) -> struct("
                  "a.total + greatest(0L, s.last - greatest(s.first, a.upto)) as total, greatest(a.upto, s.last) as upto), a -> a.total)")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items they come from."""
    return benchmark_hits(docs, items, window).select(
        "doc_id", "n_words", covered("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    rows = docs.select(row_code().alias("doc_id"), "text")
    hit = benchmark_hits(rows, items, window).where(F.size("spans") > 0).select(F.col("doc_id").alias("row"))
    return docs.join(hit, row_code() == hit["row"], "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """The contamination report of a table folder's documents against its benchmark."""
    return contamination_report(documents(spark, folder), read(spark, folder, "benchmark"))

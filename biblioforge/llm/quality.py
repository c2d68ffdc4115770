"""Text quality as a regularised quadratic discriminant over document statistics.

Each document becomes a short vector of transformed statistics: shares of
character kinds, word lengths, repetition. Each class of labelled documents
gets a mean and a covariance, shrunk towards the pooled covariance and towards
its diagonal. A document's score is the logistic function of the difference
of the two log-densities, which come from Mahalanobis distances with the
Cholesky factors computed once in fitting.

Defined results: a null or empty text has the statistics of an empty text and
gets a score like any other. Without labels of both classes there is nothing
to tell apart, and every score is 1. Labels that are null are not learned
from. Rows that repeat a doc_id are each scored. Other columns are ignored by
``quality_scores`` and kept by ``good_documents``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents, read, row_code
from biblioforge.llm.text_arrays import SPACED_WORD, Words, byte_column, slices
from biblioforge.session import written

THRESHOLD = 0.7
#: Weight of the pooled covariance in each class covariance, and of its diagonal.
POOLED, DIAGONAL = 0.2, 0.1
#: Shares are taken as if a text had this much more, without the trait: short texts vary too much otherwise.
PRIOR_BYTES, PRIOR_WORDS = 30, 6
#: Log-density differences are divided by this many statistics' worth: they are not independent.
TEMPER = 4.0

_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 10, 11, 12, 13, 32),
    "stop": (33, 44, 46, 58, 59, 63), "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "!,.:;?'-"],
}
STATISTICS = (*_KINDS, "characters", "words", "word_length", "word_spread", "distinct_words", "repeated_neighbours", "marked_words")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per document."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    out = np.zeros((n, len(STATISTICS)))
    for i, kind in enumerate(_KINDS.values()):
        member = np.zeros(256, bool)
        member[list(kind)] = True
        upto = np.concatenate([[0], np.cumsum(member[data])])
        out[:, i] = np.sqrt((upto[offsets[1:]] - upto[offsets[:-1]]) / (size + PRIOR_BYTES))
    words = Words(data, offsets, SPACED_WORD)
    hashes, length, ends = words.hashes(), (words.end - words.start).astype(float), words.bounds
    letter_end = np.zeros(256, bool)
    letter_end[[*range(48, 58), *range(97, 123), *range(128, 256), ord("."), ord(",")]] = True
    marked = ~letter_end[words.data[np.maximum(words.end - 1, 0)]] if len(length) else np.zeros(0, bool)
    first = len(_KINDS)
    out[:, first] = np.log1p(size) / 4
    for d in range(n):
        a, b = ends[d], ends[d + 1]
        if a == b:
            continue
        own, sizes = hashes[a:b], length[a:b]
        out[d, first + 1:] = (
            np.log1p(b - a) / 4, np.log(sizes.mean()), np.log1p(sizes.std()),
            np.log((len(np.unique(own)) + PRIOR_WORDS) / (b - a + PRIOR_WORDS)) / np.log(b - a + PRIOR_WORDS),
            np.sqrt(np.sum(own[1:] == own[:-1]) / (b - a + PRIOR_WORDS)), np.sqrt(marked[a:b].sum() / (b - a + PRIOR_WORDS)))
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row (its code) and the vector of statistics."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("statistics", pa.list_(pa.float64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            for a, b in slices(offsets):
                rows = statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("row").slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], schema=schema)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_code().alias("row"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, row long, statistics array<double>"))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-determinants of both classes, and the log-odds of class 1."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    odds: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability-like score of class 1."""
        densities = [-0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d
                     for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return 1 / (1 + np.exp(-np.clip((densities[1] - densities[0]) / TEMPER + self.odds, -60, 60)))


def fit(labelled: DataFrame) -> Discriminant | None:
    """Fit from columns label (0 or 1) and statistics; None if a class has no row.

    Each task sums its rows' products, so the driver gets one small matrix per class.
    """
    width = len(STATISTICS) + 1

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, width, width))
        for batch in batches:
            for label, rows in batch.groupby("label")["statistics"]:
                x = np.column_stack([np.ones(len(rows)), np.vstack(rows.to_numpy())])
                total[int(label)] += x.T @ x
        label, i, j = np.indices(total.shape).reshape(3, -1)
        yield pd.DataFrame({"label": label, "i": i, "j": j, "total": total.ravel()})

    sums = (labelled.where("label in (0, 1)").select(F.col("label").cast("int"), "statistics")
            .mapInPandas(moments, "label int, i int, j int, total double")
            .groupBy("label", "i", "j").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((2, width, width))
    total[sums["label"], sums["i"], sums["j"]] = sums["total"]
    count = total[:, 0, 0]
    if not count.all():
        return None
    means = total[:, 0, 1:] / count[:, None]
    own = total[:, 1:, 1:] / count[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(count / count.sum(), own, 1)
    factors, log_dets = [], []
    for covariance in own:
        shrunk = (1 - POOLED) * covariance + POOLED * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(shrunk)) + 1e-4 * np.eye(width - 1)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(log_dets), float(np.log(count[1] / count[0])))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that are never learned from: a fixed quarter by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _scored_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: row (its code), doc_id, held_out, score and predicted."""
    rows = written(document_statistics(docs), "document-statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    model = fit(rows.where(~held_out()).join(known, "doc_id").select("label", "statistics"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(np.vstack(batch["statistics"].to_numpy())) if model and len(batch) else np.ones(len(batch))
            yield batch[["row", "doc_id", "held_out"]].assign(score=scores)

    return (rows.withColumn("held_out", held_out()).mapInPandas(score, "row long, doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: doc_id, held_out, score and predicted (1 from the threshold on)."""
    return _scored_rows(docs, labels).drop("row")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be of low quality, with all their columns."""
    bad = _scored_rows(docs, labels).where("predicted = 0").select("row").distinct()
    return docs.join(bad, row_code() == bad["row"], "left_anti")


def scored_documents(spark, folder: str) -> DataFrame:
    """Quality scores of a table folder's documents, learned from its labels."""
    return quality_scores(documents(spark, folder), read(spark, folder, "labels"))

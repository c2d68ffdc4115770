"""Language identification in two steps: the family first, then the language within it.

A text becomes the shares of its hashed letter trigrams. One-versus-rest
linear support vector machines choose the language family; one-versus-one
machines for each pair of languages of that family vote for the language.
The machines are fitted on a bounded sample of labelled texts
(``SAMPLE_PER_LANGUAGE``); every text is then scored from all its letters.

Defined results: a text that is null or has no letters is ``und`` with score 0.
A language outside ``FAMILIES`` is a family of its own. With a single known
language, every text with letters gets it. With none, all texts are ``und``.
Rows that repeat a doc_id are each scored. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.llm.text_arrays import LOWER, byte_column, slices

UNKNOWN = "und"
#: Labelled texts per language that the machines are fitted on, at most.
SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 2048

#: Families of languages that share script and much vocabulary.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document, the root of each trigram bucket's share; all zero without letters.

    All that is not a letter counts as one space, and trigrams of two spaces are left out.
    """
    n = len(offsets) - 1
    out = np.zeros((n, BUCKETS), np.float32)
    codes = LOWER[data]
    codes = np.where(_LETTER[codes], codes, 32).astype(np.uint32)
    for d in range(n):
        own = codes[offsets[d]:offsets[d + 1]]
        letters = own != 32
        if not letters.any():
            continue
        own = np.concatenate([[32], own, [32]]).astype(np.uint32)
        grams = (own[:-2] * 7919 + own[1:-1] * 131071 + own[2:] * 524287) * np.uint32(2654435761) >> np.uint32(21)
        kept = own[1:-1] != 32
        counts = np.bincount(grams[kept], minlength=BUCKETS)
        out[d] = np.sqrt(counts / counts.sum())
    return out


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def linear_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 80) -> np.ndarray:
    """Weights and bias of a support vector machine with squared hinge loss, by accelerated gradient descent.

    Both classes weigh the same however many rows they have.
    """
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    rate = 1 / (2 * (x ** 2).sum(axis=1).max() + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * x.T @ (share * y * short)
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageTree:
    """Machines per family, and per pair of languages inside each family."""

    families: dict[str, list[str]]
    family_machines: dict[str, np.ndarray]
    pair_machines: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageTree:
        families: dict[str, list[str]] = {}
        for language in sorted(set(languages.tolist())):
            families.setdefault(family_of(language), []).append(language)
        of_row = np.array([family_of(v) for v in languages.tolist()], dtype=object)
        family_machines = {f: linear_machine(x, of_row == f) for f in families} if len(families) > 1 else {}
        pairs = {}
        for members in families.values():
            for i, a in enumerate(members):
                for b in members[i + 1:]:
                    both = (languages == a) | (languages == b)
                    pairs[a, b] = linear_machine(x[both], languages[both] == a)
        return cls(families, family_machines, pairs)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1: how clear both decisions were."""
        def margin(w: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return rows @ w[:-1] + w[-1]

        names = list(self.families)
        language, score = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        if not names:
            return language, score
        margins = np.column_stack([margin(self.family_machines[f], x) for f in names]) if self.family_machines else np.ones((len(x), 1))
        chosen, clear = margins.argmax(axis=1), 1 / (1 + np.exp(-4 * margins.max(axis=1)))
        for i, family in enumerate(names):
            at = np.flatnonzero(chosen == i)
            members = self.families[family]
            votes, sure = np.zeros((len(at), len(members))), np.zeros((len(at), len(members)))
            for j, a in enumerate(members):
                for k in range(j + 1, len(members)):
                    m = margin(self.pair_machines[a, members[k]], x[at])
                    votes[:, j] += m >= 0
                    votes[:, k] += m < 0
                    sure[:, j] += 1 / (1 + np.exp(-4 * m))
                    sure[:, k] += 1 / (1 + np.exp(4 * m))
            others = max(len(members) - 1, 1)
            best = (votes + sure / (others + 1)).argmax(axis=1)
            language[at] = np.array(members, dtype=object)[best]
            score[at] = clear[at] * (sure[np.arange(len(at)), best] / others if len(members) > 1 else 1.0)
        return language, score


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that are never learned from: a fixed third by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageTree:
    """Fit from columns text and lang, on the ``per_language`` texts with the smallest hashes of each language.

    Equal texts count once, so copies can't crowd out the rest. Shares are
    computed in the tasks, so no text reaches the driver.
    """
    known = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("lang", "text")
    order = F.xxhash64("text")
    counts = known.groupBy("lang").agg(F.approx_count_distinct(order).alias("texts")).collect()  # one row per language
    if not counts:
        return LanguageTree({}, {}, {})
    # a share of the hash range that holds about twice the sample, so that few texts are moved
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, 2 * per_language / max(r["texts"], 1)))])
    near = known.withColumn("order", order).where(F.pmod(F.col("order"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    near = near.dropDuplicates(["lang", "order"])

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, offsets = byte_column(pa.array(batch["text"], pa.string()))
            for a, b in slices(offsets):
                rows = trigram_shares(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pd.DataFrame({"lang": batch["lang"].iloc[a:b].to_numpy(), "order": batch["order"].iloc[a:b].to_numpy(),
                                    "shares": [r.astype(np.float16).tobytes() for r in rows]})

    rows = near.mapInPandas(shares, "lang string, order long, shares binary").toPandas()  # about twice the sample
    rows = rows.sort_values(["lang", "order"]).groupby("lang").head(per_language)
    x = np.vstack([np.frombuffer(v, np.float16) for v in rows["shares"]]).astype(np.float32)
    return LanguageTree.fit(x, rows["lang"].to_numpy(dtype=object))


def identify(docs: DataFrame, tree: LanguageTree) -> DataFrame:
    """Per row: doc_id, lang_pred and score."""
    model = docs.sparkSession.sparkContext.broadcast(tree)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for a, b in slices(offsets):
                for c in range(a, b, 500):
                    d = min(c + 500, b)
                    rows = trigram_shares(data[offsets[c]:offsets[d]], offsets[c:d + 1] - offsets[c])
                    language, score = model.value.predict(rows)
                    language[~letters[c:d]], score[~letters[c:d]] = UNKNOWN, 0.0
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(c, d - c), pa.array(language, pa.string()), pa.array(score)], schema=schema)

    text = F.col("text").cast("string")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), has_letters(text).alias("letters"))
            .mapInArrow(scan, "doc_id long, lang_pred string, score double"))


def identified_documents(spark, folder: str) -> DataFrame:
    """The languages of a table folder's documents, learned from those that aren't held out."""
    docs = documents(spark, folder)
    tree = fit(docs.where(~held_out()))
    return identify(docs, tree).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""Pack tokenized documents into training sequences of a fixed length, with minimum bin slack.

Every document becomes its token ids and a closing id. Only documents longer
than a sequence are cut. Which pieces share a sequence is decided on the
histogram of piece lengths, which has at most ``capacity`` entries however
large the corpus is: for each sequence, a bitset of reachable sums over the
available lengths finds the fullest combination, and that combination is used
for as many sequences as the counts allow. Spark then numbers the pieces of
each length and looks up where each one goes.

Defined results: a null or empty text is a document of one closing id. Rows
that repeat a doc_id are packed separately. An empty table gives no pieces.
Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.session import written

SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Distinct space-separated strings whose ids a task remembers.
REMEMBERED = 600_000


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    letters.update({b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)})
    return letters


class IdBytes(dict):
    """From a string without spaces to its ids as little-endian 32-bit numbers.

    A word of letters with plain punctuation after it skips the tokenizer's
    pattern matching, which takes most of its time; all else goes through it whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.letters, self.tails = self.tokenizer.model, _byte_letters(), {}
        # the short way holds for vocabularies that lower-case and split at letters
        probe = "Some WORDS, here. Été ÜBER ñandú"
        self.short = all(self._short(x) in (None, self._whole(x)) for x in probe.split(" "))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _short(self, text: str) -> bytes | None:
        word = text.rstrip(".,!*#%$&;:?")
        if not word.isalpha() or "Σ" in word:
            return None
        lower = word.lower()
        if not (lower.isascii() or lower.isalpha() and unicodedata.is_normalized("NFC", word)):
            return None
        ids = [t.id for t in self.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))]
        tail = text[len(word):]
        if tail and tail not in self.tails:
            self.tails[tail] = self._whole(tail)
        return np.array(ids, "<u4").tobytes() + (self.tails[tail] if tail else b"")

    def __missing__(self, text: str) -> bytes:
        found = (self._short(text) if self.short else None)
        if found is None:
            found = self._whole(text) if text else b""
        self[text] = found
        return found

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its document, number, first token, length and a checksum of its ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = IdBytes(vocabulary.value)
        closing = np.array([CLOSING_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = ids_of.of(text or "") + closing
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first:first + 4 * capacity]
                    rows.append((doc_id, piece, first // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInPandas(cut, PIECE_SCHEMA)


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The lengths, with how many of each, whose sum comes closest to ``room`` from below.

    Longer pieces are considered first, so the short ones, which fill gaps, are kept for later.
    """
    reach, steps = 1, []
    everything = (1 << (room + 1)) - 1
    for length in (np.flatnonzero(counts[:room + 1])[::-1]).tolist():
        for _ in range(min(int(counts[length]), room // length)):
            steps.append((length, reach))
            wider = reach | (reach << length) & everything
            if wider == reach:
                steps.pop()
                break
            reach = wider
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def minimum_bin_slack(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and the number of sequences filled by each, until no piece is left.

    ``counts[n]`` is the number of pieces of length n. A sequence starts with
    the longest piece left. Each pattern uses up a length, so there are few
    patterns however many pieces there are.
    """
    counts, patterns = counts.copy(), []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        pattern = fullest(counts, capacity - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(int(counts[n]) // k for n, k in pattern.items())
        for n, k in pattern.items():
            counts[n] -= k * times
        patterns.append((pattern, times))
    return patterns


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """By length, one row per pattern: its first rank, pieces per sequence, first sequence, first offset."""
    used: dict[int, int] = {}
    rows: dict[int, list] = {}
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.setdefault(length, []).append((used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * times
            offset += length * each
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with the sequence and the offset that each one gets."""
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer_file, capacity), "token-pieces")

    # A length may hold a third of all pieces, so its pieces are numbered in many groups.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "deal").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    first = written(sizes.withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "length-counts")

    counts = np.zeros(capacity + 1, np.int64)
    for row in first.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["pieces"]
    places = spark.sparkContext.broadcast(_places(minimum_bin_slack(counts, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, at in batch.groupby("length").indices.items():
                table, rank = places.value[int(length)], batch["rank"].to_numpy()[at]
                row = table[np.searchsorted(table[:, 0], rank, "right") - 1]
                since = rank - row[:, 0]
                sequence[at] = row[:, 2] + since // row[:, 1]
                offset[at] = row[:, 3] + since % row[:, 1] * length
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    in_group = Window.partitionBy("length", "deal").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(in_group).cast("long") - 1)
              .join(first.select("length", "deal", "first"), ["length", "deal"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("first")).alias("rank")))
    return ranked.mapInPandas(place, PIECE_SCHEMA + ", sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """Pack the documents of a table folder with the lower-casing word vocabulary of TOKENIZER_DIR."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

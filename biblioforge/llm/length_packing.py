"""Pack tokenized documents into training sequences without padding, shortest pack first.

Every document becomes its token ids and a closing id. How lengths share
sequences is decided on the histogram of lengths, longest first: each one goes
to the pack with the most room, and what doesn't fit there is cut off and
waits as a shorter length. There are exactly as many packs as the tokens fill;
the last tokens go to packs whose sizes are powers of two. So nothing is
padded, and at most one document is cut for each pack.

Equal lengths are placed in runs: "documents 0 to 5,000 of length 700 go to
sequences 0 to 5,000 at offset 1,300". The number of runs depends on the
capacity, not on the number of documents. Documents find their runs by their
rank among those of the same length, which each task counts while it tokenizes.

Defined results: a null or empty text is a document of one closing id. Rows
that repeat a doc_id are packed separately. An empty table gives no pieces.
Other columns of the input are ignored.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from biblioforge.llm.packing import _byte_letters
from biblioforge.llm.storage import documents
from biblioforge.session import new_work_folder, written

SEQUENCE_TOKENS = 2048
CLOSING_ID = 1
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
#: How byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows of first ranks (32 bytes each) up to which every task gets them all; above, they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@functools.lru_cache(maxsize=1)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, kept by each Python worker for all its tasks.

    It gives the ids that the file's own library gives, in a third of the time,
    if ids grow in the order in which the vocabulary merges its parts.
    """
    parsed = json.loads(tokenizer_json)
    vocabulary, special = parsed["model"]["vocab"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
    parts = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
    merged = [vocabulary[a + b] for a, b in parts]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    value = {letter: byte for byte, letter in _byte_letters().items()}
    ranks = {bytes(map(value.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(tokenizer_json: str, text: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return encoding(tokenizer_json).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of about a million spaces
        ids = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)


def token_table(docs: DataFrame, tokenizer_json: str, id_type: str, capacity: int) -> DataFrame:
    """The documents' ids in rows of at most ``capacity``, as a written table.

    ``part`` is the task that made a row, ``nth`` counts its earlier rows of the same length.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        closing = np.array([CLOSING_ID], id_type).tobytes()
        width = len(closing)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = token_ids(vocabulary.value, text or "").astype(id_type).tobytes() + closing
                tokens = len(ids) // width
                for start in range(0, tokens, capacity):
                    length = min(capacity, tokens - start)
                    rows.append((doc_id, part, seen[length], start, length, tokens, ids[start * width:(start + length) * width]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "part", "nth", "start", "length", "doc_tokens", "ids"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    folder = new_work_folder(docs.sparkSession, "token-ids")
    table = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        tokenize, "doc_id long, part int, nth long, start long, length int, doc_tokens long, ids binary")
    table.write.option("compression", "zstd").parquet(folder)  # ids shrink well, and there are as many as the text has
    return docs.sparkSession.read.schema(table.schema).parquet(folder)


def shortest_pack_first(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Where to put ``counts[n]`` pieces of each length n.

    Returns runs (length, from rank, to rank, start, size, first sequence,
    offset): of the pieces of that length, each one with a rank in the range
    has ``size`` ids from ``start`` on in a sequence of its own.
    """
    full, rest = divmod(sum(n * int(c) for n, c in enumerate(counts)), capacity)
    packs = [(-capacity, 0, full, 0)] if full else []  # minus the room, first sequence, number of them, ids inside
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            packs.append((-(1 << bit), full + bit, 1, 0))
    heapq.heapify(packs)
    waiting = [[(n, 0, int(c), 0)] if n and c else [] for n, c in enumerate(counts)]
    runs = []
    for length in range(len(counts) - 1, 0, -1):
        while waiting[length]:
            of, low, high, start = waiting[length].pop()
            room, sequence, number, inside = heapq.heappop(packs)
            number_used, size = min(high - low, number), min(length, -room)
            end = low + number_used
            runs.append((of, low, end, start, size, sequence, inside))
            if end < high:
                waiting[length].append((of, end, high, start))
            if number_used < number:
                heapq.heappush(packs, (room, sequence + number_used, number - number_used, inside))
            if -room > size:
                heapq.heappush(packs, (room + size, sequence, number_used, inside + size))
            if size < length:
                waiting[length - size].append((of, low, end, start + size))
    return runs


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with the sequence and the offset that each one gets."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = "<u2" if encoding(tokenizer_json).n_vocab <= 1 << 16 else "<u4"
    tokens = token_table(docs, tokenizer_json, id_type, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = written(tokens.groupBy("part", "length").agg(F.count("*").alias("pieces"))
                    .withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "first-ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for row in first.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["pieces"]

    by_length: dict[int, list] = {}
    for length, *run in shortest_pack_first(counts, capacity):
        by_length.setdefault(length, []).append(run)
    runs = spark.sparkContext.broadcast({n: np.array(r, np.int64).T for n, r in by_length.items()})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for length, at in batch.groupby("length").indices.items():
                low, high, start, size, sequence, offset = runs.value[int(length)]
                rank = batch["rank"].to_numpy()[at]
                row, run = np.nonzero((rank[:, None] >= low) & (rank[:, None] < high))
                rows.append(np.stack([at[row], start[run], size[run], sequence[run] + rank[row] - low[run], offset[run]]))
            if not rows:
                continue
            row, start, size, sequence, offset = np.concatenate(rows, axis=1)
            ids = batch["ids"].tolist()
            sums = [zlib.crc32(np.frombuffer(ids[r], id_type)[s:s + n].astype("<u4").tobytes())
                    for r, s, n in zip(row.tolist(), start.tolist(), size.tolist())]
            whole = batch[["doc_id", "start", "doc_tokens"]].take(row).reset_index(drop=True)
            yield pd.DataFrame({"doc_id": whole["doc_id"].astype("Int64"), "start": whole["start"] + start, "length": size,
                                "ids_crc32": sums, "doc_tokens": whole["doc_tokens"], "sequence_id": sequence, "offset": offset})

    first = first.select("part", "length", "first")
    if first.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    ranked = tokens.join(first, ["part", "length"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("nth") + F.col("first")).alias("rank"))
    return ranked.mapInPandas(place, PIECE_SCHEMA)


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a table folder with the byte-level vocabulary of TOKENIZER_DIR."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

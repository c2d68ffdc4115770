"""Remove long strings that occur more than once in a corpus, with suffix arrays.

A string of ``length`` bytes is removed wherever it stands if it also starts
anywhere else. To find such strings without comparing all texts with all,
each string is given a key: the smallest hash of the short grams in it. Equal
strings have equal keys, so a string whose key no other has can't be repeated.
Neighbouring strings mostly share a key and travel as one stretch of text.

The stretches meet in shards by key. Each shard sorts its suffixes by
Larsson-Sadakane refinement, computes common prefixes in Kasai's way, and
finds the strings that start at two places. A key with more text than a shard
holds is spread over several; these exchange the sorted names of their
strings, cut into ranges and matched by binary search.

Defined results: a null text counts as empty. Texts shorter than ``length``
stay whole. Rows that repeat both doc_id and text get the same result, as
repeats of each other. An empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.llm.text_arrays import byte_column, mix, slices
from biblioforge.session import written

LENGTH = 200
GRAM_BYTES = 32
#: Text of one suffix array, about. A key with more than four times as much is spread over shards.
SHARD_BYTES = 1 << 20
#: Text that is hashed at once: its arrays then fit into the processor's cache.
SLICE_BYTES = 1 << 17
#: Longest run of string starts that travels as one stretch.
STRETCH = 1 << 15
#: Bits of the filter of repeated keys, which is sent to all tasks. If it fills up, more text moves, with the same result.
FILTER_BITS = 1 << 27


_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x51ED27))


def gram_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive bytes, by its start."""
    codes = _BYTES[data]
    have, factor, total, done = 1, np.array([0xD6E8FEB86659FD93], np.uint64), None, 0
    while True:
        if size & have:
            total = codes[:len(codes)] if total is None else total[:max(len(codes) - done, 0)] * factor + codes[done:]
            done += have
        if done == size:
            return mix(total)
        codes = codes[:-have] * factor + codes[have:] if len(codes) > have else codes[:0]
        factor, have = mix(factor), have * 2


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:]) if len(values) > have else values[:0]
        have *= 2
    rest = width - have
    return np.minimum(values[:len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: key, first start, number of starts, whether the key's gram occurs twice in it.

    ``offsets`` are the bounds of the documents in ``data``; no string crosses them.
    """
    gram = min(GRAM_BYTES, length)
    width = length - gram + 1
    codes = gram_codes(data, gram)
    keys = window_minimum(codes, width)
    if not len(keys):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    inside = np.ones(len(data), bool)
    for first, last in zip(np.maximum(offsets[1:] - length + 1, offsets[:-1]).tolist(), offsets[1:].tolist()):
        inside[first:last] = False
    inside = inside[:len(keys)]
    turns = keys[1:] != keys[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | turns
    ends[:-1] &= ~inside[1:] | turns
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    pieces = (last - first) // STRETCH + 1
    if (pieces > 1).any():
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, last = np.repeat(first, pieces) + nth * STRETCH, np.repeat(last, pieces)
        last = np.minimum(last, first + STRETCH - 1)
    key, starts = keys[first], last - first + 1
    twice = starts > width
    in_order = np.sort(codes)
    often = np.searchsorted(in_order, key, "right") - np.searchsorted(in_order, key) > 1
    short = np.flatnonzero(often & ~twice)
    for a in range(0, len(short), 4096):
        some = short[a:a + 4096]
        at = first[some][:, None] + np.arange(2 * width - 1)
        same = codes[np.minimum(at, len(codes) - 1)] == key[some][:, None]
        same &= np.arange(2 * width - 1) < (starts[some] + width - 1)[:, None]
        twice[some] = same.sum(axis=1) > 1
    return key, first, starts, twice


def _by_pairs(starts: np.ndarray, rank: np.ndarray, following: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts sorted by their pairs of ranks of so many bits each, and the pairs."""
    pairs = rank.astype(np.uint64) << np.uint64(bits) | following
    if 3 * bits > 64:
        by = np.argsort(pairs)
        return starts[by], pairs[by]
    # With its place in the same number, a pair is sorted in half the time.
    pairs = np.sort(pairs << np.uint64(bits) | np.arange(len(starts), dtype=np.uint64))
    return starts[(pairs & np.uint64((1 << bits) - 1)).astype(np.int64)], pairs >> np.uint64(bits)


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All starts sorted by their next ``depth`` bytes or more, which of them differ there from the one before, and the 8 bytes at each start.

    Starts are first sorted by 8 bytes. Each round then doubles the bytes that
    count, by sorting every group that is still equal by the ranks of what follows.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(2 * depth + 16, np.uint8)])
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(eight[:n])
    heads, in_order = np.ones(n + 1, bool), eight[order]
    heads[1:n] = in_order[1:] != in_order[:-1]
    rank = np.zeros(n + 2 * depth, np.uint32)
    rank[order] = np.maximum.accumulate(np.where(heads[:n], np.arange(1, n + 1, dtype=np.uint32), np.uint32(0)))
    known = 8
    while known < depth:
        open_ = np.flatnonzero(~(heads[:n] & heads[1:]))
        if not len(open_):
            break
        starts = order[open_]
        starts, key = _by_pairs(starts, rank[starts], rank[starts + known], int(n).bit_length())
        order[open_] = starts
        heads[open_[1:]] = key[1:] != key[:-1]
        rank[starts] = np.maximum.accumulate(np.where(heads[open_], open_ + 1, 0))
        known *= 2
    return order, heads[:n], eight


def common_prefixes(order: np.ndarray, heads: np.ndarray, eight: np.ndarray, depth: int, lane: int = 32) -> np.ndarray:
    """By place in ``order``, the bytes shared with the start before it, up to ``depth``.

    Kasai's rule: a start shares at most one byte fewer than the start before
    it in the text. It holds for starts that the sorting told apart; others
    share all that was sorted by. The text is walked in many lanes at once.
    """
    n = len(order)
    equal = np.zeros(n, bool)
    equal[order[~heads]] = True
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared, have = np.zeros(n, np.int64), np.zeros(-(-n // lane), np.int64)
    for step in range(min(lane, n)):
        at = np.arange(step, n, lane)
        other = before[at]
        have = np.where(other < 0, 0, np.maximum(have[:len(at)] - 1, 0))
        going = np.flatnonzero((other >= 0) & ~equal[at])
        while len(going):
            differ = eight[at[going] + have[going]] ^ eight[other[going] + have[going]]
            high = differ >> np.uint64(32)
            top = np.where(high > 0, high, differ & np.uint64(0xFFFFFFFF)).astype(np.float64)
            same = np.where(high > 0, 32 - np.frexp(top)[1], 64 - np.frexp(top)[1]) // 8
            have[going] += same
            going = going[(same == 8) & (have[going] < depth)]
        shared[at] = np.where(equal[at], depth, np.minimum(have, depth))
        have[equal[at]] = 0
    return shared[order]


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which starts in the joined ``texts`` begin a string that occurs again, the bounds of the texts, and which starts count.

    ``copies`` tells how often each text occurs.
    """
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.frombuffer(b"".join(texts), np.uint8)
    order, heads, eight = suffix_order(text, length)
    group = np.cumsum(common_prefixes(order, heads, eight, length) < length)
    place = np.arange(len(text)) - np.repeat(bounds[:-1], sizes)
    whole = place <= np.repeat(sizes, sizes) - length
    weight = np.where(whole, np.repeat(copies, sizes), 0)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.bincount(group, weight[order])[group] > 1
    return repeated & whole, bounds, whole


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


SPANS = "row long, first long, last long, key long, range int, names binary, rows binary, starts binary"


def _shard(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of repeated strings in a shard; for a key in several shards also the names of its strings."""
    texts = rows["text"].tolist()
    index: dict[bytes, int] = {}
    which = np.array([index.setdefault(t, len(index)) for t in texts])
    repeated, bounds, whole = repeated_starts(list(index), np.bincount(which), length)
    row, start = rows["row"].to_numpy(), rows["start"].to_numpy()
    begin, end = _runs(repeated)
    of = np.searchsorted(bounds, begin, "right") - 1
    first_of = np.searchsorted(of, which, "left")
    count = np.searchsorted(of, which, "right") - first_of
    owner = np.repeat(np.arange(len(rows)), count)
    span = np.repeat(first_of, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    shift = start[owner] - bounds[which[owner]]
    out = pd.DataFrame({"row": row[owner], "first": begin[span] + shift, "last": end[span] - 1 + length + shift})
    shards = int(rows["shards"].iloc[0])
    if shards == 1:
        return out
    codes = gram_codes(np.frombuffer(b"".join(index), np.uint8), length)
    at = np.flatnonzero(whole)
    names, alone = codes[at], ~repeated[at]
    source = np.zeros(len(index), np.int64)
    source[which[::-1]] = np.arange(len(rows))[::-1]
    text_of = np.searchsorted(bounds, at, "right") - 1
    rows_of = np.where(alone, row[source[text_of]], 0)
    starts_of = np.where(alone, at - bounds[text_of] + start[source[text_of]], -1)
    _, one = np.unique(names, return_index=True)
    cuts = np.searchsorted(names[one], np.array([(r << 64) // shards for r in range(1, shards)], np.uint64))
    exchange = [{"key": int(rows["key"].iloc[0]), "range": r, "names": names[p].tobytes(), "rows": rows_of[p].tobytes(), "starts": starts_of[p].tobytes()}
                for r, p in enumerate(np.split(one, cuts))]
    return pd.concat([out, pd.DataFrame(exchange)], ignore_index=True)


def _merge(length: int):
    """Strings that are alone in their shard but occur in another: spans from one range of names."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        every = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in rows["names"]]))
        found = []
        for names, owners, starts in zip(rows["names"], rows["rows"], rows["starts"]):
            names, owners, starts = np.frombuffer(names, np.uint64), np.frombuffer(owners, np.int64), np.frombuffer(starts, np.int64)
            again = (np.searchsorted(every, names, "right") - np.searchsorted(every, names, "left") > 1) & (starts >= 0)
            found.append(pd.DataFrame({"row": owners[again], "first": starts[again], "last": starts[again] + length}))
        return pd.concat(found, ignore_index=True)

    return merge


def repeated_spans(texts: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Spans (row, first, last) of the repeated strings; columns row, which names the text, and text."""
    spark = texts.sparkSession

    def scan(batches: Iterator[pa.RecordBatch], bits=None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            for a, b in slices(offsets, SLICE_BYTES):
                own, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                key, first, starts, twice = stretches(own, bounds, length)
                if bits is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(starts + length - 1), pa.array(1 + twice.astype(np.int64))], ["key", "bytes", "times"])
                    continue
                place = (key % np.uint64(FILTER_BITS)).astype(np.int64)
                at = np.flatnonzero(bits.value[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1))
                doc = np.searchsorted(bounds, first[at], "right") - 1
                raw = own.tobytes()
                for c in range(0, max(len(at), 1), 20_000):
                    p, d = at[c:c + 20_000], doc[c:c + 20_000]
                    cut = [raw[i:j] for i, j in zip(first[p].tolist(), (first[p] + starts[p] + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[p].view(np.int64)), pa.array(rows[a + d]), pa.array(first[p] - bounds[d]), pa.array(cut, pa.binary())],
                        ["key", "row", "start", "text"])

    keys = written(texts.mapInArrow(scan, "key long, bytes long, times long").groupBy("key")
                   .agg(F.sum("times").alias("times"), F.sum("bytes").alias("bytes")).where("times > 1").select("key", "bytes"), "repeated-keys")
    place = F.pmod("key", F.lit(FILTER_BITS))
    marks = (keys.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(key, 64) as int))")).alias("bits"))
             .toPandas())  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    bits = spark.sparkContext.broadcast(bits)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        columns = [c.split()[0] for c in SPANS.split(", ")]

        def done(rows: pd.DataFrame) -> pd.DataFrame:
            found = _shard(rows, length).reindex(columns=columns)
            return found.astype({c: "Int64" for c in ("row", "first", "last", "key", "range")})

        for batch in batches:
            group = batch[["key", "shard"]].to_numpy()
            edges = np.concatenate([[0], np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1, [len(batch)]]) if len(batch) else [0]
            for a, b in zip(edges[:-1], edges[1:]):
                part = batch.iloc[a:b]
                if waiting and (part["key"].iloc[0] != waiting[-1]["key"].iloc[0] or part["shard"].iloc[0] != waiting[-1]["shard"].iloc[0]):
                    if size > shard_bytes or part["shards"].iloc[0] > 1 or waiting[-1]["shards"].iloc[0] > 1:
                        yield done(pd.concat(waiting, ignore_index=True))
                        waiting, size = [], 0
                waiting.append(part)
                size += int(part["text"].str.len().sum())
        if waiting:
            yield done(pd.concat(waiting, ignore_index=True))

    wide = keys.where(F.col("bytes") > 4 * shard_bytes).select("key", F.ceil(F.col("bytes") / shard_bytes).cast("int").alias("shards"))
    dealt = (texts.mapInArrow(lambda b: scan(b, bits), "key long, row long, start long, text binary")
             .join(wide, "key", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
             .withColumn("shard", F.pmod(F.xxhash64("row", "start"), F.col("shards")).cast("int")))
    found = written(dealt.repartition("key", "shard").sortWithinPartitions("key", "shard").mapInPandas(shards, SPANS), "repeated-spans")
    across = (found.where("names is not null").groupBy("key", "range")
              .applyInPandas(_merge(length), "row long, first long, last long"))
    return found.where("names is null").select("row", "first", "last").union(across)


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row: doc_id, the text without repeated strings (as bytes), n_bytes of the whole text, n_removed and n_spans."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    named = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(named.select("row", "text"), length, shard_bytes).groupBy("row")
             .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans")))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            spans = batch.column("spans")
            flat, ends = spans.flatten(), np.concatenate([[0], np.cumsum([len(s) if s.is_valid else 0 for s in spans])])
            first, last = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            kept, removed, runs = [], [], []
            for d in range(batch.num_rows):
                own = data[offsets[d]:offsets[d + 1]]
                a, b = first[ends[d]:ends[d + 1]], last[ends[d]:ends[d + 1]]
                if len(a):
                    upto = np.maximum.accumulate(b)
                    begins = np.flatnonzero(np.concatenate([[True], a[1:] > upto[:-1]]))
                    gone = np.zeros(len(own) + 1, np.int8)
                    gone[a[begins]] += 1
                    gone[upto[np.concatenate([begins[1:] - 1, [len(a) - 1]])]] -= 1
                    stay = own[np.cumsum(gone[:-1]) == 0]
                    runs.append(len(begins))
                else:
                    stay = own
                    runs.append(0)
                removed.append(len(own) - len(stay))
                kept.append(stay.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], schema=schema)

    return (named.join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeat_free_documents(spark, folder: str) -> DataFrame:
    """What stays of a table folder's documents without repeated strings, as a checksum."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

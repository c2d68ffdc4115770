"""Link texts whose sets of word shingles are alike, and group what is linked.

A text's set holds the 64-bit hashes of its distinct shingles. Two sets with a
Jaccard similarity of at least the threshold differ in few shingles for their
size. So each set is cut into a third more parts than it may have differences
(how many depends on its size band), and at least that third is equal in two
alike sets. Each text leaves out the parts that most others have, one fewer
than that, so that a passage in many texts brings none together. Texts that
share one of the remaining parts form a tile, with tiles that overlap joined.
Inside a tile every pair of fitting sizes is
looked at: bitmaps of the hashes bound the overlap from above by counting
bits, and what remains is decided by intersecting the sorted sets. Pairs that
are already connected through others are skipped, as only groups are asked for.

No link is lost: equal sets are folded into one before, a tile too large for a
task is compared in blocks, and there is no limit on partners.

Defined results: words are runs of anything but ASCII white space, with A-Z in
lower case. A text of fewer words than a shingle has is one shingle; without
words, or null, it has none and is linked with nothing. Rows that repeat a
doc_id are taken as separate texts whose groups are joined. Rows with a null
doc_id are linked with nothing. An empty table gives an empty result. Other
columns are ignored by ``alike_groups`` and kept by ``without_near_copies``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.llm.storage import documents
from biblioforge.llm.text_arrays import SPACED_WORD, Words, byte_column, gram_hashes, mix, slices
from biblioforge.operators.components import component_labels
from biblioforge.operators.joins import join_small
from biblioforge.session import written

#: Bytes of sets compared in one task, about; a larger tile is compared in blocks.
BLOCK_BYTES = 8 << 20
BITMAP_WORDS = 32
#: Lower bounds of the size bands.
BANDS = np.unique(np.ceil(1.5 ** np.arange(0, 60)).astype(np.int64))
BAND_BITS = 6


def shingle_set(words: np.ndarray, k: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, from the hashes of its words."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(words, min(k, len(words))) + np.uint64(min(k, len(words))))


def spare_parts(band: int, percent: int) -> tuple[int, int]:
    """How many shingles two alike sets of a band may differ in, and how many parts they have in common at least."""
    differences = 2 * (int(BANDS[band + 1]) - 1) * (100 - percent) // (100 + percent)
    return differences, 3 + differences // 3


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of a set, for its size band and, if a larger partner may be there, the next.

    The lowest ``BAND_BITS`` bits of a key are the number of its band. A part may be empty.
    """
    n, keys = len(own), []
    first = int(np.searchsorted(BANDS, n, "right")) - 1
    last = int(np.searchsorted(BANDS, n * 100 // percent, "right")) - 1
    codes = mix(own)
    for band in range(first, last + 1):
        differences, spare = spare_parts(band, percent)
        if not differences:
            continue  # only equal sets are alike at this size
        parts = differences + spare
        place = (mix(own + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        low = np.bincount(place, (codes & np.uint64(0xFFFFFFFF)).astype(np.float64), parts).astype(np.uint64)
        high = np.bincount(place, (codes >> np.uint64(32)).astype(np.float64), parts).astype(np.uint64)
        found = mix(mix(low) + high * np.uint64(3) + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append(found >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def telling_parts(parts: DataFrame, percent: int) -> DataFrame:
    """The rows (doc_id, key) of ``parts`` through which texts can find all that they are alike to.

    Two alike sets have at least so many parts of a band in common. If each
    leaves out one fewer, namely those that most texts have, one common part is
    still left. So passages that many texts share, whose parts are the most
    frequent, don't bring together texts that differ otherwise.
    """
    spare = F.array(*[F.lit(spare_parts(band, percent)[1]) for band in range(len(BANDS) - 1)])
    band = F.col("key").bitwiseAND((1 << BAND_BITS) - 1).cast("int")
    # Counted in each task first and written, so that the join can split a part that a large share of texts have.
    counts = written(parts.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"), "part-counts")
    shared = parts.join(counts, "key")
    ranked = shared.groupBy("doc_id", band.alias("band")).agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("keys"))
    kept = F.size("keys") - F.get(spare, F.col("band")) + 1
    return ranked.where(kept > 0).select("doc_id", F.explode(F.slice("keys", F.lit(1), kept)).alias("part")).select("doc_id", "part.key")


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = byte_column(batch.column("text"))
    for a, b in slices(offsets):
        words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACED_WORD)
        hashes = words.hashes()
        for d in range(b - a):
            yield a + d, shingle_set(hashes[words.bounds[d]:words.bounds[d + 1]], k)


def set_outlines(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Per row: doc_id, the size of its set, two checksums that name the set, and its part keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sum1", pa.int64()), ("sum2", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys = [], [], []

            def block(last: int) -> pa.RecordBatch:
                at = np.concatenate([[0], np.cumsum([len(x) for x in keys])]).astype(np.int32)
                both = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
                return pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(last - len(sizes), len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array(both[:, 0]), pa.array(both[:, 1]),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(keys).view(np.int64)))], schema=schema)

            for d, own in _sets(batch, k):
                sizes.append(len(own))
                sums.append((own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)))
                keys.append(part_keys(own, percent))
                if len(sizes) == 1000:
                    yield block(d + 1)
                    sizes, sums, keys = [], [], []
            if sizes:
                yield block(batch.num_rows)

    return texts.mapInArrow(scan, "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>")


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever of a tile is connected; at most one fewer than it has rows."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    m, flat, starts = len(sets), np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    # Large sets are thinned alike for the bitmaps: what one lacks in the thinned set, it lacks in the whole.
    thin = np.uint64(max(1, int(sizes.max()) * 2 // (BITMAP_WORDS * 64)))
    bits = np.zeros((m, BITMAP_WORDS), np.uint64)
    if m > 2:
        codes = mix(flat)
        kept = codes % thin == 0
        place = (codes[kept] >> np.uint64(40)) % np.uint64(BITMAP_WORDS * 64)
        np.bitwise_or.at(bits, (np.repeat(np.arange(m), sizes)[kept], (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    group, links = np.arange(m), []
    upto = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(m - 1):
        while True:
            rest = i + 1 + np.flatnonzero(group[i + 1:upto[i]] != group[i])
            if not len(rest):
                break
            need = -(-percent * (sizes[i] + sizes[rest]) // (100 + percent))  # overlap that makes two sets alike
            if m > 2:
                mine, theirs = bits[i], bits[rest]
                most = np.minimum(sizes[i] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64),
                                  sizes[rest] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64))
                rest, need = rest[most >= need], need[most >= need]
            for first in range(0, len(rest), 256):
                some = rest[first:first + 256]
                theirs = np.concatenate([flat[starts[j]:starts[j + 1]] for j in some])
                at = np.minimum(np.searchsorted(sets[i], theirs), sizes[i] - 1)
                ends = np.cumsum(sizes[some])
                same = np.add.reduceat((sets[i][at] == theirs).astype(np.int64), np.concatenate([[0], ends[:-1]]))
                for j in some[same >= need[first:first + 256]]:
                    if group[j] != group[i]:
                        links.append((int(ids[i]), int(ids[j])))
                        group[group == group[j]] = group[i]
            break
    return links


def alike_links(texts: DataFrame, tiles: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (a, b) inside the tiles; ``tiles`` has doc_id, n_shingles and tile."""
    blocks = tiles.groupBy("tile").agg(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Every two blocks of a large tile meet in one task.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, blocks - 1), b -> b <> own)")))
    placed = (tiles.join(blocks, "tile").withColumn("own", own).select("doc_id", "tile", "own", other.alias("other"))
              .select("doc_id", "tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, found in _sets(batch, k):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(d, 1), pa.array([found.tobytes()], pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> list[tuple[int, int]]:
            return tile_links(rows["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent)

        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            key = rows[["tile", "low", "high"]].to_numpy()
            ends = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1])
            found = [x for a, b in zip(ends[:-1], ends[1:]) for x in links(rows.iloc[a:b])]
            waiting = rows.iloc[ends[-1]:]
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
        if waiting is not None and len(waiting):
            yield pd.DataFrame(links(waiting), columns=["a", "b"], dtype=np.int64)

    members = tiles.select("doc_id")
    return (texts.join(members, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary")
            .join(placed, "doc_id").repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high")
            .mapInPandas(compare, "a long, b long"))


def alike_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked when ``percent`` hundredths of their united
    shingles of ``k`` words, or more, are in both.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    outlines = written(set_outlines(texts, k, percent), "set-outlines")
    named = ["n_shingles", "sum1", "sum2"]
    known = outlines.where("n_shingles > 0 and doc_id is not null")
    # Written, as a join with a stored table can be split where many texts have one set or one part.
    sets = written(known.groupBy(*named).agg(F.min("doc_id").alias("first")), "distinct-sets")

    # One text per distinct set goes on, with the parts that it shares with another. The others are
    # few in most corpora; then the long lists of keys stay where they are.
    others = written(known.select("doc_id").join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "equal-sets")
    parts = join_small(known, others, "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    telling = written(telling_parts(parts, percent), "telling-parts")
    firsts = written(telling.groupBy("key").agg(F.min("doc_id").alias("a")), "first-texts")
    touching = telling.join(firsts, "key").select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()
    tiles = written(component_labels(touching).select(F.col("node").alias("doc_id"), F.col("label").alias("tile"))
                    .join(outlines.select("doc_id", "n_shingles"), "doc_id"), "tiles")

    links = alike_links(texts, tiles, k, percent)
    copies = outlines.where("n_shingles > 0").join(sets, named).where("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = component_labels(links.union(copies))
    return (outlines.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group of linked ones, with all its columns."""
    dropped = alike_groups(docs, k, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def alike_documents(spark, folder: str) -> DataFrame:
    """Groups of a table folder's documents that share nine tenths of their three-word shingles."""
    return alike_groups(documents(spark, folder), k=3, percent=90)

"""Padding-free packing: every token once, every sequence full. All documents are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from biblioforge.llm import length_packing


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_token_has_one_place_and_nothing_is_padded(spark, capacity):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(2)
    odd = [None, "", " ", "a  b", "a \n b\t", "x" * 9000, "\n\n", "it's <|endoftext|> here", "naïve façade 12,5 €", "same", "same"]
    texts = odd + [" ".join(rng.choices(["the", "of", "Öl", "data,", "x1"], k=rng.choice([3, 40, 700]))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, length int")
    got = length_packing.pack(rows.repartition(4), path, capacity).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert set(pieces["doc_tokens"]) == {len(ids)} and pieces["length"].sum() == len(ids)
        at = 0
        for piece in pieces.itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
    assert set(got["doc_id"]) == set(range(len(texts)))
    sizes = []
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *np.cumsum(pieces["length"])[:-1]]
        sizes.append(pieces["length"].sum())
    short = sorted(s for s in sizes if s != capacity)
    assert len(set(short)) == len(short) and all(s < capacity and s & s - 1 == 0 for s in short)


def test_runs_do_not_grow_with_the_corpus():
    counts = np.bincount(np.random.default_rng(1).integers(1, 2049, 50_000), minlength=2049)
    few, many = (length_packing.shortest_pack_first(counts * k, 2048) for k in (1, 10 ** 6))
    assert len(many) < 1.2 * len(few)
    assert sum((high - low) * size for _, low, high, _, size, *_ in many) == (counts * np.arange(2049)).sum() * 10 ** 6


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert length_packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0

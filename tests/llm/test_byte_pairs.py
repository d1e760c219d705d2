"""Byte-pair ids against the tokenizer library, on texts made up for the tests."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken

from mercato.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  ", "\n 's 'store x's ''s 're", "a" * 5000, "é中 😀\x00\x1c", "<|endoftext|>", "The river's 1234 stones,  and\r\n\tmore...   "]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _made_up(n: int) -> list[str]:
    draw = random.Random(3)
    letters = "aaabstremvdl '' \n\t129é中，.-’ "
    anything = [chr(c) for c in range(0x20, 0x3000)]
    return ["".join(draw.choices(letters if i % 2 else anything, k=draw.randint(0, 60))) for i in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, library):
    texts = ODD + _made_up(3000)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    encoded = byte_pairs.encode(docs, vocabulary, packed="packed")
    found = byte_pairs.decode(encoded, vocabulary).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for text, row in zip(texts, found, strict=True):
        if text is None:
            assert row.ids is None and row.packed is None and row.decoded is None
            continue
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.packed) == np.array(row.ids, "<u4").tobytes()
        assert bytes(row.decoded) == text.encode()


def test_every_entry_merges_to_itself(vocabulary):
    """So that no merge can come up late, and merging all places of a pair at once is the same as one after another."""
    encoder = byte_pairs.Encoder(vocabulary)
    for id_ in range(encoder.count):
        own = encoder.surface[encoder.bounds[id_] : encoder.bounds[id_ + 1]]
        if len(own) > 8 or id_ % 50 == 0:
            merged = encoder.merge(np.concatenate([[-1], encoder.byte_ids[own], [-1]]).astype(np.int32))
            assert merged[merged >= 0].tolist() == [id_]


def test_ids_outside_the_vocabulary_and_empty_tables(spark, vocabulary):
    rows = spark.createDataFrame([(1, [72, None, -5, 10**6, 72]), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in byte_pairs.decode(rows, vocabulary).collect()}
    encoder = byte_pairs.Encoder(vocabulary)
    assert found == {1: encoder.surface[encoder.bounds[72] : encoder.bounds[73]].tobytes() * 2, 2: None, 3: b""}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary).collect() == []

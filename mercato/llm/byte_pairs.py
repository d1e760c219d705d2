"""Byte-level byte-pair ids of whole texts, and texts from ids.

Texts are cut into the stretches that the vocabulary's split pattern matches.  The different stretches of many documents
are encoded together: an inverted index lists, for every pair of neighbouring symbols that can merge, where it stands.
Merges are applied in the order of their ranks, each to all its places at once, and only the pairs beside a new symbol
are looked up again.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercato.llm import textbytes

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Text whose stretches are encoded together, and text that is cut at once; one longer document is still taken whole.
_TEXT_BYTES = 4 << 20
_CUT_BYTES = 1 << 20
#: Ids decoded together.
_DECODED_IDS = 1 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: What an apostrophe at the start of a stretch takes with it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """The ranks file's content, and the kind of every character (letter, number, white space or other)."""

    ranks: bytes
    kinds: bytes


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The ranks file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    Which characters are letters and numbers depends on the version of Unicode.  The installed tokenizer library is asked,
    so that texts split as it splits them.
    """
    import tiktoken

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = f.read()
    single = {bytes([i]): i for i in range(256)}
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        matcher = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(matcher.encode_ordinary(characters)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return Vocabulary(ranks, kinds.tobytes())


class _Pairs:
    """For a symbol on one side of a pair: the symbols on the other side, in order, and what they merge to."""

    def __init__(self, own: np.ndarray, other: np.ndarray, merged: np.ndarray, count: int) -> None:
        order = np.lexsort((other, own))
        self.other, self.merged = other[order], merged[order]
        self.first = np.searchsorted(own[order], np.arange(count + 1)).tolist()

    def merge(self, own: int, others: np.ndarray) -> np.ndarray:
        """What ``own`` merges to with each of ``others``; -1 where it doesn't."""
        first, last = self.first[own], self.first[own + 1]
        if first == last:
            return np.full(len(others), -1, np.int32)
        known = self.other[first:last]
        at = np.minimum(np.searchsorted(known, others), last - first - 1)
        return np.where(known[at] == others, self.merged[first:last][at], np.int32(-1))


class Encoder:
    """A vocabulary's merges, and the encoding of many stretches of text at once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        lines = map(bytes.split, vocabulary.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.count = max(ranks.values()) + 1
        splits = [(a, b, rank) for token, rank in ranks.items() for cut in range(1, len(token)) if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None]
        left, right, merged = np.array(splits, np.int32).reshape(-1, 3).T
        self.after, self.before = _Pairs(left, right, merged, self.count), _Pairs(right, left, merged, self.count)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.byte_of = np.full(self.count + 1, 256)  # 256, also for -1: no single byte
        self.byte_of[self.byte_ids] = np.arange(256)
        self.first_merges = np.full((257, 257), -1, np.int32)
        for i, symbol in enumerate(self.byte_ids.tolist()):
            self.first_merges[i, :256] = self.after.merge(symbol, self.byte_ids)
        self.kinds = np.frombuffer(vocabulary.kinds, np.uint8)

        tokens = [b""] * self.count
        for token, rank in ranks.items():
            tokens[rank] = token
        self.surface = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the stretches of flat UTF-8 text start, which has rows at ``bounds``.

        Letters, numbers and other characters each make a stretch as long as they last, with one blank before them.  Of
        white space before something else, the last character stands apart.  An apostrophe takes a short ending with it.
        """
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.kinds[points]
        row = np.zeros(len(points) + 1, bool)
        row[np.searchsorted(places, bounds)] = True
        row = row[:-1]
        start = row.copy()
        start[1:] |= kinds[1:] != kinds[:-1]
        space = kinds == _SPACE
        joins = start & ~space & ~row
        joins[1:] &= points[:-1] == 0x20
        last_space = np.flatnonzero(start[1:] & ~row[1:] & space[:-1])
        start[joins] = False
        start[last_space] = True

        quotes = np.flatnonzero(start & (points == ord("'")))
        ends_of_rows = np.append(np.flatnonzero(row), len(points))
        room = ends_of_rows[np.searchsorted(ends_of_rows, quotes, "right")] - quotes
        points = np.append(points, [0, 0])
        for ending in _ENDINGS:
            matches = room > len(ending)
            for i, letter in enumerate(ending, 1):
                matches &= points[quotes + i] == ord(letter)
            found = quotes[matches]
            start[found + 1] = False
            behind = found + 1 + len(ending)
            start[behind[behind < len(start)]] = True
        return places[start]

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges to ``symbols`` of single bytes, where -1 stands between stretches and at both ends; merged-away places hold -2."""
        symbols = symbols.copy()
        size = len(symbols)
        following, previous = np.arange(1, size + 1), np.arange(-1, size - 1)
        pairs = np.full(size, -1, np.int32)  # what the symbol at a place merges to with the next
        index: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def note(places: np.ndarray, merged: np.ndarray) -> None:
            pairs[places] = merged
            can = merged >= 0
            places, merged = places[can], merged[can]
            if not len(places):
                return
            order = np.argsort(merged, kind="stable")
            places, merged = places[order], merged[order]
            cuts = (np.flatnonzero(merged[1:] != merged[:-1]) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True):
                rank = int(merged[a])
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heapq.heappush(ranks, rank)

        byte = self.byte_of[symbols]
        note(np.arange(size - 1), self.first_merges[byte[:-1], byte[1:]])
        while ranks:
            rank = heapq.heappop(ranks)
            found = index.pop(rank)
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            places = places[pairs[places] == rank]
            if len(places) > 1 and (overlap := places[1:] == following[places[:-1]]).any():
                places = places[_every_other(overlap)]
            if not len(places):
                continue
            gone = following[places]
            behind = following[gone]
            symbols[places], symbols[gone], pairs[gone] = rank, -2, -1
            following[places], previous[behind] = behind, places
            before = previous[places]
            note(np.concatenate([places, before]), np.concatenate([self.after.merge(rank, symbols[behind]), self.before.merge(rank, symbols[before])]))
        return symbols

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rows of flat text, and where each row's ids start."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        starts, hashes, row = [], [], 0
        while row < len(bounds) - 1:  # the arrays that cutting takes are many times the text's size
            last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _CUT_BYTES, "right")) - 1)
            part = data[bounds[row] : bounds[last]]
            found = self.stretches(part, bounds[row : last + 1] - bounds[row]) if len(part) else np.zeros(0, np.int64)
            starts.append(found + bounds[row])
            hashes.append(textbytes.span_hashes(part, found, np.append(found[1:], len(part))[: len(found)]))
            row = last
        starts = np.concatenate(starts)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(np.concatenate(hashes))
        del hashes
        example = np.zeros(len(distinct), np.int64)
        example[codes] = np.arange(len(codes))
        begins, sizes = starts[example], ends[example] - starts[example]
        borders = np.concatenate([[0], np.cumsum(sizes + 1)])
        symbols = np.full(borders[-1] + 1, -1, np.int32)
        inside = np.ones(len(symbols), bool)
        inside[borders] = False
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins, sizes)
        symbols[inside] = self.byte_ids[data[at]]

        symbols = self.merge(symbols)
        left = symbols >= 0
        before = np.concatenate([[0], np.cumsum(left)])[borders]
        ids, first, counts = symbols[left], before[:-1][codes], np.diff(before)[codes]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(total[-1]) - np.repeat(total[:-1] - first, counts)
        return ids[at], total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and where those of each id start; ids outside the vocabulary stand for none."""
        ids = np.where((ids >= 0) & (ids < self.count), ids, self.count)
        sizes = np.append(np.diff(self.bounds), 0)[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(total[-1]) - np.repeat(total[:-1] - self.bounds[ids], sizes)
        return self.surface[at], total


def _every_other(overlap: np.ndarray) -> np.ndarray:
    """Of places that overlap the one before them, those that stay when the leftmost of each run merges first."""
    at = np.arange(len(overlap) + 1)
    begins = np.maximum.accumulate(np.where(np.concatenate([[True], ~overlap]), at, 0))
    return (at - begins) % 2 == 0


@functools.lru_cache(1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def _binary(data: np.ndarray, bounds: np.ndarray, missing: pa.Array) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int32))
    known = pa.array(~missing.to_numpy(zero_copy_only=False))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [known.buffers()[1], offsets, pa.py_buffer(np.ascontiguousarray(data))])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", packed: str | None = None) -> DataFrame:
    """``docs`` with the ids of the whole ``text`` in column ``ids`` (replaced if it exists).

    ``packed`` names a further column that holds them as little-endian 32-bit numbers, as training files do.  Null texts
    have null ids and empty texts none.  Nothing in a text counts as a special token.
    """
    added = [ids, *([packed] if packed else [])]
    other = [c for c in docs.columns if c not in added]
    sent = docs.select(*other, docs[text].alias("__text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for first, last, data, bounds in textbytes.chunks(batch.column("__text"), _TEXT_BYTES):
                rows = batch.slice(first, last - first)
                missing = rows.column("__text").is_null()
                flat, at = encoder.encode(data, bounds)
                columns = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat, pa.int32()), mask=missing)]
                if packed:
                    columns.append(_binary(flat.astype("<u4").view(np.uint8), at * 4, missing))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in other], *columns], [*other, *added])

    schema = T.StructType(docs.select(*other).schema.fields).add(ids, T.ArrayType(T.IntegerType()))
    return sent.mapInArrow(apply, schema.add(packed, T.BinaryType()) if packed else schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes of the ``ids`` in column ``decoded`` (replaced if it exists).

    Null ids have null bytes.  Null elements and numbers outside the vocabulary stand for nothing.
    """
    other = [c for c in encoded.columns if c != decoded]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            sizes = np.nan_to_num(batch.column(ids).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            total = np.concatenate([[0], np.cumsum(sizes)])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(total, total[first] + _DECODED_IDS, "right")) - 1)
                rows = batch.slice(first, last - first)
                column = rows.column(ids)
                data, at = encoder.decode(column.flatten().fill_null(-1).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in other], _binary(data, at[total[first : last + 1] - total[first]], column.is_null())], [*other, decoded])
                first = last

    return encoded.select(*other).mapInArrow(apply, T.StructType(encoded.select(*other).schema.fields).add(decoded, T.BinaryType()))

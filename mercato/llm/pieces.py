"""SentencePiece ids of whole texts, and texts from ids.

A text splits into stretches of blanks and what follows them; no piece reaches over such a border.  The distinct
stretches of a batch are encoded together.  A suffix array over their concatenated text gives every piece's occurrences
by binary search.  These edges are sorted by where they end, and a pass from left to right keeps, for each position, the
one piece that byte-pair merging would end there.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm import textbytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

#: Text encoded at once, distinct text in one suffix array, rows decoded at once, and how many pairs of pieces and how
#: many stretches a Python worker remembers from earlier batches.
_TEXT_BYTES = 1 << 20
_INDEX_CHARS = 1 << 18
_DECODED_ROWS = 512
_PAIRS = 500_000
_STRETCHES = 1_000_000
_START = -1


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class Pieces:
    """A byte-pair model's pieces, and what decides whether two of them can stand side by side."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto()
        parsed.ParseFromString(model)
        spec, kinds = parsed.normalizer_spec, proto.ModelProto.SentencePiece
        if parsed.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only byte-pair models that leave the text as it is are supported")
        self.texts = [p.piece for p in parsed.pieces]
        usable = [i for i, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL]
        if any(SPACE in t[1:] and t.strip(SPACE) for t in map(self.texts.__getitem__, usable)):
            raise ValueError("pieces that hold a blank after other characters are not supported")
        # Pieces of several blanks share one score below all others, so they merge last, the leftmost first.
        runs = {len(p.piece): (i, p.score) for i, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL and not p.piece.strip(SPACE)}
        if len({s for n, (_, s) in runs.items() if n > 1}) > 1:
            raise ValueError("pieces of several blanks must have one score")
        self.blanks = {n: i for n, (i, _) in runs.items()}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(parsed.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(parsed.pieces) if p.type == kinds.UNKNOWN)
        self.ids = {self.texts[i]: i for i in usable}
        self.count = len(self.texts)

        self.rank = [-1] * self.count  # in the order of merging; single characters are there from the start
        best_first = sorted(usable, key=lambda i: (-parsed.pieces[i].score, len(self.texts[i]), i))
        for r, i in enumerate(best_first):
            if len(self.texts[i]) > 1:
                self.rank[i] = r
        self.merged: dict[int, int] = {}
        for i in best_first:
            text = self.texts[i]
            for cut in range(1, len(text)):
                a, b = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if a is not None and b is not None:
                    self.merged[a * self.count + b] = i
        self.parts: dict[int, tuple[int, int]] = {}
        for i in best_first:
            if len(self.texts[i]) > 1:
                self._last_merge(i)
        self.pairs: dict[int, bool] = {}
        self.forget()

        letters = sorted({c for t in self.ids for c in t})
        self.letter_codes = np.zeros(0x110000, np.uint16)
        self.letter_codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.longest = max(map(len, self.ids))
        usable = [i for i in usable if len(self.texts[i]) == 1 or self.texts[i].strip(SPACE)]
        self.usable = np.array(usable)
        self.lengths = np.array([len(t) for t in self.texts])
        self.matrix = np.zeros((len(usable), self.longest), np.uint16)
        for row, i in enumerate(usable):
            self.matrix[row, : self.lengths[i]] = self.letter_codes[[ord(c) for c in self.texts[i]]]

        surface = [t.replace(SPACE, " ").encode() if t in self.ids else b"" for t in self.texts]
        surface[self.unknown] = parsed.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            surface[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_bounds = np.concatenate([[0], np.cumsum([len(s) for s in surface])])

    def _last_merge(self, piece: int) -> None:
        """Merge the piece's own characters in order, and note the two parts that are left before the last merge."""
        parts = [self.ids.get(c, -1) for c in self.texts[piece]]
        while len(parts) > 2:
            found = [(self.rank[m], at) for at in range(len(parts) - 1) if parts[at] >= 0 <= parts[at + 1] and (m := self.merged.get(parts[at] * self.count + parts[at + 1])) is not None]
            if not found:
                return
            at = min(found)[1]
            parts[at : at + 2] = [self.merged[parts[at] * self.count + parts[at + 1]]]
        if min(parts) >= 0:
            self.parts[piece] = (parts[0], parts[1])

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between two pieces that follow each other.

        Both pieces' merges are undone, the latest first.  Before each, the two symbols at the border could have merged
        instead, if that merge comes earlier; of equal merges, the one further left comes first.
        """
        rank, parts, count, limit = self.rank, self.parts, self.count, 1 << 60
        while True:
            across = self.merged.get(left * count + right)
            if across is not None and rank[across] < limit:
                return False
            if rank[left] > rank[right] and left in parts:
                limit, left = rank[left], parts[left][1]
            elif right in parts:
                limit, right = rank[right] + 1, parts[right][0]
            elif left in parts:
                limit, left = rank[left], parts[left][1]
            else:
                return True

    def blank_run(self, count: int) -> list[int]:
        """The pieces of so many blanks: of all neighbours that can merge, the leftmost do."""
        sizes = [1]
        for _ in range(count - 1):
            if sizes[-1] + 1 in self.blanks:
                sizes[-1] += 1
            else:
                sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.blanks:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.blanks[n] for n in sizes]

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of pieces in ``text``: where each ends and which it is, by end, the longest first."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.letter_codes[points]
        present = np.unique(codes)
        present = present[present > 0]
        narrow = np.zeros(int(self.letter_codes.max()) + 1, np.uint16)
        narrow[present] = np.arange(1, len(present) + 1)
        wide = len(present) > 254
        unit, width = (">u2" if wide else "u1"), -(-self.longest // 8) * 8
        padded = np.zeros(len(codes) + width, unit)
        padded[: len(codes)] = narrow[codes]
        size = padded.itemsize * width
        keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, width)[: len(codes)])
        order = np.lexsort(keys.view(">u8").astype("u8").T[::-1])
        keys = keys.view(f"S{size}").ravel()[order]

        found = narrow[self.matrix]
        rows = np.flatnonzero(((found > 0) == (self.matrix > 0)).all(1))
        low = np.zeros((len(rows), width), unit)
        low[:, : self.longest] = found[rows]
        high = low.copy()
        high[:, : self.longest][found[rows] == 0] = 0xFFFF if wide else 0xFF
        high[:, self.longest :] = 0xFFFF if wide else 0xFF
        first = np.searchsorted(keys, low.view(f"S{size}").ravel(), "left")
        times = np.searchsorted(keys, high.view(f"S{size}").ravel(), "right") - first
        pieces = np.repeat(self.usable[rows], times)
        at = np.arange(len(pieces)) - np.repeat(np.cumsum(times) - times - first, times)
        ends = order[at] + self.lengths[pieces]
        by_end = np.argsort(ends * 64 - np.minimum(self.lengths[pieces], 63))
        return ends[by_end], pieces[by_end]

    def encode_stretches(self, stretches: list[str]) -> Iterator[list[int]]:
        """The ids of each stretch, which has ``SPACE`` for blanks."""
        text = "\0".join(stretches)
        ends, pieces = self.edges(text)
        first = np.searchsorted(ends, np.arange(len(text) + 2)).tolist()
        pieces, lengths, count, pairs = pieces.tolist(), self.lengths.tolist(), self.count, self.pairs
        last, begin = [_START] * (len(text) + 1), 0
        for stretch in stretches:
            end = begin + len(stretch)
            blanks = len(stretch) - len(stretch.lstrip(SPACE))
            begin += max(0, blanks - 1)  # only the last blank can merge with what follows
            for at in range(begin + 1, end + 1):
                for k in range(first[at], first[at + 1]):
                    piece = pieces[k]
                    before = last[at - lengths[piece]]
                    if before < 0:
                        last[at] = piece
                        break
                    key = before * count + piece
                    fits = pairs.get(key)
                    if fits is None:
                        if len(pairs) >= _PAIRS:
                            pairs.clear()
                        fits = pairs[key] = self.apart(before, piece)
                    if fits:
                        last[at] = piece
                        break
            ids: list[int] = []
            at = end
            while at > begin:
                piece = last[at]
                if piece >= 0:
                    ids.append(piece)
                    at -= lengths[piece]
                else:  # no piece has this character
                    at -= 1
                    ids += [self.byte_ids.get(b, self.unknown) for b in reversed(text[at].encode("utf-8", "surrogatepass"))] if self.byte_ids else [self.unknown]
            if blanks > 1:
                if ids[-1] == self.blanks[1]:
                    ids.pop()
                else:
                    blanks -= 1
                ids += reversed(self.blank_run(blanks))
            ids.reverse()
            yield ids
            begin = end + 1

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rows of flat text that begin with a blank, and where each row's ids start."""
        blank = data == 0x20
        edge = blank.copy()
        edge[1:] &= ~blank[:-1]
        edge[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(textbytes.span_hashes(data, starts, ends))
        example = np.zeros(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.known) + len(distinct) > _STRETCHES:
            self.forget()
        new = self._places(distinct) < 0
        self._learn(distinct[new], data.tobytes(), starts[example[new]], ends[example[new]])

        places = self._places(distinct)
        begins, sizes = self.begins[places][codes], self.sizes[places][codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(total[-1]) - np.repeat(total[:-1] - begins, sizes)
        return self.flat[at], total[np.searchsorted(starts, bounds)]

    def forget(self) -> None:
        """Drop the stretches that are remembered: their hashes in order, and where their ids lie in ``flat``."""
        self.known, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)

    def _learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new stretches, as many at once as fit one suffix array."""
        flat, counts, group, size = [self.flat], [], [], 0
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            group.append(raw[a:b].decode().replace(" ", SPACE))
            size += b - a + 1
            if size >= _INDEX_CHARS or i == len(starts) - 1:
                found = list(self.encode_stretches(group))
                counts += map(len, found)
                flat.append(np.array([x for ids in found for x in ids], np.int32))
                group, size = [], 0
        sizes = np.array(counts, np.int64)
        hashes = np.concatenate([self.known, hashes])
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.begins = np.concatenate([self.begins, len(self.flat) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.flat = np.concatenate(flat)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of flat ids, without the blank that encoding puts first; other than the model's ids are unknown."""
        ids = np.where((ids >= 0) & (ids < self.count), ids, self.unknown)
        sizes = np.diff(self.surface_bounds)[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(total[-1]) - np.repeat(total[:-1] - self.surface_bounds[ids], sizes)
        raw, bounds = self.surface[at].tobytes(), total[bounds].tolist()
        return [raw[a + (raw[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@functools.lru_cache(2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of the whole ``text`` in column ``ids`` (replaced if it exists).

    ``decoded`` names a further column with the text that the ids decode to.  Null texts have null ids and empty texts
    none.  The character that stands for blanks in pieces counts as a blank.
    """
    added = [ids, *([decoded] if decoded else [])]
    other = [c for c in docs.columns if c not in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for first, last, data, bounds in textbytes.chunks(batch.column("__text"), _TEXT_BYTES):
                rows = batch.slice(first, last - first)
                flat, at = pieces.encode(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat, pa.int32()), mask=rows.column("__text").is_null())
                columns = [lists]
                if decoded:
                    missing = rows.column("__text").is_null().to_numpy(zero_copy_only=False)
                    columns.append(pa.array(pieces.decode(flat, at), pa.string(), mask=missing))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in other], *columns], [*other, *added])

    plain = F.replace(F.col(text), F.lit(SPACE), F.lit(" "))
    ready = docs.select(*other, F.when(F.length(text) > 0, F.concat(F.lit(" "), plain)).otherwise(F.col(text)).alias("__text"))
    schema = _with(docs.select(*other), ids, T.ArrayType(T.IntegerType()))
    return ready.mapInArrow(apply, schema.add(decoded, T.StringType()) if decoded else schema)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the ``ids`` in column ``text`` (replaced if it exists); null ids have null text."""
    other = [c for c in encoded.columns if c != text]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            lists = batch.column(ids)
            for at in range(0, len(lists), _DECODED_ROWS):
                rows = batch.slice(at, _DECODED_ROWS)
                part = rows.column(ids)
                sizes = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                texts = pieces.decode(part.flatten().fill_null(-1).to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
                column = pa.array(texts, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in other], column], [*other, text])

    return encoded.select(*other).mapInArrow(apply, _with(encoded.select(*other), text, T.StringType()))


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType(df.schema.fields).add(name, kind)

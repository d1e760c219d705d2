"""Repeated passages across documents, found with a sparse suffix array.

Of all suffixes of a text, only those are kept that start at a minimiser: the position with the smallest hash of a few
words within a stretch.  The choice depends on the words alone, so two copies of a passage keep suffixes at the same
words.  A kept suffix is known by the words that any long enough match still has in common from there; only suffixes
that have an equal neighbour go on.  Their matches are extended to the left and right by comparing passages that start
a few words apart around the suffix, and overlapping matches become one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm import textbytes
from mercato.llm.tables import written

#: Words of the shortest passage that is always found, of the seeds that choose a minimiser, and seeds in a stretch.
PASSAGE_WORDS = 50
SEED_WORDS = 5
STRETCH = 21
#: Words between the starts of the passages that are compared around a suffix.
STEP = 5
COMPARED_WORDS = PASSAGE_WORDS - STEP + 1
SUFFIX_WORDS = PASSAGE_WORDS - STRETCH + 1


def minimisers(hashes: np.ndarray, seed: int = SEED_WORDS, stretch: int = STRETCH) -> np.ndarray:
    """Positions of the smallest seed hash of any ``stretch`` positions in a row; of equal ones, the first."""
    seeds = textbytes.shingle_hashes(hashes, seed)
    n = len(seeds) - stretch + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at, reach = seeds.copy(), np.arange(len(seeds)), 1
    while reach < stretch:  # the smallest of twice as many positions at a time; the last two ranges may overlap
        shift = min(reach, stretch - reach)
        other, other_at = best[shift:], at[shift:]
        best, at = best[: len(other)], at[: len(other)]
        later = other < best
        best, at, reach = np.where(later, other, best), np.where(later, other_at, at), reach + shift
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def _spans(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and powers by which ``_named`` gives equal words in a row equal names, from any position."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * textbytes.powers(len(hashes)), out=sums[1:])
    return sums, textbytes.inverse_powers(len(hashes) + 1)


def _named(spans: tuple[np.ndarray, np.ndarray], at: np.ndarray, size: int) -> np.ndarray:
    sums, inverse = spans
    return textbytes.mixed((sums[at + size] - sums[at]) * inverse[at]).view(np.int64)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]]:
    """For each document with a passage: its row, word hashes, their running sums, kept suffixes and their names."""
    for first, _, data, bounds in textbytes.chunks(batch.column("text")):
        starts, ends, rows = textbytes.words(data, bounds)
        hashes = textbytes.span_hashes(data, starts, ends)
        for i in np.flatnonzero(np.diff(rows) >= PASSAGE_WORDS):
            own = hashes[rows[i] : rows[i + 1]]
            at = minimisers(own)
            at = at[at + SUFFIX_WORDS <= len(own)]
            spans = _spans(own)
            yield first + int(i), own, spans, at, _named(spans, at, SUFFIX_WORDS)


def _full_passages(spans: tuple[np.ndarray, np.ndarray], words: int, begin: np.ndarray) -> np.ndarray:
    """The passages of full length around the compared words: 12 bits of the name of each, by its words to the left; 0 where the text ends."""
    out = np.zeros(len(begin), np.int64)
    for left in range(STEP):
        inside = np.flatnonzero((begin >= left) & (begin - left + PASSAGE_WORDS <= words))
        names = _named(spans, begin[inside] - left, PASSAGE_WORDS)
        out[inside] |= (names.view(np.uint64) % np.uint64(4095) + np.uint64(1)).astype(np.int64) << (12 * left)
    return out


def _extended(passages: DataFrame) -> DataFrame:
    """How far the compared words repeat to either side, for each different surrounding of theirs.

    Returns ``name``, ``full``, ``most`` and ``least`` (of the passages of full length that are found elsewhere too: the most
    and the fewest words to the left of the compared ones), and ``first_doc_id``.
    """
    around = written(passages.groupBy("name", "full").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc_id")), "surroundings")
    code = [F.shiftright("full", 12 * left).bitwiseAND(4095) for left in range(STEP)]
    lefts = [F.when(c > 0, F.lit(left)) for left, c in enumerate(code)]
    kinds = around.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1").select("name")
    # Where all surroundings are the same, all of the passages around repeat or none does.
    same = around.where("n > 1").join(kinds, "name", "left_anti").select("name", "full", F.greatest(*lefts).alias("most"), F.least(*lefts).alias("least"), "first_doc_id")
    sides = F.explode(F.array(*[F.when(c > 0, F.struct(F.lit(left).alias("left"), c.alias("code"))) for left, c in enumerate(code)]))
    mixed = written(around.join(kinds, "name", "left_semi"), "mixed-surroundings").withColumn("side", sides).where("side IS NOT NULL")
    again = mixed.groupBy("name", "side").agg(F.sum("n").alias("times"), F.min("first_doc_id").alias("first")).where("times > 1")
    parts = mixed.drop("first_doc_id").join(again, ["name", "side"]).groupBy("name", "full").agg(
        F.max("side.left").alias("most"), F.min("side.left").alias("least"), F.min("first").alias("first_doc_id")
    )
    return same.where("most IS NOT NULL").unionByName(parts)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that occur more than once, in other documents or in the same one.

    Returns ``doc_id``, ``start`` and ``end`` (word numbers from 0, the end not included), ``words`` and ``first_doc_id``,
    the smallest id that has a part of the passage; a document whose span begins there first has its own id.  The
    spans hold exactly the words of passages of ``PASSAGE_WORDS`` words that repeat word for word; passages that overlap or
    touch make one span.  Shorter repeats are not reported, also where several of them overlap.  Blanks and line breaks between words don't matter;
    case and punctuation do.  Null and short texts have no passages.  Rows that repeat an id count as one document if
    their texts are equal; columns other than ``doc_id`` and ``text`` are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, names) for i, _, _, _, names in _documents(batch)]
            if found:
                rows = np.repeat([i for i, _ in found], [len(names) for _, names in found])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate([n for _, n in found]))], ["doc_id", "name"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, bounds = batch.column("names").flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.column("names").value_lengths().to_numpy())])
            rows, starts, names, full = [], [], [], []
            for i, words, spans, at, own in _documents(batch):
                at = at[np.isin(own, wanted[bounds[i] : bounds[i + 1]])]
                # A passage that holds a kept suffix starts up to a stretch before it.
                begin = np.unique(at[:, None] - np.arange(0, STRETCH + STEP - 1, STEP))
                begin = begin[(begin >= 0) & (begin + COMPARED_WORDS <= len(words))]
                rows.append(np.full(len(begin), i))
                starts.append(begin)
                names.append(_named(spans, begin, COMPARED_WORDS))
                full.append(_full_passages(spans, len(words), begin))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(names)), pa.array(np.concatenate(full))],
                    ["doc_id", "start", "name", "full"],
                )

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    kept = written(texts.mapInArrow(suffixes, f"doc_id {doc_id}, name bigint"), "suffixes")
    shared = kept.groupBy("name").count().where("count > 1").select("name")
    wanted = kept.join(shared, "name", "left_semi").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    passages = written(
        texts.join(wanted.hint("merge"), "doc_id").mapInArrow(compared, f"doc_id {doc_id}, start int, name bigint, full bigint"), "passages"
    )
    found = written(_extended(passages), "extended")
    places = (
        passages.join(found, ["name", "full"])
        .select("doc_id", (F.col("start") - F.col("most")).alias("start"), (F.col("start") - F.col("least") + PASSAGE_WORDS).alias("end"), "first_doc_id")
    )
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    furthest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        places.withColumn("new", F.coalesce(F.col("start") > furthest, F.lit(True)))
        .withColumn("span", F.sum(F.col("new").cast("int")).over(in_order))
        .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("words"), "first_doc_id")
    )

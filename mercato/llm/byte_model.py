"""Language-model scores by partial matching of byte contexts.

The model is a trie of byte contexts up to ``ORDER`` long, with the counts of what follows them in the learning texts.  A
byte that has followed the whole context gets its share there.  Else the score pays for an escape, which is as likely as
the context has had different successors, and goes on with the next shorter context, where successors that the longer
one has already ruled out no longer count.

Texts are dealt into blocks of bounded size.  Each block lists its different byte strings and words once; they are
counted over all blocks, scored, and sent back to the blocks that have them.  So no task needs the whole model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import textbytes
from mercato.llm.tables import written

#: Bytes of the longest context (at most 6), text in a block and of that scored at once, and what is added to every word's count in the word model.
ORDER = 5
BLOCK_BYTES = 48 << 20
SCORED_BYTES = 1 << 18
_LISTED_KEYS = 1 << 18
ADDED = 0.1

#: The symbol after a text, and what stands before it: a byte that UTF-8 never has.
END = 0xFF


def symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words with a blank between them and ``END`` after the last, and where each text starts."""
    empty = np.flatnonzero(np.diff(rows) == 0)
    starts, ends = np.insert(starts, rows[empty], 0), np.insert(ends, rows[empty], 0)
    rows = rows + np.searchsorted(empty, np.arange(len(rows)))
    sizes = ends - starts + 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(total[-1]) - np.repeat(total[:-1] - starts, sizes)
    out = np.append(data, np.uint8(0))[np.minimum(at, len(data))]
    out[total[1:] - 1] = 0x20
    out[total[rows[1:]] - 1] = END
    return out, total[rows[:-1]]


def strings(text: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Every symbol with the ``order`` symbols before it, as one number; the symbol itself is the lowest byte."""
    out = text.astype(np.int64)
    for back in range(1, order + 1):
        before = np.concatenate([np.full(min(back, len(text)), END, np.uint8), text[:-back]])
        first = (starts[:, None] + np.arange(back)).ravel()
        before[first[first < len(text)]] = END
        out |= before.astype(np.int64) << (8 * back)
    return out


def _parts(column: pa.ChunkedArray, order: int, limit: int = textbytes.CHUNK_BYTES):
    """Texts in groups of ``limit`` bytes: their rows, word hashes with row bounds, and symbol strings with row starts."""
    before = 0
    for chunk in column.chunks:  # joined, they would take the block's size again
        for first, last, data, bounds in textbytes.chunks(chunk, limit):
            data = textbytes.LOWER[data]
            starts, ends, rows = textbytes.words(data, bounds)
            text, begins = symbols(data, starts, ends, rows)
            yield slice(before + first, before + last), textbytes.span_hashes(data, starts, ends).view(np.int64), rows, strings(text, begins, order), begins
        before += len(chunk)


class _Counts:
    """How often each key counts; few keys are held beyond the different ones."""

    def __init__(self) -> None:
        self.parts, self.size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def add(self, keys: np.ndarray, learn: np.ndarray) -> None:
        codes, found = pd.factorize(keys)
        self.parts.append((found, np.bincount(codes, learn, len(found)).astype(np.int64)))
        self.size += len(found)
        if self.size > max(_LISTED_KEYS, len(self.parts[0][0])):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts, self.size = [], 0
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.parts.append((keys[first], np.add.reduceat(n, first) if len(first) else n))
        return self.parts[0]


def _looked_up(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The values of ``keys``, all of which are known; each different one is searched for once."""
    codes, found = pd.factorize(keys)
    return known[1][np.searchsorted(known[0], found)][codes]


def _sums(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])


def string_scores(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``key`` and ``value``, the log10 probability of each string's last byte after the others.

    ``counts`` has every string once (``key``) with its count ``n`` in the learning texts, 0 if it is new there.
    """
    known = [written(counts.where("n > 0").select("key", "n"), "strings")]
    for k in range(order - 1, -1, -1):
        known.append(written(known[-1].groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")), "strings"))
    known.reverse()  # known[k]: after k bytes

    def contexts(k: int) -> DataFrame:
        """All contexts of ``k`` bytes: total, different successors, and the total that these have one byte shorter."""
        after = known[k].withColumn("context", F.shiftright("key", 8))
        if k == 0:
            after = after.withColumn("shorter", F.lit(0))
        else:
            less = known[k - 1].select(F.col("key").alias("k"), F.col("n").alias("shorter"))
            after = after.join(_small(less, k - 1), F.col("key").bitwiseAND((1 << 8 * k) - 1) == F.col("k"))
        return after.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("shorter").alias("shorter"))

    def _small(df: DataFrame, k: int) -> DataFrame:
        return F.broadcast(df) if k <= 1 else df  # at most 65,536 rows

    whole = counts.where("n > 0").withColumn("context", F.shiftright("key", 8)).join(contexts(order), "context")
    seen = whole.select("key", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("value"))

    # Strings that are new: the sum of escapes so far, and what the longer context has ruled out.
    left = counts.where("n = 0").select("key", F.lit(0.0).alias("value"), F.lit(0).cast("long").alias("out"), F.lit(0).cast("long").alias("out_kinds"))
    done = seen
    for k in range(order, -1, -1):
        here = left.withColumn("own", F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1)).withColumn("context", F.shiftright("own", 8))
        here = here.join(_small(contexts(k), k), "context", "left")
        if k < order:
            here = here.join(_small(known[k].select(F.col("key").alias("own"), "n"), k), "own", "left")
        else:
            here = here.withColumn("n", F.lit(None).cast("long"))
        kinds, total = F.col("kinds") - F.col("out_kinds"), F.col("total") - F.col("out")
        here = written(
            here.withColumn("step", F.when(F.col("n").isNotNull(), F.log10(F.col("n") / (total + kinds))).when(kinds > 0, F.log10(kinds / (total + kinds))).otherwise(0.0))
            .select("key", (F.col("value") + F.col("step")).alias("value"), F.coalesce("shorter", F.lit(0)).cast("long").alias("out"), F.coalesce("kinds", F.lit(0)).cast("long").alias("out_kinds"), F.col("n").isNotNull().alias("found")),
            "new-strings",
        )
        done = done.unionByName(here.where("found").select("key", "value"))
        left = here.where("NOT found").drop("found")
    # Bytes that no text has had share what is left equally.
    return done.unionByName(left.select("key", (F.col("value") - F.log10(F.greatest(256 - F.col("out_kinds"), F.lit(1)))).alias("value")))


def score_documents(docs: DataFrame, learn_from: Column, order: int = ORDER) -> DataFrame:
    """Score every text with a model of the texts for which ``learn_from``, a condition on ``doc_id``, holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, one row for each row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored).  ``score`` is the log10 probability of the text's words in
    lower case (A-Z) with one blank between them, and its end.  ``base_score`` is that of a model which knows how often
    each word occurs, with ``ADDED`` for every word and one unknown.  The end counts as a word.  A null text is empty: it
    has its end alone.  A row whose condition is null isn't learnt from.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    texts = docs.select(
        "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)).alias("block")
    )

    def count(block: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the block before this one took
        learn, words, found = block.column("learn").to_numpy().astype(float), _Counts(), _Counts()
        for at, hashes, rows, keys, begins in _parts(block.column("text"), order, SCORED_BYTES):
            words.add(hashes, np.repeat(learn[at], np.diff(rows)))
            found.add(keys, np.repeat(learn[at], np.diff(np.append(begins, len(keys)))))
        tables = []
        for word, counts in ((True, words), (False, found)):
            keys, n = counts.merge()
            tables.append(pa.table({"word": np.full(len(keys), word), "key": keys, "n": n}))
        out = pa.concat_tables(tables)
        return out.add_column(0, "block", pa.repeat(block.column("block")[0], len(out)))

    blocks = written(texts.groupBy("block").applyInArrow(count, "block bigint, word boolean, key bigint, n bigint"), "block-counts")
    counts = written(blocks.groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")
    ends = docs.where(learn_from).count()
    seen = counts.where("word AND n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = seen[0] + ends, seen[1] + (ends > 0)
    values = (
        string_scores(counts.where("NOT word").select("key", "n"), order).withColumn("word", F.lit(False))
        .unionByName(counts.where("word").select("word", "key", F.col("n").cast("double").alias("value")))
    )
    known = blocks.select("block", "word", "key").join(values, ["word", "key"]).select("block", "word", "key", "value")

    def base(n):
        return np.log10((n + ADDED) / (total + ADDED * (kinds + 1)))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        word, keys, value = (known.column(c).to_numpy() for c in ("word", "key", "value"))
        by_key, places = np.argsort(keys), {}
        for w in (True, False):
            own = by_key[word[by_key] == w]
            places[w] = keys[own], value[own]
        del word, keys, value, by_key, own
        out = []
        for at, hashes, rows, strings_, begins in _parts(block.column("text"), order, SCORED_BYTES):
            n = _looked_up(places[True], hashes)
            out.append(pa.table({
                "doc_id": block.column("doc_id")[at], "n_tokens": np.diff(rows) + 1, "n_known": _sums(n > 0, rows).astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(begins), total, np.int64), "base_score": _sums(base(n), rows) + base(ends),
                "score": np.add.reduceat(_looked_up(places[False], strings_), begins),
            }))
        return pa.concat_tables(out)

    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {doc_id}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )

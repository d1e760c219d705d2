"""Near duplicates: a similarity join that branches documents along their minwise tokens.

A document is the set of its word shingles, with one minwise token for each of a fixed number of random orders.  A tree
starts with two branches: under one order, documents with the same minwise token share a node.  Nodes with too many
documents branch again under two orders drawn from the node itself; small ones are compared exhaustively.  Two sets share a token with a
probability equal to their similarity, so each tree finds a similar pair with a probability of at least 15/16.  As nodes
draw their orders separately, a pair that one branch parts can still meet in another.  Token counts only rule out pairs that are far apart; full sets confirm every link.

Documents are mostly alike if they share a large node after all levels, or one that keeps more than half of the node above
it.  They are compared in parts that have one
document in common, which joins most of them; then those outside the node's largest group meet all others, block by block.

Documents with equal sets are one document until the end, so that copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import textbytes
from mercato.operators.components import components
from mercato.llm.tables import written

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
TREES = 5
#: Orders for minwise tokens.  Of them, a pair of the least similarity shares fewer than ``LEAST_EQUAL`` once in 10,000.
TOKENS = 48
LEAST_EQUAL = 28
#: Documents that are compared exhaustively, and how often a larger node branches at most before it is compared in such parts.
SMALL = 2048
LEVELS = 6
#: Candidate pairs of a node that full sets confirm at once; for further ones, shingles are first counted by so many bits.
PAIRS = 4096
SHORT_BITS = 20

_RNG = np.random.default_rng(4)
_MASKS = _RNG.integers(0, 1 << 32, TOKENS, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 1 << 32, (2, TOKENS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges with their rows' sets of shingle hashes: all sets in a row, each sorted, and where each starts.

    Texts of fewer than ``size`` words have one shingle, the whole sequence; texts without words have none.
    """
    for first, last, data, bounds in textbytes.chunks(column):
        data = textbytes.LOWER[data]
        starts, ends, rows = textbytes.words(data, bounds)
        hashes = textbytes.span_hashes(data, starts, ends)
        shingles, sets = textbytes.shingle_hashes(hashes, size), []
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= size:
                sets.append(np.unique(shingles[a : b - size + 1]))
            else:
                sets.append(textbytes.shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
        yield first, last, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def minwise_tokens(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``TOKENS`` minwise tokens for each set that isn't empty."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    x, out = (hashes >> np.uint64(32)).astype(np.uint32), np.zeros((len(starts), TOKENS), np.uint32)
    for i in range(TOKENS if len(starts) else 0):
        y = (x ^ _MASKS[i]) * _FACTORS[0, i]
        y ^= y >> np.uint32(15)
        out[:, i] = np.minimum.reduceat(y * _FACTORS[1, i], starts)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a fingerprint of the set (``f1``, ``f2``; null if empty) and its ``tokens``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in shingle_sets(batch.column("text"), size):
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                place = pa.array(np.where(counts > 0, np.cumsum(counts > 0) - 1, 0), mask=counts == 0)
                sums = [np.add.reduceat(h, bounds[:-1][full]) if len(full) else h[:0] for h in (hashes, textbytes.mixed(hashes + np.uint64(1)))]
                values = [pa.array(s.view(np.int64)).take(place) for s in sums] + [_binary(minwise_tokens(hashes, bounds)).take(place)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(counts.astype(np.int64)), *values], ["doc_id", "n_shingles", "f1", "f2", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {_kind(docs)}, n_shingles bigint, f1 bigint, f2 bigint, tokens binary"
    )


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _branch(order: Column, *node: Column) -> Column:
    """The node that a document goes to under ``order``: its minwise token, below the node where it was."""
    return F.xxhash64(*node, order, F.substring("tokens", 4 * order + 1, 4))


def _further_orders(node: Column) -> list[Column]:
    """Two different orders for a large node, drawn from the node, so that not all nodes part the same documents."""
    spare, drawn = TOKENS - 2 * TREES, F.xxhash64(node)
    first, step = F.pmod(drawn, F.lit(spare)), 1 + F.pmod(F.shiftright(drawn, 32), F.lit(spare - 1))
    return [(2 * TREES + order).cast("int") for order in (first, (first + step) % spare)]


def _blocks(count: str) -> Column:
    """How many blocks of about half of ``SMALL`` documents hold ``count`` documents."""
    return F.ceil(2 * F.col(count) / SMALL)


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _each(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def parts(dense: DataFrame) -> DataFrame:
    """``node`` and ``doc_id`` for parts of large nodes (``node``, ``doc_id``, ``count``); a node's first document is in all its parts."""
    first = dense.groupBy("node", "count").agg(F.min("doc_id").alias("doc_id")).select("node", "doc_id", _each(_blocks("count")).alias("part"))
    rows = dense.select("node", "doc_id", _block(_blocks("count")).alias("part")).union(first)
    return rows.select(F.xxhash64("node", "part").alias("node"), "doc_id")


def blocks_apart(dense: DataFrame, found: DataFrame) -> DataFrame:
    """``node``, ``doc_id`` and ``known`` for pairs of blocks in which documents of a large node meet those not joined with them yet.

    ``found`` has the components so far.  Only documents outside the node's largest component need to meet all others.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    rows = written(dense.join(found.toDF("doc_id", "component"), "doc_id", "left").select("node", "doc_id", component), "large-node-components")
    sizes = rows.groupBy("node", "component").count().groupBy("node").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("everyone"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    rows = rows.join(sizes.where("others > 0"), "node").withColumn("known", F.xxhash64("component"))
    high, wide = _blocks("others"), _blocks("everyone")
    others = rows.where("component <> largest").select("node", "doc_id", "known", _block(high).alias("i"), _each(wide).alias("j"))
    everyone = rows.select("node", "doc_id", "known", _each(high).alias("i"), _block(wide).alias("j"))
    return others.union(everyone).select(F.xxhash64("node", "i", "j").alias("node"), "doc_id", "known")


def nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node``, ``branch``, ``doc_id`` and ``crowded`` for all nodes of 2 to ``SMALL`` documents (``doc_id``, ``tokens``).

    The second table has the larger nodes that don't branch (``node``, ``doc_id``, ``count``), if there are any: those that
    kept more than half of the node above, and those after all levels.
    ``branch`` is the number of the first branch, or -1 further down.  ``crowded`` has a bit for each first branch where
    the document was in a larger node.
    """
    rows = sets.select("doc_id", F.posexplode(F.array(*[_branch(F.lit(i)) for i in range(2 * TREES)])).alias("branch", "node"))
    rows, small, crowded, dense = rows.withColumn("above", F.lit(None).cast("long")), None, None, None
    for level in range(LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("count"), F.max("above").alias("above")).where("count > 1")
        fits = rows.drop("above").join(sizes.where(F.col("count") <= SMALL), "node").select("node", "branch", "doc_id")
        small = fits if small is None else small.unionByName(fits)
        # Only documents of large nodes need their tokens again.
        large = rows.select("doc_id", "branch", "node").join(sizes.where(F.col("count") > SMALL), "node").join(sets, "doc_id")
        # Documents that stay together are alike: branching again would only repeat them all, twice at each level.
        alike = F.lit(level == LEVELS) | F.coalesce(2 * F.col("count") > F.col("above"), F.lit(False))
        large = written(large.select("doc_id", "branch", "node", "count", "tokens", alike.alias("alike")), "large-nodes")
        if level == 0:
            crowded = large.groupBy("doc_id").agg(F.sum(F.expr("shiftleft(1L, branch)")).alias("crowded"))
        found = {r.alike for r in large.select("alike").distinct().collect()}
        if True in found:
            together = large.where("alike").select("node", "doc_id", "count")
            dense = together if dense is None else dense.unionByName(together)
        if False not in found:
            break
        further = [_branch(order, F.col("node")) for order in _further_orders(F.col("node"))]
        rows = large.where("NOT alike").select("doc_id", F.lit(-1).alias("branch"), F.explode(F.array(*further)).alias("node"), F.col("count").alias("above"))
    if dense is not None:
        small = small.unionByName(parts(dense).withColumn("branch", F.lit(-1)))
    return small.join(crowded, "doc_id", "left").withColumn("crowded", F.coalesce("crowded", F.lit(0).cast("long"))), dense


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole nodes from batches in the order of ``node``: a node may go on in the next batch."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        node = batch.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
        if rest and rest[-1].column("node")[-1].as_py() != node[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b < len(node):
                yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
                rest = []
            else:
                rest.append(batch.slice(a))
    if rest:
        yield pa.Table.from_batches(rest)


def _near_pairs(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a node that agree in enough tokens and haven't met or been joined before, the most similar first."""
    raw = b"".join(group.column("tokens").to_pylist())
    tokens = np.frombuffer(raw, np.uint32).reshape(-1, TOKENS)
    n, branch, crowded = len(tokens), group.column("branch")[0].as_py(), group.column("crowded").to_numpy()
    sizes, found = group.column("n_shingles").to_numpy(), []
    known = None if group.column("known").null_count else group.column("known").to_numpy()
    for at in range(0, n, 256):
        equal = np.zeros((min(256, n - at), n), np.uint8)
        met = np.zeros(equal.shape, bool) if known is None else known[at : at + 256, None] == known
        for i in range(TOKENS):
            same = tokens[at : at + 256, i, None] == tokens[None, :, i]
            equal += same
            if i < branch:
                met |= same & ((crowded[at : at + 256, None] >> i) & 1 == 0)
        alike = 100 * np.minimum(sizes[at : at + 256, None], sizes) >= PERCENT * np.maximum(sizes[at : at + 256, None], sizes)
        a, b = np.nonzero((equal >= LEAST_EQUAL) & ~met & alike & (np.arange(at, at + len(equal))[:, None] < np.arange(n)))
        found.append(((a + at).astype(np.int32), b.astype(np.int32), TOKENS - equal[a, b]))
    a, b, different = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(different, kind="stable")
    return a[order], b[order]


def _links(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect a node's documents; pairs that are connected already need no look.

    The most similar candidates join most documents.  If many are left, a table of short hashes first counts what a document
    has in common with all others at once.  It never counts too little, so full sets need to confirm few pairs.
    """
    a, b = _near_pairs(group)
    top, column = np.arange(len(group)), group.column("hashes")

    def joined(some_a: np.ndarray, some_b: np.ndarray) -> Iterator[tuple[int, int]]:
        apart = top[some_a] != top[some_b]
        for i, j in zip(some_a[apart].tolist(), some_b[apart].tolist(), strict=True):
            if top[i] != top[j]:
                x, y = (np.frombuffer(column[k].as_buffer(), np.uint64) for k in (i, j))
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    top[top == top[j]] = top[i]
                    yield i, j

    yield from joined(a[:PAIRS], b[:PAIRS])
    a, b = a[PAIRS:], b[PAIRS:]
    apart = top[a] != top[b]
    if not apart.any():
        return
    a, b = a[apart], b[apart]
    order = np.argsort(a, kind="stable")
    rows, firsts = np.unique(a[order], return_index=True)
    short = [(np.frombuffer(x.as_buffer(), np.uint64) >> np.uint64(64 - SHORT_BITS)).astype(np.int32) for x in column]
    sizes = np.array([len(x) for x in short])
    starts, short = np.cumsum(sizes) - sizes, np.concatenate(short)
    table = np.zeros(1 << SHORT_BITS, np.bool_)
    for i, others in zip(rows.tolist(), np.split(b[order], firsts[1:]), strict=True):
        others = others[top[others] != top[i]]
        if len(others):
            own, after = short[starts[i] : starts[i] + sizes[i]], starts[i + 1]
            table[own] = True
            common = np.add.reduceat(table[short[after:]], starts[i + 1 :] - after, dtype=np.int64)[others - i - 1]
            table[own] = False
            others = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            yield from joined(np.full(len(others), i), others)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own), one row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).
    Words are compared with A-Z in lower case.  A text with fewer words than a shingle is one shingle; null texts and
    texts without words have none and are linked with nothing.  ``percent`` of 80 or more is what the tokens are set for.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be at least {PERCENT}")
    kind, own = _kind(docs), written(sketches(docs, shingle_words), "sketches")
    best = F.min(F.struct("doc_id", "n_shingles", "tokens")).alias("best")
    classes = written(own.where("f1 IS NOT NULL AND doc_id IS NOT NULL").groupBy("f1", "f2").agg(best).select("f1", "f2", "best.*"), "equal-sets")

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            partnered = np.zeros(len(group), bool)
            for side in _near_pairs(group):
                partnered[side] = True
            if partnered.any():
                yield from group.filter(pa.array(partnered)).combine_chunks().to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            pairs, ids = list(_links(group, percent)), group.column("doc_id").combine_chunks()
            if pairs:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array([p[i] for p in pairs])) for i in (0, 1)], ["a", "b"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in shingle_sets(batch.column("text"), shingle_words):
                values = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(bounds * 8), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), values.cast(pa.binary())], ["doc_id", "hashes"])

    columns = ["node", "branch", "doc_id", "crowded", "known", "n_shingles", "tokens"]

    def links(members: DataFrame) -> DataFrame:
        """Similar pairs (``a``, ``b``) that connect the documents of each node."""
        rows = members.join(classes.select("doc_id", "n_shingles", "tokens"), "doc_id").select(columns)
        schema = f"node bigint, branch int, doc_id {kind}, crowded bigint, known bigint, n_shingles bigint, tokens binary"
        partnered = written(rows.repartition("node").sortWithinPartitions("node").mapInArrow(with_partner, schema), "candidates")
        # The ids grow with the documents, so they are never broadcast.
        wanted = docs.select("doc_id", "text").join(partnered.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        sets = wanted.mapInArrow(full_sets, f"doc_id {kind}, hashes binary")
        rows = partnered.join(sets, "doc_id").select(*columns, "hashes")
        return rows.repartition("node").sortWithinPartitions("node").mapInArrow(linked, f"a {kind}, b {kind}")

    small, dense = nodes(classes)
    found = components(links(small.withColumn("known", F.lit(None).cast("long"))))
    if dense is not None:
        apart = blocks_apart(dense, found).withColumns({"branch": F.lit(-1), "crowded": F.lit(0).cast("long")})
        found = components(found.toDF("a", "b").union(links(apart)))
    labels = classes.join(found, F.col("doc_id") == F.col("node"), "left").select("f1", "f2", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return own.join(labels, ["f1", "f2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns; of rows that repeat an id, one."""
    kept = written(near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id").distinct(), "kept-documents")
    named = docs.where("doc_id IS NOT NULL").join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))

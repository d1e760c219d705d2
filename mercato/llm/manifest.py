"""A Merkle tree over a dataset's rows, and proofs that single rows belong to it.

Each row is a leaf.  The leaves of a group (a source, say) are in the order of their keys; runs of ``FAN`` neighbours are
hashed to one node until one is left, and the groups' last nodes make a tree of their own, whose last node is the root.
All nodes are kept in a table.

Proofs are made for many leaves at once.  Leaves that lie close together form a partition.  It works out which nodes its
leaves need and don't give themselves, asks for all of these in one join, hashes what its leaves share once, and then
writes out each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import written

FAN = 16
#: Levels that are hashed in one pass; a partition holds at most ``FAN ** LEVELS`` leaves.
LEVELS = 3
_PART = FAN**LEVELS
#: The number of the tree over all groups.
_TOP = -1

_POSITION_BITS = 33
_NODES = "tree bigint, level int, place bigint, digest string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as text with its length in bytes before it, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """The leaves with their places, all nodes above them, and the root (null without rows).

    ``leaves``: ``tree`` (the group's number), ``place``, ``size`` (leaves in the tree), ``trees`` (how many there are), the
    key, ``leaf`` and the columns that were kept.  ``nodes``: ``tree``, ``level`` (0: leaves), ``place`` and ``digest``.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 within the group, and ``size``, the group's rows.  No group is gathered in one task."""
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    tagged = written(ranged.withColumn("__tag", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("__tag", _POSITION_BITS)
    by_part = Window.partitionBy("g").orderBy("part")
    parts = tagged.groupBy(F.col(group).alias("g"), part.alias("part")).agg(F.count("*").alias("n"), F.min("__tag").alias("first")).select(
        "g", "part", "first", F.sum("n").over(by_part).alias("upto"), "n", F.sum("n").over(Window.partitionBy("g")).alias("size")
    )
    return (
        tagged.join(parts, F.col(group).eqNullSafe(F.col("g")) & (part == F.col("part")))
        .withColumn("place", F.col("__tag") - F.col("first") + F.col("upto") - F.col("n")).drop("__tag", "g", "part", "first", "upto", "n")
    )


def _digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _grown(nodes: DataFrame) -> DataFrame:
    """All nodes above ``nodes`` (``tree``, ``place``, ``digest`` and ``size``, the tree's leaves), level by level."""

    def grow(block: pa.Table) -> pa.Table:
        tree, size, level = block.column("tree")[0].as_py(), block.column("size")[0].as_py(), block.column("level")[0].as_py()
        now = sorted(zip(block.column("place").to_pylist(), block.column("digest").to_pylist(), strict=True))
        first, digests, out = now[0][0], [d for _, d in now], []
        for _ in range(LEVELS):
            if size <= 1:
                break
            digests = [_digest(digests[i : i + FAN]) for i in range(0, len(digests), FAN)]
            first, size, level = first // FAN, -(-size // FAN), level + 1
            out += [(tree, level, first + i, d, size) for i, d in enumerate(digests)]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("tree", "level", "place", "digest", "size"), columns, (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64()), strict=True)})

    made, level = [], 0
    nodes = nodes.withColumn("level", F.lit(0))
    while (nodes := nodes.where("size > 1")).take(1):
        above = written(nodes.groupBy("tree", F.floor(F.col("place") / _PART)).applyInArrow(grow, f"{_NODES}, size bigint"), "nodes")
        made.append(above)
        level += LEVELS
        nodes = above.where(F.col("level") == level)
    out = made[0] if made else nodes.select("tree", "level", "place", "digest", "size")
    for more in made[1:]:
        out = out.unionByName(more)
    return out


def build(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source", keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``docs``: ``columns`` make a leaf, and ``group`` and ``key`` give its place.

    ``keep`` names further columns for the table of leaves.  A null group comes first and is a group like others, and so is
    a null key.  Rows with the same key are in the order of their digests; equal rows are leaves of their own.  Columns of
    ``docs`` that aren't named are ignored.
    """
    slim = docs.select(docs[group].alias("group"), docs[key].alias(key), row_digest([docs[c] for c in columns]).alias("leaf"), *[c.alias(n) for n, c in (keep or {}).items()])
    leaves = _numbered(written(slim, "digests"), "group", [key, "leaf"])
    groups = leaves.groupBy("group").agg(F.first("size").alias("leaves")).withColumn("all", F.lit(0))
    groups = _numbered(groups, "all", ["group"]).select(F.col("group").alias("g"), F.col("place").alias("tree"), F.col("size").alias("trees"))
    groups = written(groups, "groups")
    leaves = written(leaves.join(groups, F.col("group").eqNullSafe(F.col("g"))).drop("group", "g"), "places")

    ground = leaves.select("tree", "place", F.col("leaf").alias("digest"), "size")
    above = _grown(ground)
    tops = above.where("size = 1").unionByName(ground.where("size = 1").withColumn("level", F.lit(0)))
    tops = tops.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest").join(groups.select("tree", "trees"), F.col("place") == groups.tree)
    tops = written(tops.select(F.lit(_TOP).cast("long").alias("tree"), "place", "digest", F.col("trees").alias("size")), "subroots")
    roots = _grown(tops)
    root = roots.where("size = 1").unionByName(tops.where("size = 1").withColumn("level", F.lit(0))).first()
    nodes = above.unionByName(roots)
    for ends in (ground, tops):
        nodes = nodes.unionByName(ends.withColumn("level", F.lit(0)))
    return Manifest(leaves, nodes.drop("size"), root.digest if root else None)


def _path(size: int) -> list[int]:
    """How many nodes each level of a tree has, but for its last node."""
    sizes = []
    while size > 1:
        sizes.append(size)
        size = -(-size // FAN)
    return sizes


def _runs(places: set[int], size: int) -> Iterator[tuple[int, range]]:
    """The runs that hold ``places``, on a level of ``size`` nodes."""
    for run in sorted({p // FAN for p in places}):
        yield run, range(run * FAN, min(size, (run + 1) * FAN))


def _missing(block: pa.Table) -> pa.Table:
    """The nodes that the block's leaves need and that neither they nor what they share can give."""
    tree, size, trees = (block.column(c)[0].as_py() for c in ("tree", "size", "trees"))
    part = block.column("part")[0].as_py()
    out = []
    for at, have, sizes in ((tree, set(block.column("place").to_pylist()), _path(size)), (_TOP, {tree}, _path(trees))):
        for level, count in enumerate(sizes):
            runs = list(_runs(have, count))
            out += [(tree, part, at, level, p) for _, run in runs for p in run if p not in have]
            have = {r for r, _ in runs}
    columns = list(zip(*out, strict=True)) or [[]] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("for_tree", "for_part", "tree", "level", "place"), columns, kinds, strict=True)})


def _expanded(block: pa.Table, fetched: pa.Table) -> Iterator[tuple[pa.Table, pa.Array, str]]:
    """The block's rows in small parts, each with its leaves' proofs and their tree's last node."""
    tree, size, trees = (block.column(c)[0].as_py() for c in ("tree", "size", "trees"))
    got = {(t, level, p): d for t, level, p, d in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "place", "digest")), strict=True)}
    places = block.column("place").to_pylist()
    known = dict(zip(places, block.column("leaf").to_pylist(), strict=True))
    levels: list[dict[int, list[str]]] = []
    subroot = ""
    for at, sizes in ((tree, _path(size)), (_TOP, _path(trees))):
        for level, count in enumerate(sizes):
            runs = {run: [known[p] if p in known else got[at, level, p] for p in places_] for run, places_ in _runs(set(known), count)}
            levels.append(runs)
            known = {run: _digest(digests) for run, digests in runs.items()}
        if at == tree:
            (subroot,) = known.values()
            known = {tree: subroot}
    inside = len(_path(size))
    for first in range(0, len(places), 512):
        own, others, bounds = [], [], [0]
        for place in places[first : first + 512]:
            for at, upwards in ((place, levels[:inside]), (tree, levels[inside:])):
                for runs in upwards:
                    at, own_place = divmod(at, FAN)
                    run = runs[at]
                    own.append(own_place)
                    others.append(run[:own_place] + run[own_place + 1 :])
            bounds.append(len(own))
        steps = pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(others, pa.list_(pa.string()))], ["own", "others"])
        yield block.slice(first, 512), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), steps), subroot


def proofs(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """The leaves for which ``wanted`` holds (all by default), each with its proof.

    Returns the leaf's columns, ``subroot``, ``root`` and ``proof``: from the leaf upwards, one step for each run of nodes
    that is hashed, with the node's own place in the run (``own``, from 0) and the run's other nodes (``others``).
    """
    leaves = manifest.leaves if wanted is None else manifest.leaves.where(wanted)
    leaves = leaves.withColumn("part", F.floor(F.col("place") / _PART))
    by = ("tree", "part")
    needed = leaves.select("tree", "part", "place", "size", "trees").groupBy(*by).applyInArrow(
        _missing, "for_tree bigint, for_part bigint, tree bigint, level int, place bigint"
    )
    fetched = needed.join(manifest.nodes, ["tree", "level", "place"])
    shown = [c for c in manifest.leaves.columns if c not in ("tree", "place", "size", "trees")]

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        parts = [rows.select(shown).append_column("subroot", pa.repeat(pa.scalar(subroot), len(rows))).append_column("proof", proof) for rows, proof, subroot in _expanded(block, fetched)]
        return pa.concat_tables(parts)

    schema = ", ".join(f"`{c}` {manifest.leaves.schema[c].dataType.simpleString()}" for c in shown)
    found = leaves.groupBy(*by).cogroup(fetched.groupBy("for_tree", "for_part")).applyInArrow(
        expand, f"{schema}, subroot string, proof array<struct<own: int, others: array<string>>>"
    )
    return found.withColumn("root", F.lit(manifest.root))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with ``proof``; a changed row gives another than the manifest's."""

    def step(node: Column, run: Column) -> Column:
        before = F.slice(run.others, F.lit(1), run.own)
        after = F.slice(run.others, run.own + 1, F.size(run.others))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all other nodes in ``proof``, in order."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda run: run.others)), ""), 256)

"""The manifest and its proofs against a plain version that hashes everything in one place, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    values = [None if v is None else str(v) for v in row[:3]]
    return _digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for each leaf the other nodes of its runs, upwards."""
    proofs: list[list[str]] = [[] for _ in digests]
    place = list(range(len(digests)))
    while len(digests) > 1:
        for i, p in enumerate(place):
            run = digests[p // 16 * 16 : p // 16 * 16 + 16]
            proofs[i] += run[: p % 16] + run[p % 16 + 1 :]
            place[i] = p // 16
        digests = [_digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0], proofs


def _plain(rows: list[tuple]) -> tuple[str, dict]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops, found = [], {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        top, proofs = _tree([_leaf(r) for r in own])
        tops.append(top)
        for row, proof in zip(own, proofs, strict=True):
            found.setdefault(row, []).append((top, proof))
    root, above = _tree(tops)
    return root, {row: sorted((top, proof + above[names.index(row[1])]) for top, proof in all_) for row, all_ in found.items()}


def _rows() -> list[tuple]:
    rows = [(i, "hot", f"text {i}") for i in range(5000)]
    rows += [(i, f"s{i % 37}", "é" * (i % 5)) for i in range(5000, 5300)]
    return [*rows, (9001, "alone", "x"), (9002, None, "y"), (9003, None, None), (9003, None, None), (None, "hot", "z"), (9004, "", "")]


@pytest.fixture(scope="module")
def built(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, text string, place string").repartition(5)
    return rows, manifest.build(docs, COLUMNS, keep={"text": F.col("text"), "source": F.col("source")})


def test_all_proofs_equal_the_plain_version(built):
    rows, made = built
    root, expected = _plain(rows)
    assert made.root == root
    found: dict = {}
    for r in manifest.proofs(made).withColumn("folds", manifest.folded(F.col("leaf"), F.col("proof"))).collect():
        assert r.folds == r.root == root
        assert r.leaf == _leaf((r.doc_id, r.source, r.text))
        found.setdefault((r.doc_id, r.source, r.text), []).append((r.subroot, [d for step in r.proof for d in step.others]))
    assert {k: sorted(v) for k, v in found.items()} == expected


def test_a_few_leaves_and_changed_rows(built):
    rows, made = built
    root, expected = _plain(rows)
    some = manifest.proofs(made, F.col("doc_id") % 1000 == 17)
    other = manifest.row_digest([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    some = some.withColumns({"folds": manifest.folded(F.col("leaf"), F.col("proof")), "changed": manifest.folded(other, F.col("proof"))}).collect()
    assert sorted(r.doc_id for r in some) == [17, 1017, 2017, 3017, 4017, 5017]
    for r in some:
        assert r.folds == root != r.changed
        assert [(r.subroot, [d for step in r.proof for d in step.others])] == expected[r.doc_id, r.source, r.text]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    (one,) = manifest.proofs(manifest.build(docs, COLUMNS)).collect()
    assert one.leaf == one.subroot == one.root and one.proof == []
    made = manifest.build(docs.where("false"), COLUMNS)
    assert made.root is None and manifest.proofs(made).collect() == []

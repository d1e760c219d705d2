"""The filter audit against a plain version and against its SQL, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from mercato.llm import filter_audit


def _rows() -> list[tuple]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.sample(words, n)) for n in (99, 100, 101, 150)] + [" ".join(draw.choices(words[:60], k=120)), "A" * 300, "x $ y", "", " é A", None]
    texts += [f"{t or ''} #" for t in texts[:4]] + [(t or "").upper() for t in texts[:4]]
    rows = [(i, draw.choice(texts), draw.choice(["en", "fr", None, ""])) for i in range(1500)]
    return [*rows, rows[3], rows[4], (None, texts[0], "en"), (5, texts[1], "fr")]


LABELS = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 1500, 2)]


def _plain(rows: list[tuple], labels: list[tuple]) -> dict:
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    sets: Counter = Counter()
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        sets[lang or "", "".join(k for k, v in fails.items() if v), marks.get(doc_id, (False, False))] += 1
    out: dict = {}
    for order in permutations("ABCDE"):
        for step, own in enumerate(order):
            for part in {k[0] for k in sets}:
                counts = [0] * 6
                for (p, fails, (good, toxic)), n in sets.items():
                    if p == part:
                        here, earlier = own in fails, bool(set(order[:step]) & set(fails))
                        for i, c in enumerate((not here and not earlier, here and not earlier, here and earlier, fails == own, here and not earlier and good, here and not earlier and toxic)):
                            counts[i] += n * c
                out[part, "".join(order), step + 1] = counts
    shares: Counter = Counter()
    for (part, order, step), counts in out.items():
        shares[part, order[step - 1]] += counts[1]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*r, "x") for r in _rows()], "doc_id long, text string, lang string, part string")
    return docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_counts_equal_the_plain_version(tables):
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(*tables).collect()}
    assert found == _plain(_rows(), LABELS)


def test_counts_equal_the_sql(tables):
    docs, labels = (t.toPandas() for t in (tables[0].where("doc_id IS NOT NULL"), tables[1]))
    con = duckdb.connect()
    con.register("documents", docs)
    con.register("labels", labels)
    expected = {r[:3]: r[3:] for r in con.sql(filter_audit.COUNTS_SQL).fetchall()}
    found = filter_audit.audit_filters(tables[0].where("doc_id IS NOT NULL"), tables[1]).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_empty_tables(tables):
    docs, labels = tables
    assert filter_audit.audit_filters(docs.where("false"), labels).collect() == []
    assert filter_audit.audit_filters(docs, labels.where("false")).count() == 3 * 600

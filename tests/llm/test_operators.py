"""The training-data operators against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import byte_model, exact_duplicates, language, mixture, near_duplicates, passages, pieces, quality, url_rules, vector_search

WORDS = "the of and ship river stone light under winter corn amber field quiet engine paper north".split()


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _unique(seed: int, n: int) -> list[str]:
    return [f"{random.Random(seed * 1000 + i).choice(WORDS)}{seed}x{i}" for i in range(n)]


ODD = [None, "", " \t\n", "a", "A", "Été 中文 😀\x00x", "b" * 70_000, _text(1, 400), _text(1, 400), _text(2, 3)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "s" if i % 3 else None, "en" if i % 2 else None, 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, node int")


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?q", "https://example.com/en/", "http://x.org/en/", "http://badexample.com/en/", "http://a.net", None, "no scheme", "ftp://example.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    rules = spark.sql("SELECT * FROM VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), (NULL, '/', 'block') AS r(host, path, action)")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got[0] == got[8] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == (None, "allow") and got[3][2:] == ("com/", "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("example.com", "", None, "allow")
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_exact_duplicates(spark, odd, nothing):
    got = {r["doc_id"]: r for r in exact_duplicates.exact_duplicates(odd).collect()}
    assert {got[i]["keep_id"] for i in (0, 1, 2)} == {2} and got[0]["group_size"] == 3
    assert got[8]["keep_id"] == 7 and got[3]["kept"] and got[4]["kept"]
    again = odd.union(odd)
    assert exact_duplicates.distinct_documents(again).count() == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in ODD})
    assert exact_duplicates.distinct_documents(again).columns == odd.columns
    assert exact_duplicates.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("small, levels", [(near_duplicates.SMALL, near_duplicates.LEVELS), (4, 1)])
def test_near_duplicates(spark, nothing, monkeypatch, small, levels):
    monkeypatch.setattr(near_duplicates, "SMALL", small)  # nodes of more documents branch, then meet in blocks
    monkeypatch.setattr(near_duplicates, "LEVELS", levels)
    base = _unique(1, 120)
    texts = [" ".join(base), " ".join([*base, "more"]), " ".join(["MORE", *base]).upper(), " ".join(base[:60] + _unique(2, 60)), *ODD]
    texts += [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 120, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 4).collect()}

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, top = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((top[i], top[j]))
            top = [a if x == b else x for x in top]
    assert [got[i]["component_id"] for i in range(len(texts))] == top
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_similar_documents_meet_in_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 160)
    common = [f"all{i}" for i in range(168)]  # most words are in every document, so that pairs share large nodes
    texts = [" ".join(common + [f"pair{n // 2}x{i}" for i in range(10)] + [f"own{n}x{i}" for i in range(22)]) for n in range(500)]
    sets = [set(t.split()) for t in texts]
    similar = {(i, j) for i, j in itertools.combinations(range(500), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert similar == {(i, i + 1) for i in range(0, 500, 2)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    small, dense = near_duplicates.nodes(near_duplicates.sketches(docs, 1).select("doc_id", "tokens"))
    places = small.select("node", "doc_id") if dense is None else small.select("node", "doc_id").union(dense.select("node", "doc_id"))
    met = places.groupBy("node", F.floor(F.col("doc_id") / 2).alias("pair")).count().where("count > 1")
    assert met.select("pair").distinct().count() == len(similar)


def test_a_crowd_of_near_copies_is_not_branched_over_and_over(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 4)
    base = _unique(1, 120)
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    small, dense = near_duplicates.nodes(near_duplicates.sketches(docs, 1).select("doc_id", "tokens"))
    assert small.count() + dense.count() < 60 * 2 * near_duplicates.TREES * 6


def _repeated_words(texts: dict[int, str]) -> set[tuple[int, int, int]]:
    """Runs of words that belong to a repeated passage of 50, by comparing all passages."""
    seen: Counter = Counter()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    for w in words.values():
        seen.update(tuple(w[at : at + 50]) for at in range(len(w) - 49))
    runs = set()
    for i, w in words.items():
        end = start = -1
        for at in range(len(w) - 49):
            if seen[tuple(w[at : at + 50])] > 1:
                if at > end:
                    runs |= {(i, start, end)} if end > 0 else set()
                    start = at
                end = at + 50
        runs |= {(i, start, end)} if end > 0 else set()
    return runs


def test_repeated_passages(spark, odd, nothing):
    shared = [_unique(seed, 49 + seed % 5) for seed in range(20, 40)]
    texts: dict[int, str] = {0: " ".join(_unique(4, 80) + shared[3] + _unique(5, 30)), 1: "\n".join(_unique(6, 7) + shared[3] + _unique(7, 90)), 2: "", 3: " ".join(shared[1] * 2)}
    # One stretch of 49 words shared with each of two others, the two overlapping: no passage of 50 repeats.
    long = _unique(8, 120)
    texts |= {10: " ".join(long), 11: " ".join(_unique(9, 30) + long[20:69] + _unique(10, 30)), 12: " ".join(_unique(11, 30) + long[50:99] + _unique(12, 30))}
    pick = random.Random(9)
    for i in range(20, 60):
        parts = [pick.choice(shared)[pick.randint(0, 3) :] if pick.random() < 0.6 else _unique(100 + i * 7 + k, pick.randint(1, 30)) for k in range(5)]
        texts[i] = " ".join(w for part in parts for w in part)
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()] + [(99, None, "old")], "doc_id long, text string, name string")
    got = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["start"], r["end"]) for r in got} == _repeated_words(texts)
    assert all(r["words"] == r["end"] - r["start"] and r["first_doc_id"] <= r["doc_id"] for r in got)
    assert {(r["doc_id"], r["start"], r["end"]) for r in passages.repeated_passages(odd).collect()} == {(7, 0, 400), (8, 0, 400)}
    assert passages.repeated_passages(nothing).count() == 0


def test_piece_ids(spark, odd, nothing):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choices("the in   aonrs.\n\té中0123AB", k=pick.randint(0, 80))) for _ in range(400)] + [" " * n + "x" for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pieces.decode(pieces.encode(docs, model), model).collect():
        assert r["decoded"] == r["text"] and r["ids"] == (None if r["text"] is None else library.encode(r["text"]))
    assert pieces.encode(nothing, model).count() == 0


def test_text_probabilities(spark, odd, nothing):
    order = 3
    got = {r["doc_id"]: r for r in byte_model.score_documents(odd, F.col("doc_id") % 4 != 0, order).collect()}
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for i, t in enumerate(ODD)}
    known = Counter(w for i in words if i % 4 for w in [*words[i], None])
    after: dict[bytes, Counter] = {}
    streams = {i: b"\xff" * order + b" ".join(w) + b"\xff" for i, w in words.items()}
    for i, s in streams.items():
        for at in range(order, len(s) if i % 4 else 0):
            for k in range(order + 1):
                after.setdefault(s[at - k : at], Counter())[s[at]] += 1

    def log(s, at):
        out, value = set(), 0.0
        for k in range(order, -1, -1):
            seen = {b: n for b, n in after.get(s[at - k : at], {}).items() if b not in out}
            total = sum(seen.values()) + len(seen)
            if s[at] in seen:
                return value + math.log10(seen[s[at]] / total)
            value += math.log10(len(seen) / total) if seen else 0
            out |= set(seen)
        return value - math.log10(256 - len(out))

    n = sum(known.values())
    for i, w in words.items():
        base = sum(math.log10((known[x] + 0.1) / (n + 0.1 * (len(known) + 1))) for x in [*w, None])
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(w) + 1, n) and got[i]["base_score"] == pytest.approx(base)
        assert got[i]["score"] == pytest.approx(sum(log(streams[i], at) for at in range(order, len(streams[i]))))
    assert byte_model.score_documents(nothing, F.lit(True)).count() == 0


def test_quality_and_language_on_held_out_texts(spark, odd, nothing):
    junk = lambda i: " ".join(w.upper() + "!!" for w in _text(i, 60).split())
    docs = spark.createDataFrame([(i, _text(i, 40 + i % 50) + "." if i % 2 else junk(i)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = quality.quality_scores(docs, labels, F.col("doc_id") < 120).where("doc_id >= 120 AND predicted <> doc_id % 2")
    assert scored.count() == 0
    assert quality.good_documents(docs, labels, F.col("doc_id") < 120).count() == 100
    assert quality.quality_scores(odd, labels, F.lit(True)).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality.quality_scores(nothing, labels, F.lit(True)).count() == 0

    other = "das haus und der wald im winter ein kleiner stein über dem wasser nicht".split()
    rows = [(i, "de", " ".join(random.Random(i).choices(other, k=40))) if i % 2 else (i, "en", _text(i, 40)) for i in range(120)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), F.col("doc_id") < 60)
    assert found.where("lang_pred <> if(doc_id % 2 = 1, 'de', 'en')").count() == 0
    und = {r["doc_id"] for r in language.identify_languages(odd, F.lit(True)).where("lang_pred = 'und' AND score = 0").collect()}
    assert und == {0, 1, 2} and language.identify_languages(nothing, F.lit(True)).count() == 0


def test_mixture(spark, odd, nothing):
    sizes = {"a": 40, "b": 400, "c": 90, None: 30}
    docs = [(i, s, _text(i, 1 + i % 37)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mixture.mix_sizes(docs, block_words=16).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_sizes(docs.repartition(7), block_words=16).collect()))
    total = Counter()
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        total[r["source_size"], r["target"]] += r["taken"]
    assert all(0 <= target - taken < 1 and target <= 2 * size for (size, target), taken in total.items())
    assert sum(t for _, t in total) == pytest.approx(1.5 * sum(s for s, _ in total))
    assert mixture.mix_sizes(odd).count() == len(ODD) and mixture.mix_sizes(nothing).count() == 0
    assert mixture.mix_documents(docs).columns == docs.columns
    assert all(bool(r["slots"]) == (r["taken"] > 0) for r in rows)
    mixed = [(r["source"], len(r["text"].split())) for r in mixture.mix_documents(docs, block_words=16).collect()]

    def shares(part):
        return [sum(n for s, n in part if s == source) / sum(n for _, n in part) for source in sizes]

    for at in range(4):  # each quarter of the rows has about the mix of all
        assert shares(mixed[at * len(mixed) // 4 : (at + 1) * len(mixed) // 4]) == pytest.approx(shares(mixed), abs=0.05)


def test_top_products(spark):
    make = np.random.default_rng(1)
    v = make.normal(size=(300, 8)) * make.choice([0.1, 1, 5], 300)[:, None]
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (3, v[3].tolist())]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(map(tuple, vector_search.top_products(vectors, F.col("vec_id") % 20 == 0, 7).collect()))
    whole = np.floor(64 * v).astype(int)
    want = [(q, k + 1, i, -s) for q in range(0, 300, 20) for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7])]
    assert got == want
    assert vector_search.top_products(vectors.where("false"), F.lit(True)).count() == 0

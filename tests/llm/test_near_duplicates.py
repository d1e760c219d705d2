"""Many documents that are nearly, but not quite, similar enough to be linked."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mercato.llm import near_duplicates as N


def _changed(rng: np.random.Generator, hashes: np.ndarray, n: int) -> np.ndarray:
    out = hashes.copy()
    out[rng.choice(len(out), n, replace=False)] = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    return np.unique(out)


def test_candidates_that_are_no_links_are_not_compared_one_by_one(monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2)
    sets = [_changed(rng, base, 26) for _ in range(250)]
    sets += [_changed(rng, s, 25) for s in sets[:50]]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    tokens, n = N.minwise_tokens(np.concatenate(sets), bounds), len(sets)
    group = pa.table({
        "doc_id": pa.array(range(n)), "branch": pa.array([-1] * n, pa.int32()), "crowded": pa.array([0] * n), "known": pa.array([None] * n, pa.int64()),
        "n_shingles": pa.array([len(s) for s in sets]), "tokens": [t.tobytes() for t in tokens], "hashes": [s.tobytes() for s in sets],
    })
    candidates, shared, compared = N._near_pairs(group), np.intersect1d, []
    similar = []
    for i, j in zip(*(c.tolist() for c in candidates), strict=True):
        common = len(shared(sets[i], sets[j], assume_unique=True))
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            similar.append((i, j))

    def groups(pairs):
        top = list(range(n))
        for i, j in pairs:
            top = [top[i] if t == top[j] else t for t in top]
        return {frozenset(k for k in range(n) if top[k] == t) for t in top}

    monkeypatch.setattr(N.np, "intersect1d", lambda *a, **k: compared.append(1) or shared(*a, **k))
    assert groups(N._links(group, 80)) == groups(similar)
    assert len(groups(similar)) < n and len(candidates[0]) > 4 * N.PAIRS
    assert len(compared) < N.PAIRS + n

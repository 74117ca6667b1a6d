"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from realgains.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, copies string, block string"


def brute_force(rows):
    """Links and smallest reachable number of each row, by the cosine of every pair."""
    unit = {}
    for vec_id, x, label, *_ in rows:
        x = np.array([np.nan if v is None else np.float32(v) for v in x or []], np.float64)
        if vec_id is not None and label is not None and len(x) == 16 and np.isfinite(x).all() and x.any():
            unit[vec_id] = label, x / np.sqrt(x @ x)
    near = {a: [b for b in unit if b != a and unit[a][0] == unit[b][0] and unit[a][1] @ unit[b][1] >= 0.93] for a in unit}
    root = {r[0]: r[0] for r in rows if r[0] is not None}
    for _ in rows:
        root = {a: min([c, *(root[b] for b in near.get(a, []))]) for a, c in root.items()}
    return {a: (len(near.get(a, [])), c) for a, c in root.items()}


@pytest.mark.parametrize("cell", [4096, 20])
def test_links_equal_all_cosines(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)  # small cells are dealt to several tasks
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 16))
    found = [centres[k % 6] + draw.normal(size=16) * draw.choice([0.1, 0.3, 2]) for k in range(240)]
    rows = [(k, x.tolist(), k % 2) for k, x in enumerate(found)]
    rows += [(300 + k, found[5].tolist(), 1) for k in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows += [(400 + k, x, 1) for k, x in enumerate(odd)] + [(None, found[5].tolist(), 1), (500, found[5].tolist(), None)]
    rows = [(*r, "x", "x", "x") for r in rows]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    numbered = {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None}
    want = brute_force(rows)
    assert {k: v for k, v in numbered.items() if k != 5 and k < 300} == {k: v for k, v in want.items() if k != 5 and k < 300}
    assert numbered == want and all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)


def test_tables_without_sound_vectors(spark):
    for rows in ([], [(1, None, 1, "x", "x", "x")]):
        got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [tuple(r) for r in got] == [(r[0], 0, r[0], True) for r in rows]

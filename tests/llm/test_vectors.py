"""Vector links and groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from caseflow.llm import vectors
from caseflow.llm.vectors import near_vectors


def plain(rows, least):
    def usable(label, v):
        return label is not None and v is not None and None not in v and len(v) and np.isfinite(v).all() and np.any(v)

    good = [usable(label, v) for _, label, v in rows]
    links = [[] for _ in rows]
    for i, (_, a, v) in enumerate(rows):
        for j, (_, b, w) in enumerate(rows):
            if i != j and good[i] and good[j] and a == b and len(v) == len(w):
                v_, w_ = np.array(v, float), np.array(w, float)
                if v_ @ w_ / (np.linalg.norm(v_) * np.linalg.norm(w_)) >= least:
                    links[i].append(j)
    group = [r[0] for r in rows]
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], len(links[i]), group[i], r[0] == group[i]) for i, r in enumerate(rows))


@pytest.mark.parametrize("tile", [8_000, 20])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE_VECTORS", tile)
    monkeypatch.setattr(vectors, "CELL_VECTORS", 30)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        base = rng.normal(size=24)
        for _ in range(rng.integers(1, 12)):
            noise = rng.normal(size=24) * rng.choice([0, 0.05, 0.13, 0.2])
            rows.append((len(rows), int(i % 3), (base + noise).astype(np.float32).tolist()))
    rows += [(len(rows) + i, 1, rows[0][2]) for i in range(30)]
    one = [1.0] + [0.0] * 23
    rows += [(9000 + i, label, v) for i, (label, v) in enumerate([
        (None, one), (1, None), (1, []), (1, [0.0] * 24), (1, [None, *one[1:]]), (1, [float("nan"), *one[1:]]),
        (1, [float("inf"), *one[1:]]), (1, [1.0, 0.0]), (1, [2.0, 0.0]), (1, one), (1, [x * 1e-30 for x in one]), (2, one)])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(4)
    assert sorted(tuple(r) for r in near_vectors(df, 0.98).collect()) == plain(rows, 0.98)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert near_vectors(df, 0.98).collect() == []

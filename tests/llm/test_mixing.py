"""The mix against shares and fair queueing worked out row by row."""

from __future__ import annotations

import random

import pytest

from caseflow.llm.mixing import mix, source_targets


def shares(sizes, weights, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget, free = {}, sum(sizes.values()), set(names)
    while True:
        total = sum(weight[s] for s in free)
        over = {s for s in free if budget * weight[s] / total > most * sizes[s] + 1e-9}
        if not over:
            return {**target, **{s: budget * weight[s] / total for s in free}}
        for s in over:
            target[s] = most * sizes[s]
            budget -= target[s]
        free -= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5000, "c": 7, None: 300}, {"a": 10}, {"x": 50, "y": 50, "z": 1, "é": 4000, "": 9, "w": 0}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, [5, 2, 1]).collect()}
    assert got == pytest.approx(shares(sizes, [5, 2, 1]))


def test_mix(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "d", None]), "w " * rng.randint(1, 60)) for i in range(4000)]
    rows += [(9001, "a", None), (9002, "b", " \t"), (None, "c", "one two"), (9003, "a", "twice"), (9003, "a", "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mix(docs, [5, 2, 1]).collect()
    assert sum(r.rows for r in out) == len(rows)
    assert next(r for r in out if r.doc_id == 9003).rows == 2
    sizes: dict = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = shares(sizes, [5, 2, 1])
    for source in sizes:
        own = [r for r in out if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(want[source])
        taken = sum(r.copies * r["size"] * r.rows for r in own)
        assert abs(taken - want[source]) <= 120
        assert max(r.copies for r in own) <= 3
    assert sum(r.copies * r["size"] * r.rows for r in out) <= sum(sizes.values())
    # Any stretch of the mix holds the sources near their proportions.
    half = sum(r["size"] for r in out if r.source == "b" and r.position is not None and r.position < sum(sizes.values()) / 6)
    assert half == pytest.approx(want["b"] / 6, rel=0.1)
    assert sorted(map(str, out)) == sorted(map(str, mix(docs.repartition(7), [5, 2, 1]).collect()))


def test_large_documents_bring_their_source_near_its_target(spark):
    # Made-up sources whose documents are large beside their targets.
    rows = [(i, "big", "w " * 3000) for i in range(2)] + [(10 + i, "few", "w " * 1700) for i in range(3)]
    rows += [(100 + i, "many", "w " * 40) for i in range(400)]
    for seed in range(4):
        out = mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), [1, 1, 2], seed).collect()
        for source, largest in (("big", 3000), ("few", 1700)):
            own = [r for r in out if r.source == source]
            assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= largest / 2 + 80


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string"), [5, 2, 1]).collect() == []

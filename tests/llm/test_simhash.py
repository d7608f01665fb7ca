"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from caseflow.llm.components import connected_components, unite
from caseflow.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text, k):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + k]), seed=42).intdigest() for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(keys, linked):
    group = {k: k for k in keys}
    for _ in keys:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
        if not changed:
            break
    return group


def test_fingerprint():
    for text in (None, "", " \n\t", "One", "a B c", "The  Élan\tof one two three four", "x y " * 900):
        assert fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 150, np.uint64)
    values = [int(v) for v in base]
    for v in base[:60]:
        for n in (1, 2, 3, 4, 5):
            values.append(int(v) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    values = np.unique(np.array(values + list(range(200)), np.uint64))
    want = {(i, j) for i in range(len(values)) for j in range(len(values))
            if int(values[i] ^ values[j]).bit_count() <= 4}
    found = set()
    for first, swap in ((2, False), (1, True)):
        turned = (values << np.uint64(32)) | (values >> np.uint64(32)) if swap else values
        order = np.argsort(turned)
        for i, j in close_pairs(turned[order], turned[order], 4, first):
            found |= set(zip(order[i].tolist(), order[j].tolist()))
    assert found == want


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "lone"), (3, "lone"), (4, "LONE")]
    for i in range(10, 130):
        words = rng.choices(vocabulary, k=150)
        rows.append((i, " ".join(words)))
        if i % 3 == 0:
            for copy in (1, 2):
                words = words[:]
                words[rng.randrange(150)] = "changed"
                rows.append((i + 1000 * copy, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = {(k, t): plain_fingerprint(t, 4) for k, t in rows}
    by_mark = list(marks.items())
    linked = [(a[0][0], b[0][0]) for a in by_mark for b in by_mark if (a[1] ^ b[1]).bit_count() <= 4]
    want = plain_components({k for k, _ in rows}, linked)
    out = near_duplicates(docs, 4, 4).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.component_id for r in out} == want
    assert {(r.doc_id, r.simhash % 2 ** 64) for r in out} == {(k, m) for (k, _), m in marks.items()}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(200, i) for i in range(201, 260)] + [(300, 300), (None, 5)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(200, 260), 200)}
    assert unite(np.arange(6), np.array([5, 3, 4]), np.array([4, 2, 3])).tolist() == [0, 1, 2, 2, 2, 2]

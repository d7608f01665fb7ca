"""Removal of repeated passages against a table of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from caseflow.llm import substrings
from caseflow.llm.substrings import remove_repeats


def plain(rows, n):
    seen: dict = {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - n + 1):
            if key is not None:
                part = tuple(words[i:i + n])
                seen[part] = min(seen.get(part, key), key)
    out = []
    for key, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - n + 1):
            if key is not None and seen[tuple(words[i:i + n])] < key:
                gone |= set(range(i, i + n))
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(7)
    words = [f"é{i}" if i % 9 == 0 else f"w{i}" for i in range(300)]
    passages = [rng.choices(words, k=rng.randint(5, 60)) for _ in range(12)]
    rows = []
    for i in range(150):
        text = rng.choices(words, k=rng.randint(0, 90))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        rows.append((i * 3, rng.choice([" ", "\n", "  "]).join(text)))
    common = " ".join(passages[0] + passages[1])
    rows += [(10_000 + i, common) for i in range(60)]
    rows += [(5, None), (None, common), (6, ""), (7, "a " * 40), (8, "a " * 14), (8, common), (8, common), (8, rows[3][1])]
    return rows


@pytest.mark.parametrize("hot", [False, True])
def test_equals_all_windows(spark, hot, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(substrings, "HASHED_BYTES", 700)
    if hot:  # every document sampled, so common passages count as very common
        monkeypatch.setattr(substrings, "HOT_SAMPLE", 1)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = remove_repeats(docs, 13, keep_layout=False).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in out), key=str) == plain(rows, 13)


def test_colliding_hashes_are_settled_by_the_words(monkeypatch):
    monkeypatch.setattr(substrings, "_mix", lambda x: x % np.uint64(3))
    found = substrings.Passages([b"a b c d", b"b c d x y", b"q r s", b"x y z"])
    late = substrings._later_windows(found, np.array([4, 7, 5, 6]), 2)
    assert [(found.text[i], found.part(i, i + 1)) for i in late] == [(1, b"b c"), (1, b"c d"), (1, b"x y")]


def test_untouched_texts_keep_their_layout(spark):
    rows = [(1, "one\ttwo\n", "x"), (2, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    assert sorted(tuple(r) for r in remove_repeats(docs).collect()) == [(1, "one\ttwo\n", "x", 2, 0), (2, None, "y", 0, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []

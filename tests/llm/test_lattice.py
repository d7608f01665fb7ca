"""Lattice scores against the sum over all segmentations, and on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import lattice
from caseflow.llm.lattice import BYTE, START, UNKNOWN, Lattice, score_texts
from caseflow.llm.tokens import tokenizer_path

PIECES = {START: 0.1, START + "a": 0.2, "a": 0.1, "ab": 0.15, "b": 0.05, "ba": 0.1, "bab": 0.02, "é": 0.08, START + "ab": 0.2}


def ways(word):
    """(probability, pieces) of every segmentation."""
    if not word:
        return [(1.0, [])]
    out = []
    for size in range(1, len(word) + 1):
        p = PIECES.get(word[:size])
        if p is None and size == 1:
            p = math.exp(UNKNOWN + len(word[0].encode()) * BYTE)
        out += [(p * q, [word[:size], *rest]) for q, rest in ways(word[size:])] if p else []
    return out


def test_all_segmentations():
    names = list(PIECES)
    found = Lattice(names, np.log(list(PIECES.values())))
    words = ["ab", "abab", "babba", "é", "aéb", "x", "東a", "", "a", "ababab"]
    assert found.log_probability(words)[0] == pytest.approx([math.log(sum(p for p, _ in ways(START + w))) for w in words])
    counts = np.arange(1.0, len(words) + 1)
    want = dict.fromkeys(names, 0.0)
    for word, n in zip(words, counts):
        all_ways = ways(START + word)
        for p, pieces in all_ways:
            for piece in pieces:
                if piece in want:
                    want[piece] += n * p / sum(q for q, _ in all_ways)
    assert found.expected_pieces(words, counts) == pytest.approx(list(want.values()))
    assert np.isfinite(found.log_probability(["ab" * 5000])).all()


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT", frequent)
    rng = random.Random(8)
    stems, ends = ["over", "under", "inter", "counter", "work", "play"], ["ing", "er", "ed", "able", "ation", "s"]
    rows = [(i, " ".join("".join(rng.choices(stems, k=3)) + rng.choice(ends) for _ in range(rng.randint(1, 40)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "The THE the"), (503, "The THE the"), (504, "ÉCOLE  x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = score_texts(docs, F.col("doc_id") % 5 != 2, tokenizer_path("piece_bpe_32k.model")).collect()
    assert len(out) == len(rows)
    tokens = {i: [*((t or "").encode().lower().split()), None] for i, t in rows}
    seen: dict = {}
    for i, t in rows:
        for w in tokens[i] if i % 5 != 2 else ():
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    for r in out:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in own))
        assert r.score < 0


def test_new_words_of_known_parts_beat_scrambled_ones(spark):
    rng = random.Random(9)
    stems, ends = ["over", "under", "inter", "counter", "work", "play"], ["ing", "er", "ed", "able", "ation", "s"]
    rows = [(i, "".join(rng.choices(stems, k=3)) + rng.choice(ends)) for i in range(600)]
    rows += [(1000 + i, "".join(rng.sample(w, len(w)))) for i, w in rows[:100]]  # same letters, other order
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id").between(100, 999), tokenizer_path("piece_bpe_32k.model")).collect()}
    assert sum(out[i] > out[1000 + i] for i in range(100)) > 95


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True), tokenizer_path("piece_bpe_32k.model")).collect() == []


def test_kinds_share_the_probability(spark):
    """Texts in the words of their own kind gain from telling kinds apart; the kinds of other texts don't matter."""
    rng = random.Random(3)
    kinds = {"a": [f"ka{i}" for i in range(40)], "b": [f"zo{i}" for i in range(40)], None: [f"mi{i}" for i in range(40)]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k) for i, k in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    train = F.col("doc_id") % 5 != 2
    path = tokenizer_path("piece_bpe_32k.model")
    plain = {r.doc_id: r for r in score_texts(docs, train, path).collect()}
    told = {r.doc_id: r for r in score_texts(docs, train, path, kind="lang").collect()}
    hidden = docs.withColumn("lang", F.when(train, F.col("lang")).otherwise("unheard of"))
    again = {r.doc_id: r.score for r in score_texts(hidden, train, path, kind="lang").collect()}
    assert len(told) == len(rows)
    for i, r in told.items():
        assert r.score > plain[i].score + 5 and r.score > r.base_score
        assert r[:6] == plain[i][:6] and r.score == pytest.approx(again[i])

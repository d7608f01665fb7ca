"""Toxicity on made-up insults, disguised spellings and held-out texts."""

from __future__ import annotations

import random

from caseflow.llm.toxicity import TERMS, Lexicon, fit, fold, score, weigh

BASE = Lexicon(dict.fromkeys(TERMS, 5.0))


def test_disguises_and_exceptions():
    found = BASE.automaton()
    assert fold("  Ѕtup1d,\n\tＩＤＩОT!​ ") == " stupid idiot "
    for text in ("you IDIOT", "1d10t", "іdіоt.", "(st​upid)", "ｍｏｒｏｎ"):
        assert weigh(found, text)[0] == 5.0
    for text in (None, "", "the trash can is full", "a class clown", "closer", "antistupid", "flame-retardant"):
        assert weigh(found, text)[0] == 0
    assert weigh(found, "put trash in the trash can, trash!") == (10.0, 7)


def test_exceptions_are_whole_phrases_within_a_sentence():
    found = BASE.automaton()
    for text in ("You are trash. Can you leave?", "You are trash canned", "what a clown! Cars are fine"):
        assert weigh(found, text)[0] == 5.0, text
    for text in ("Two trash cans.", "In the trash can.", "Clown cars!"):
        assert weigh(found, text)[0] == 0, text
    assert weigh(found, "One. Two... three!")[1] == 3


def test_digits_that_stand_for_letters():
    found = BASE.automaton()
    for text in ("c1own", "1oser", "worth1ess", "8itch", "6itch", "dis9usting", "dis6usting", "im8eci1e", "ldiot", "s1ut"):
        assert weigh(found, text)[0] == 5.0, text
    for text in ("a c1ass c1own", "a trash 6ag", "1689 or 1981", "a suit"):
        assert weigh(found, text)[0] == 0, text


def test_learned_terms_mark_held_out_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 200))
        toxic = i % 8 == 0
        if toxic:  # invented insults with changing endings
            for _ in range(rng.randint(2, 4)):
                text.insert(rng.randrange(len(text)), rng.choice(["vorpg", "snarkz"]) + rng.choice(["", "o", "en", "ly"]))
        rows.append((i, " ".join(text), int(toxic)))
        if i < 600:
            labels.append((i, int(toxic) if i % 50 else None))
    rows += [(1000, None, 0), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    lexicon = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    out = score(docs, lexicon).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert [r.doc_id for r in out if r.predicted != r.truth] == []


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    lexicon = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert lexicon == BASE and score(docs, lexicon).collect() == []
    one = spark.createDataFrame([(1, "you stupid worthless moron"), (2, "a fine day")], "doc_id long, text string")
    assert [r.predicted for r in score(one, lexicon).orderBy("doc_id").collect()] == [1, 0]

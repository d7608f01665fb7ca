"""Fingerprints against their definition, and the pairing of neighbours."""

from __future__ import annotations

import hashlib
import random

from caseflow.llm.fuzzy_hash import _alike, fingerprint, likeness, splice, with_next


def subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [max(row[j], row[j + 1]) if x != y else row[j] + 1 for j, y in enumerate(b)]
        for j in range(len(b)):
            row[j + 1] = max(row[j + 1], row[j])
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(200):
        a = "xyzw" + "".join(rng.choices("abc", k=rng.randint(0, 40)))
        b = "".join(rng.choices("abc", k=rng.randint(0, 40))) + "xyzw"
        assert _alike(a, b) == 2 * subsequence(a, b) / (len(a) + len(b))


def test_edits_change_little_and_other_texts_share_nothing():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    for size in (60, 400, 5000):
        a, b = (" ".join(rng.choices(words, k=size)) for _ in range(2))
        assert likeness(fingerprint(a), fingerprint(a[:100] + "!" + a[100:])) > 0.8
        assert likeness(fingerprint(a), fingerprint(splice(a, b))) > 0.45
        assert likeness(fingerprint(a), fingerprint(b)) < 0.2
    assert len(fingerprint("a" * 100_000)) < 300 and fingerprint("") == fingerprint(None)


def test_repetitive_and_very_short_texts():
    sentence = "Never repeat what was said before, unless it must be said again. "
    marks = {n: fingerprint(sentence * n) for n in (50, 400, 500, 800, 3000)}
    assert len(set(marks.values())) == len(marks)
    assert all(len(m.split(":")[1]) >= 24 for m in marks.values())
    other = fingerprint("Another line that comes again and again, for no good reason at all. " * 400)
    assert likeness(marks[400], other) < 0.2
    edited = fingerprint("!" + splice(sentence * 400, "completely different words follow here " * 400))
    assert likeness(marks[400], edited) > 0.3
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 10))) for _ in range(3000)]
    assert sum(likeness(fingerprint(a), fingerprint(b)) >= 0.5 for a, b in zip(words, words[1:])) < 5


def test_every_document_meets_the_next(spark):
    rng = random.Random(3)
    rows = [(i * 7 % 1009, "".join(rng.choices("abc é\n", k=rng.randint(0, 300)))) for i in range(1, 400)]
    rows += [(2000, None), (2001, ""), (None, "no key"), (3000, "same"), (3000, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = with_next(docs).collect()
    assert len(out) == len(rows)
    order = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        edited = splice(text, after)
        want.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text), fingerprint(edited),
                     likeness(fingerprint(text), fingerprint(edited)), likeness(fingerprint(text), fingerprint(after))))
    assert sorted(map(tuple, out), key=str) == sorted(want, key=str)


def test_one_and_no_document(spark):
    one = with_next(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert with_next(spark.createDataFrame([], "doc_id long, text string")).collect() == []

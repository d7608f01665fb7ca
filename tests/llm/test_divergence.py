"""Differences between sources, against counts made word by word."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caseflow.llm import divergence
from caseflow.llm.divergence import audit_sources

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least, ranks):
    counts, docs, groups = Counter(), Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts.update((lang, source, w) for w in words)
        docs.update((lang, w) for w in set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [w for (k, w), n in docs.items() if k == lang and n >= least]
        names = sorted(s for k, s in groups if k == lang)
        table = {s: {w: counts[lang, s, w] for w in kept} for s in names}
        table[None] = {w: sum(table[s][w] for s in names) for w in kept}
        share = {s: {w: 1 + 10 ** 9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for w, n in c.items()} for s, c in table.items()}
        for s in names:
            found = defaultdict(list)
            found["pair"] = [(-sum(abs(share[s][w] - share[o][w]) for w in kept), o) for o in names if o != s]
            found["term"] = [(share[None][w] - share[s][w], w) for w in kept if table[s][w] and share[s][w] > share[None][w]]
            for part, items in found.items():
                items.sort(key=lambda i: (i[0], i[1].encode()))
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items) if part == "pair" or i < ranks]
    return sorted(out)


def invented_documents(count):
    rng = random.Random(4)
    words = ["Der", "der", "and", "É", "é", "naïve", "東京", "x1y", "a-b", "\xa0", "zz", "Zz", "w|v", *(f"q{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["de", "fr", None, ""]),
             rng.choice(["s1", "s2", "é", None, "", "s3"])) for _ in range(count)]
    return [*rows, (None, "de", "empty"), ("", "xx", "a"), ("only here", "xx", "b"), ("12", "yy", "alone"), *rows[:4]]


@pytest.mark.parametrize("ranks,cells", [(50, 4_000_000), (3, 20)])
def test_equals_plain_counts(spark, ranks, cells, monkeypatch):
    monkeypatch.setattr(divergence, "COMPARED_CELLS", cells)
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 500)
    rows = invented_documents(300)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(4)
    # Many partitions, as large tables have, so that both sides of each join must be dealt alike.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        out = audit_sources(docs, 5, ranks).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert sorted(map(tuple, out)) == plain_audit(rows, 5, ranks)


def test_shares_stay_exact_for_huge_counts(spark):
    total, counts = 9 * 10 ** 15 // 2, [0, 7, 10 ** 13 + 3, 4 * 10 ** 15]
    want = [1 + 10 ** 9 * (c + 5) // (total + 5 * 1000) for c in counts]
    assert divergence._frequencies(np.array(counts), np.array(total + 5000)).tolist() == want
    df = spark.createDataFrame([(c, total, 1000) for c in counts], "c long, total long, v long")
    assert [r[0] for r in df.select(divergence._frequency("c", "total", "v")).collect()] == want


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []

"""Texts rearranged around a middle, against a plain regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseflow.llm.fill_in_middle import characters, fill_in_middle, original_text, unit_ends
from caseflow.llm.text_bytes import text_bytes

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_form(key, text):
    """(text, units, form, prefix characters, middle characters), one unit at a time."""
    text = text or ""
    digits = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return text, len(units), "plain", None, None
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if draws[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def invented_texts(count):
    rng = random.Random(11)
    parts = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x08", "\x0e", "\x1f", "!", "a", "bc", "é", "東京", "🙂", "\xa0", "　",
             "\x00", "<", "P>", "S", "<P", "<M>", "\x7f"]
    return [None, "", " ", "\n\n", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(count))]


def test_equals_the_regular_expression(spark):
    rows = [(i if i % 40 else None, t, i) for i, t in enumerate([*invented_texts(600), "word " * 9000, "x" * 70_000])]
    rows += rows[3:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source int").repartition(3)
    out = fill_in_middle(docs).withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
    want = sorted((s, k, *plain_form(k, t), t or "") for k, t, s in rows)
    key = [(r.source, r.doc_id, r.text, r.units, r.form, r.prefix_chars, r.middle_chars, r.back) for r in out]
    assert sorted(key, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_marks_count_and_find():
    rows = [t or "" for t in invented_texts(300)]
    bounds, raw = text_bytes(pa.array(rows).slice(2))
    ends, letters = unit_ends(bounds, raw), characters(raw)
    assert np.diff(ends.rank(bounds)).tolist() == [len(UNIT.findall(t)) for t in rows[2:]]
    assert np.diff(letters.rank(bounds)).tolist() == [len(t) for t in rows[2:]]
    places = [int(b) + len(t[:m.end()].encode()) - 1 for b, t in zip(bounds, rows[2:]) for m in UNIT.finditer(t)]
    assert ends.select(np.arange(len(places))).tolist() == places


def test_empty_table_and_clashing_columns(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "a", 2)], "doc_id long, text string, units int"))

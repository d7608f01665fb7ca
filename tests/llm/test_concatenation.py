"""Token streams cut into rows, against the tokenizer and the rows' promises."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import concatenation
from caseflow.llm.byte_level import ByteLevelEncoder
from caseflow.llm.concatenation import Windows, concatenate
from caseflow.llm.tokens import tokenizer_path

#: Parts of invented texts that the vocabulary's split rule treats in different ways.
PARTS = ["a", "b", "É", "é", "×", "÷", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "　", "'s", "'",
         "'ll", "1", "½", "東", ".", ",", "-", "<|endoftext|>", "<|", "|>", "the", "Word", "\x00", "🙂", "ª", "_"]


def texts(count: int, seed: int) -> list:
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(count))]


def test_encoder_equals_the_tokenizer():
    encoder = ByteLevelEncoder(tokenizer_path("byte_bpe_50k.json"))
    rows = texts(8000, 3)
    offsets, ids = encoder.encode(pa.array(rows, pa.string()))
    want = encoder._tokenizer.encode_batch_fast([t or "" for t in rows], add_special_tokens=False)
    for i, found in enumerate(want):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == found.ids, repr(rows[i])


@pytest.mark.parametrize("capacity,block", [(8, 40), (8, 4_000_000), (50, 300), (100_000, 100)])
def test_rows_hold_every_id_once(spark, capacity, block, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(concatenation, "BLOCK_BYTES", block)
    path = tokenizer_path("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate([*texts(200, 5), "word " * 300])]
    rows += rows[7:9]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    out = concatenate(docs, path, capacity, end_id=1).collect()
    total = sum(len(encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    sizes = sorted((len(r.ids) // 4 for r in out), reverse=True)
    assert sum(sizes) == total and len({r.sequence_id for r in out}) == len(out)
    assert all(n == capacity or n & (n - 1) == 0 for n in sizes) and sizes.count(capacity) >= total // capacity
    found: dict = {}
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert [p.offset for p in r.pieces] == np.cumsum([0, *(p.length for p in r.pieces)])[:-1].tolist()
        assert sum(p.length for p in r.pieces) == len(ids)
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.start, p.doc_tokens, ids[p.offset:p.offset + p.length]))
    for key in {r[0] for r in rows} - {None}:
        want = [encode(t or "", add_special_tokens=False).ids + [1] for k, t, _ in rows if k == key]
        parts = sorted(found[key])
        assert sum(len(w) for w in want) == sum(len(p[2]) for p in parts)
        if len(want) == 1:
            assert [i for p in parts for i in p[2]] == want[0] and {p[1] for p in parts} == {len(want[0])}


def test_rest_is_cut_at_powers_of_two():
    windows = Windows(2 * 10 + 7, 10)
    number, start, end = windows.within(0, 27)
    assert number.tolist() == [0, 1, 2, 3, 4] and (end - start).tolist() == [10, 10, 4, 2, 1]
    assert [a.tolist() for a in windows.within(19, 25)] == [[1, 2, 3], [10, 20, 24], [20, 24, 26]]


def test_empty_table_and_clashing_columns(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    assert concatenate(spark.createDataFrame([], "doc_id long, text string"), path, 8, 1).collect() == []
    with pytest.raises(ValueError):
        concatenate(spark.createDataFrame([(1, "a")], "length long, text string"), path, 8, 1, keep=("length",))

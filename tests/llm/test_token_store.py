"""Exact round trips through the token store."""

from __future__ import annotations

import os

import numpy as np

from caseflow.llm.token_store import PerfectHash, find_documents, read_ids, write_store
from caseflow.llm.tokens import tokenizer_path


def test_perfect_hash():
    keys = np.random.default_rng(0).integers(0, 2 ** 63, 5000, np.uint64)
    found = PerfectHash.build(keys)
    assert sorted(found.slots(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer_path()).encode
    rows = [(i, f"Text number {i}, " * (i % 50)) for i in range(1, 700)]
    rows += [(None, "no key"), (800, None), (801, ""), (802, "b"), (802, "a"), (802, "a"), (-5, "first"),
             (2 ** 63 - 2, "last " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    path = os.path.join(scratch_dir, "store")
    write_store(docs, path, tokenizer_path(), 2)
    wanted = spark.createDataFrame([(k, 0) for k in {k for k, _ in rows}] + [(802, 1), (802, 2), (5555, 0)],
                                   "key long, turn int")
    out = read_ids(path, find_documents(spark, path, wanted)).collect()
    assert len(out) == len(rows)
    start = 0
    for row, (key, text) in zip(sorted(out, key=lambda r: r.start),
                                sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.key, row.start, row.length) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    write_store(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path(), 2)
    keys = spark.createDataFrame([(1, 0)], "key long, turn int")
    assert read_ids(path, find_documents(spark, path, keys)).collect() == []

"""Packing against its promises: every token placed once, no gap, few rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.packing import Places, join_pieces, pack, plan_rows
from caseflow.llm.tokens import token_pieces, tokenizer_path

TEXTS = [(1, "Hello world, it's fine"), (2, None), (3, ""), (4, " \t\n "), (5, "a " * 30), (5, "a " * 30),
         (None, "don't…  stop!"), (7, "naïve café <|endoftext|> ½ 　x 東京 é"), (8, "word " * 5)]


def check_layout(rows, capacity):
    at: dict = {}
    for r in rows:
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in at.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(at)


def test_pieces_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = tokenizer_path()
    encode = Tokenizer.from_file(path).encode
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = token_pieces(docs, path, 1, 8).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 8 and r.start == r.piece * 8
        found.setdefault(r.doc_id, []).extend(ids)
    for key, text in TEXTS:
        want = encode(text or "", add_special_tokens=False).ids + [1]
        if key == 5:
            assert sorted(found[key]) == sorted(want * 2)
        else:
            assert found[key] == want


def test_pack_places_every_piece_once(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 64), "x") for i in range(3000)] + [(9999, 50, "x")] * 4
    df = spark.createDataFrame(rows, "id long, length long, note string")
    out = pack(df, 64).collect()
    assert sorted((r.id, r.length, r.note) for r in out) == sorted(rows)
    used = check_layout(out, 64)
    assert used <= 1.02 * sum(r[1] for r in rows) / 64 + 1


def test_rows_hold_the_ids_of_their_pieces(spark):
    df = spark.createDataFrame([(i % 70, 1 + i % 16) for i in range(500)], "doc_id long, length long")
    # Each id tells its document and its place in the piece.
    ids = F.udf(lambda d, n: (d * 100 + np.arange(n)).astype("<u4").tobytes(), "binary")("doc_id", "length")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # sequences go on across batches
    try:
        out = join_pieces(pack(df.withColumn("ids", ids), 40)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({r.sequence_id for r in out}) == len(out)
    for r in out:
        want = [p.doc_id * 100 + i for p in r.pieces for i in range(p.length)]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and len(want) <= 40
        assert [p.offset for p in r.pieces] == np.cumsum([0, *(p.length for p in r.pieces)])[:-1].tolist()
    assert sorted((p.doc_id, p.length) for r in out for p in r.pieces) == sorted(map(tuple, df.collect()))


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    for n in (6, 3, 2, 2):  # greedy gives 6 + 3; 6 + 2 + 2 fills the row
        counts[n] += 1
    assert plan_rows(counts, 10)[0] == ({6: 1, 2: 2}, 1)


def test_places_cover_ranks_without_overlap():
    rng = np.random.default_rng(3)
    counts = np.concatenate([[0], rng.integers(0, 40, 50)])
    places = Places(plan_rows(counts, 50))
    size = np.repeat(np.arange(51), counts)
    rank = np.concatenate([np.arange(c) for c in counts])
    sequence, offset = places.find(size, rank)
    cells = np.concatenate([s * 50 + o + np.arange(n) for s, o, n in zip(sequence, offset, size)])
    assert len(np.unique(cells)) == len(cells) and (offset + size <= 50).all()


def test_empty_and_refused_input(spark):
    empty = spark.createDataFrame([], "id long, length long")
    assert pack(empty, 16).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 17)], "id long, length long"), 16)
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 3, 0)], "id long, length long, offset long"), 16)


def test_packed_table_round_trip(spark):
    from caseflow.llm.queries import packed_documents
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = packed_documents(spark, tables).collect()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect()
    assert {r.doc_id for r in out} == {d[0] for d in docs}
    assert check_layout(out, 4096) <= sum(r.length for r in out) / 4096 * 1.01 + 1
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer_path()).encode
    texts = dict(docs)
    for r in out[:40]:
        ids = (encode(texts[r.doc_id], add_special_tokens=False).ids + [1])[r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())

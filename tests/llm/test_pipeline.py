"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from caseflow.llm import queries
from caseflow.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9))) for _ in range(500)]
    passage = " ".join(rng.choices(words, k=60))
    out = []
    for i in range(120):
        text = " ".join(rng.choices(words, k=200))
        if i % 10 == 3:
            text += " " + passage
        out.append((i, text, "en", "ab"[i % 2], len(text)))
    out += [(200 + i, out[i][1], "en", "a", 0) for i in range(10)]
    out += [(300, "you stupid idiot, you worthless moron", "en", "b", 0), (301, None, None, None, None), (302, "", "en", "b", 0),
            (5, out[5][1], "en", "b", 0), (None, "a text without an id", "en", "a", 0)]
    return out, passage


def test_stages(spark, scratch_dir):
    given, passage = rows()
    spark.createDataFrame(given, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch_dir)
        if stage is not corpus_pipeline.pack:
            assert result.dtypes == docs.dtypes
        result.write.parquet(f"{scratch_dir}/{stage.__name__}")
        docs = spark.read.parquet(f"{scratch_dir}/{stage.__name__}")
        kept[stage.__name__] = docs.collect()
    packed = kept.pop("pack")
    ids = {name: sorted((r.doc_id for r in found), key=str) for name, found in kept.items()}
    assert ids["drop_toxic"] == sorted((r[0] for r in given if r[0] != 300), key=str)
    # 301 and 302 are both without words, so they form a group.
    assert ids["drop_near_duplicates"] == sorted([*range(120), 301, None], key=str)
    assert ids["drop_repeated_passages"] == ids["drop_near_duplicates"]
    assert sum(passage in (r.text or "") for r in kept["drop_repeated_passages"]) == 1
    # The rows hold the tokens of every text that the mix takes, as often as it takes it.
    encode = Tokenizer.from_file(tokenizer_path()).encode
    pieces = {(p.doc_id, p.start, r.ids[4 * p.offset:4 * (p.offset + p.length)]) for r in packed for p in r.pieces}
    assert pieces == {(r.doc_id, 0, np.array(encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                      for r in kept["mix_sources"]}
    assert sorted((p.doc_id for r in packed for p in r.pieces), key=str) == ids["mix_sources"]


def test_empty_corpus(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
    assert queries.mixed_texts(spark.read.parquet(f"{scratch_dir}/documents.parquet")).collect() == []

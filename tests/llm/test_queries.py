"""The operations on the standard tables, against SQL or a plain recount."""

from __future__ import annotations

import os
import zlib

import duckdb
import numpy as np
import pytest

from caseflow.llm import queries
from caseflow.llm.tokens import tokenizer_path
from tests.support import diff, tables_dir


def sql_rows(sql, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(tables, 'documents.parquet')}')")
    found = con.execute(sql)
    return [d[0] for d in found.description], found.fetchall()


@pytest.mark.parametrize("query,sql", [(queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL),
                                       (queries.rearranged_documents, queries.REARRANGED_DOCUMENTS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, query, sql, folder):
    out = query(spark, tables_dir(folder))
    columns, want = sql_rows(sql, tables_dir(folder))
    assert out.columns == columns
    assert diff([tuple(r) for r in out.collect()], want, digits=17) is None


def test_mixed_texts_take_any_further_columns(spark):
    names = ["id", "from", "copies", "copy", "text_hash", "row", "col", "position"]
    docs = spark.createDataFrame([(i, "w " * 9, "s", *[i] * len(names)) for i in range(20)], ["doc_id", "text", "source", *names])
    out = queries.mixed_texts(docs)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))


def test_concatenated_documents(spark):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode
    tables = tables_dir("odd")
    rows = queries.concatenated_documents(spark, tables).collect()
    texts = dict(sql_rows("SELECT doc_id, coalesce(text, '') FROM documents", tables)[1])
    ids = {k: np.array([*encode(t, add_special_tokens=False).ids, 1], "<u4") for k, t in texts.items()}
    parts: dict = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        parts.setdefault(r.doc_id, []).append((r.start, r.length))
    assert parts.keys() == texts.keys()
    for key, own in parts.items():
        own.sort()
        assert [s for s, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(own[-1]) == len(ids[key])

"""How the words of each source differ from those of its language.

Only counts matter: words that a source and its language hold equally often differ
equally.  So words are grouped into cells by these two counts, the difference is worked
out once for each cell, and cells are ranked by how many words lie in those before
them.  Single words come back only for the cells that reach the report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text_bytes import text_bytes
from caseflow.llm.tokens import slices
from caseflow.sinks.files import materialize

#: Parts of a whole in which frequencies are stated, and what is added to each count.
SCALE, ADDED = 1_000_000_000, 5
#: Bytes of text counted at once.
COUNTED_BYTES = 16_000_000
#: Counts that a task compares between all sources at once.
COMPARED_CELLS = 4_000_000

#: Letters in lower case and all bytes beyond ASCII as they are; 0 parts words.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(row, word) of every word."""
    bounds, raw = text_bytes(texts)
    folded = _FOLDED[raw]
    inside = folded != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    starts[first] = inside[first]
    # Without what parts them, the words lie side by side.
    place = np.append(np.cumsum(inside) - inside, np.count_nonzero(inside))
    at = np.flatnonzero(starts)
    ends = np.append(place[at], place[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(folded[inside])])
    return np.searchsorted(bounds, at, "right") - 1, words


def count_words(docs: DataFrame) -> DataFrame:
    """``n`` and ``docs`` (documents) of each ``term`` by ``lang`` and ``source``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", COUNTED_BYTES)):
            row, words = _words(batch.column("text"))
            coded = words.dictionary_encode()
            table = pa.table({"row": row, "term": coded.indices})
            table = table.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            group = pa.StructArray.from_arrays([batch.column("lang").dictionary_encode().indices,
                                                batch.column("source").dictionary_encode().indices], ["lang", "source"])
            of = group.take(table["row"].combine_chunks())
            table = pa.table({"lang": of.field("lang"), "source": of.field("source"), "term": table["term"],
                              "n": table["count_all"]})
            table = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
            names = [batch.column(c).dictionary_encode().dictionary for c in ("lang", "source")]
            found = pa.table({"lang": names[0].take(table["lang"].combine_chunks()),
                              "source": names[1].take(table["source"].combine_chunks()),
                              "term": coded.dictionary.take(table["term"].combine_chunks()).cast(pa.string()),
                              "n": table["n_sum"], "docs": table["count_all"]})
            yield from found.to_batches(max_chunksize=100_000)

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _frequency(count: str, total: str, terms: str) -> Column:
    """Smoothed share of ``total`` in whole parts of SCALE, at least 1; exact at any size."""
    return F.expr(f"1 + cast({SCALE} * cast({count} + {ADDED} as decimal(19, 0)) as decimal(30, 0))"
                  f" div cast({total} + {ADDED} * {terms} as decimal(20, 0))")


def _frequencies(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The same for arrays of whole numbers: ``counts`` + ADDED in parts of ``whole``."""
    rest, out = counts + ADDED, np.zeros(np.broadcast(counts, whole).shape, np.int64)
    out += rest // whole
    rest = rest % whole
    for _ in range(3):  # three digits at a time, so that nothing overflows
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return 1 + out


def source_distances(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed difference of each two sources of a language.

    ``kept`` holds ``n`` by lang, source and term; ``sizes`` lists all sources with
    ``total`` and ``terms``.  The words are dealt to blocks, so one block's
    table of words by sources stays small whatever the input.
    """
    widest = sizes.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    blocks = 1 + (widest or 0) // COMPARED_CELLS
    # Both sides must number the blocks in one type, or they would be dealt out differently.
    words = kept.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("long").alias("block"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    sources = sizes.select("lang", "source", "total", "terms", F.explode(numbers).alias("block"))

    def compare(words: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        lang = sources["lang"].slice(0, 1).combine_chunks()
        coded = words["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(coded.dictionary), len(names)), np.int64)
        source = pc.index_in(words["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
        counts[coded.indices.to_numpy(), source] = words["n"].to_numpy()
        if len(counts):
            whole = sources["total"].to_numpy() + ADDED * sources["terms"].to_numpy()
            counts = _frequencies(counts, whole)
        sums = np.stack([np.abs(counts - counts[:, i:i + 1]).sum(axis=0) for i in range(len(names))])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": lang.take(pa.array(np.zeros(len(one), np.int64))), "source": names.take(pa.array(one)),
                         "item": names.take(pa.array(other)), "value": sums[one, other]})

    parts = words.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(kept: DataFrame, sizes: DataFrame, ranks: int) -> DataFrame:
    """(lang, source, item, value, rank): the words that a source uses more often than its
    language, by how much, only to rank ``ranks``."""
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("held")).join(sizes, group)
    cells = cells.withColumn("value", _frequency("n", "total", "terms") - _frequency("lang_n", "lang_total", "terms"))
    cells = materialize(cells.where("value > 0").select(*group, "n", "lang_n", "held", "value"), "count-cells")
    # Cells of one value count as one; no more values than ranks can reach the report.
    values = cells.groupBy(*group, "value").agg(F.sum("held").alias("held"))
    order = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = values.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= ranks)
    earlier = F.coalesce(F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("earlier", earlier).where(F.col("earlier") < ranks)
    reached = cells.join(values.select(*group, "value", "earlier"), [*group, "value"])
    items = kept.join(reached, [*group, "n", "lang_n"]).select(*group, F.col("term").alias("item"), "value", "earlier")
    turn = F.row_number().over(Window.partitionBy(*group, "value").orderBy("item"))
    items = items.withColumn("turn", turn).where(F.col("turn") <= ranks)
    return items.select(*group, "item", "value", (F.col("earlier") + F.col("turn")).alias("rank")).where(F.col("rank") <= ranks)


def audit_sources(docs: DataFrame, least_docs: int = 30, ranks: int = 50) -> DataFrame:
    """How the word frequencies of sources differ within each language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, every row is
    a document, and other columns are ignored.  Words are runs of letters and of
    characters beyond ASCII, A-Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents.  Returned are ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``.  Part ``pair`` lists all other sources of the language, by summed
    difference; part ``term`` the words that the source uses more often than the language,
    to rank ``ranks``.  Ties follow the bytes of the item.  A source that is alone in its
    language and holds no kept word gives no row; an empty table gives none.
    """
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    term = Window.partitionBy("lang", "term")
    counts = count_words(plain).withColumn("lang_docs", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
    counts = counts.withColumn("new", F.row_number().over(term.orderBy("source")) == 1).where(F.col("lang_docs") >= least_docs)
    kept = materialize(counts.select("lang", "source", "term", "n", "lang_n", "new"), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("new").alias("terms"))
    sizes = (plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
             .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms"))))
    sizes = materialize(sizes, "source-sizes")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, sizes).withColumn("rank", F.row_number().over(by_value))
    found = pairs.select("*", F.lit("pair").alias("part")).unionByName(
        telling_terms(kept, sizes, ranks).select("*", F.lit("term").alias("part")))
    return found.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))

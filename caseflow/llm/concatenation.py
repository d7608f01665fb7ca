"""Training rows cut from the documents' tokens laid end to end.

Each task writes the ids of its documents as blocks.  A first prefix sum runs over
the blocks within a task, a second over the tasks' totals; together they give every
block its place in the whole stream.  Fixed windows then cut the stream: a
window inside one block is a row at once, and only the boundary records, the
parts of windows that reach over the edge of a block, travel to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.byte_level import byte_level_encoder
from caseflow.llm.packing import join_pieces
from caseflow.llm.tokens import binary_array, slices, with_end
from caseflow.sinks.files import materialize

#: Bytes of text in a block, about; a longer document is a block of its own.
BLOCK_BYTES = 4_000_000


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int, keep: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """Documents' ids in blocks: ``task``, ``at`` (ids of the task before the block),
    ``tokens``, ``ids`` and ``documents`` (``keep``, and where each begins in the block).

    ``end_id`` closes each document; a null text counts as empty.  Write the result
    before use: its numbering belongs to one run of the tasks.
    """
    members = T.StructType([*(docs.schema[c] for c in keep), T.StructField("at", T.LongType())])
    schema = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("at", T.LongType()),
                           T.StructField("tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("documents", T.ArrayType(members))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        width = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        task, at = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, "__text", BLOCK_BYTES)):
            offsets, ids = with_end(*encoder.encode(batch.column("__text")), end_id)
            own = pa.StructArray.from_arrays([*(batch.column(c) for c in keep), pa.array(offsets[:-1])], members.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int32()), pa.array([at]), pa.array([len(ids)]),
                 binary_array(np.array([0, len(ids)]), ids.astype(width, copy=False)),
                 pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)], names=schema.names)
            at += len(ids)

    return docs.select(*keep, docs[text].cast("string").alias("__text")).mapInArrow(encode, schema)


class Windows:
    """The rows that cut a stream of ``total`` ids.

    All are ``capacity`` long.  What is left over at the end is parted into rows
    whose lengths are powers of two, so that no row needs padding.
    """

    def __init__(self, total: int, capacity: int):
        self.capacity, self.whole = capacity, total // capacity
        rest = total % capacity
        sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.ends = self.whole * capacity + np.cumsum(sizes, dtype=np.int64)
        self.starts = self.ends - np.array(sizes, np.int64)

    def within(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number, start, end) of the rows that hold any of the ids from ``first`` to before ``last``."""
        number = np.arange(first // self.capacity, min(self.whole, -(-last // self.capacity)))
        late = np.flatnonzero((self.starts < last) & (self.ends > first))
        return (np.concatenate([number, self.whole + late]),
                np.concatenate([number * self.capacity, self.starts[late]]),
                np.concatenate([(number + 1) * self.capacity, self.ends[late]]))


def concatenate(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """All documents' ids in rows of ``capacity``: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit.  ``pieces`` lists the parts of
    documents in a row: the columns ``keep``, ``start`` (the document's ids before
    the part), ``length``, ``doc_tokens`` (the document's ids in all) and ``offset``
    in the row.  A document is its text's ids and ``end_id``; null and empty texts
    are ``end_id`` alone, repeated rows each take their place, and no rows give
    no rows.  Only the last ids, fewer than ``capacity``, lie in shorter rows; the
    length of those is a power of two.
    """
    own = ("start", "length", "doc_tokens", "offset", "at", "ids", "sequence_id", "__text")
    if clash := set(own) & set(keep):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    if capacity < 1:
        raise ValueError("a row must hold at least one token")
    blocks = materialize(token_blocks(docs, tokenizer, end_id, keep, text), "token-blocks")
    # One total for each task that read the documents.
    totals = blocks.groupBy("task").agg(F.sum("tokens").alias("tokens")).orderBy("task").collect()
    sizes = np.array([r.tokens for r in totals], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.array([r.task for r in totals]), np.cumsum(sizes) - sizes, Windows(int(sizes.sum()), capacity)))

    members = [*(docs.schema[c] for c in keep), *(T.StructField(n, T.LongType()) for n in own[:4])]
    names = [f.name for f in members]
    number, ids_field = T.StructField("sequence_id", T.LongType()), T.StructField("ids", T.BinaryType())
    rows = T.StructType([number, ids_field, T.StructField("pieces", T.ArrayType(T.StructType(members)))])
    parts = T.StructType([number, ids_field, *members])

    def cut(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        tasks, before, windows = shared.value
        for batch in batches:
            task, at, tokens, ids, documents = batch.columns
            for i in range(len(batch)):
                first = int(before[np.searchsorted(tasks, task[i].as_py())]) + at[i].as_py()
                last = first + tokens[i].as_py()
                held = np.frombuffer(ids[i].as_buffer(), np.uint8)
                held = held.view(f"<u{len(held) // (last - first)}")
                own = documents[i].values
                begins = first + own.field("at").to_numpy()
                row, start, end = windows.within(first, last)
                inner = np.flatnonzero((start >= first) & (end <= last))
                edges = np.union1d(begins, start[start > first])
                length = np.diff(np.append(edges, last))
                document = np.searchsorted(begins, edges, "right") - 1
                at_row = np.searchsorted(start, edges, "right") - 1
                size = np.diff(np.append(begins, last))
                values = [*(own.field(c).take(pa.array(document)) for c in keep), pa.array(edges - begins[document]),
                          pa.array(length), pa.array(size[document]), pa.array(edges - start[at_row])]
                complete = np.isin(at_row, inner)
                if not whole:
                    some = np.flatnonzero(~complete)
                    for j in some:
                        data = held[edges[j] - first:edges[j] - first + length[j]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(row[at_row[j:j + 1]]), pa.array([data.astype("<u4").tobytes()], pa.binary()),
                             *(v.slice(j, 1) for v in values)], names=parts.names)
                elif len(inner):
                    pieces = np.flatnonzero(complete)
                    bounds = np.append(start[inner], end[inner[-1]]) - first
                    listed = pa.StructArray.from_arrays([v.slice(pieces[0], len(pieces)) for v in values], names)
                    cuts = np.searchsorted(at_row[pieces], np.append(inner, inner[-1] + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[inner]), binary_array(bounds - bounds[0], held[bounds[0]:bounds[-1]].astype("<u4")),
                         pa.ListArray.from_arrays(pa.array(cuts), listed)], names=rows.names)

    inside = blocks.mapInArrow(lambda batches: cut(batches, True), rows)
    across = join_pieces(blocks.mapInArrow(lambda batches: cut(batches, False), parts))
    return inside.union(across)

"""Context-triggered piecewise hashing: fingerprints that survive edits.

A hash rolling over the last few bytes sets the chunk borders, so a border
depends only on the text around it.  Each chunk gives one character of the
signature.  Texts are alike as far as their signatures at the same block size are,
measured by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from caseflow.sinks.files import materialize

WINDOW = 7
SMALLEST_BLOCK = 1
#: Chunks a signature has at most; the block size doubles until they are no more.
MOST_CHUNKS = 96
#: A block size that leaves fewer than one border in so many tells nothing: the text repeats itself.
LOST_BORDERS = 8
#: Neighbouring characters that two signatures must share to be alike at all.
COMMON_RUN = 4
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_FACTOR = np.uint32(0x01000193)
_INVERSE = np.uint32(pow(0x01000193, -1, 2 ** 32))
_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block`` of the whole text (null: empty)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return f"{SMALLEST_BLOCK}::"
    rolling = np.zeros(len(data), np.uint32)
    for back in range(min(WINDOW, len(data))):
        rolling[back:] = rolling[back:] * _FACTOR + data[:len(data) - back]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(12)
    block, borders = SMALLEST_BLOCK, np.arange(len(data))
    while len(borders) >= MOST_CHUNKS:
        fewer = borders[rolling[borders] % np.uint32(2 * block) == 2 * block - 1]
        if len(fewer) * LOST_BORDERS < len(borders):
            break
        block, borders = 2 * block, fewer
    wide = borders[rolling[borders] % np.uint32(2 * block) == 2 * block - 1]
    if len(borders) >= MOST_CHUNKS:
        # Repeated passages have all their borders or none.  The commonest border stays, then every second of
        # these, and so on; a chunk is then the same number of repeats wherever it begins.
        kinds, counts = np.unique(rolling[borders], return_counts=True)
        borders = borders[rolling[borders] == kinds[counts.argmax()]]
        while len(borders) >= MOST_CHUNKS:
            block, borders = 2 * block, borders[1::2]
        wide = borders[1::2]
    powers, inverse = (np.cumprod(np.full(len(data), f, np.uint32), dtype=np.uint32) for f in (_FACTOR, _INVERSE))
    sums = np.concatenate([[np.uint32(0)], np.cumsum(rolling * powers, dtype=np.uint32)])
    return f"{block}:{_signature(sums, inverse, borders)}:{_signature(sums, inverse, wide)}"


def _signature(sums: np.ndarray, inverse: np.ndarray, borders: np.ndarray) -> str:
    """One character for each chunk, from the hashes around all its bytes in their order."""
    cuts = np.unique(np.concatenate([[0], borders + 1, [len(inverse)]]))
    chunks = (sums[cuts[1:]] - sums[cuts[:-1]]) * inverse[cuts[:-1]]
    chunks ^= chunks >> np.uint32(15)
    chunks *= np.uint32(0x297A2D39)
    return _LETTERS[(chunks ^ (chunks >> np.uint32(17))) >> np.uint32(3) & np.uint32(63)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """From 0 (nothing in common, or block sizes too far apart) to 1 (equal)."""
    if a == b:
        return 1.0
    (size_a, *own), (size_b, *other) = a.split(":"), b.split(":")
    size_a, size_b = int(size_a), int(size_b)
    if size_a == size_b:
        return max(_alike(own[0], other[0]), _alike(own[1], other[1]))
    if size_a == 2 * size_b:
        return _alike(own[0], other[1])
    return _alike(own[1], other[0]) if size_b == 2 * size_a else 0.0


def _alike(a: str, b: str) -> float:
    """1 less the share of characters to delete and insert to turn a into b."""
    parts = {a[i:i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i:i + COMMON_RUN] in parts for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every  # zero bits: characters of a in the longest common subsequence so far
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & every
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def splice(text: str | None, following: str | None) -> str:
    """``text`` with its last third (rounded down) replaced by as many first characters of ``following``."""
    text, third = text or "", len(text or "") // 3
    return text[:len(text) - third] + (following or "")[:third]


def with_next(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every document, of the next one by descending key, and of a splice of both.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  After the last document
    comes the first.  Rows without a key come last, rows sharing a key in the
    order of their texts; a null text is empty.
    """
    ordered = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(F.desc("key")).sortWithinPartitions(F.desc("key"), "text")
    kind = ordered.schema["key"].dataType
    found = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("role", T.StringType()), T.StructField("key", kind),
        T.StructField("text", T.StringType()), *_RESULT])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                rows = []
                for key_value, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    mark = fingerprint(value)
                    if last is None:
                        rows.append((part, "head", None, value, *[None] * 6))
                    else:
                        rows.append((part, "done", last[0], None, *_compared(last[1], last[2], value, mark)))
                    last = (key_value, value, mark)
                yield _batch(rows, found)
        if last is not None:
            yield _batch([(part, "tail", last[0], last[1], *[None] * 6)], found)

    rows = materialize(ordered.mapInArrow(compare, found), "fingerprints")
    # The last document of each task meets the first of the next: one row for each task.
    parts = sorted(r.part for r in rows.where("role = 'head'").select("part").collect())
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, following int")
    tails = rows.where("role = 'tail'").select("part", "key", "text").join(after, "part")
    heads = rows.where("role = 'head'").select(F.col("part").alias("following"), F.col("text").alias("next"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(k, *_compared(t, fingerprint(t), n, fingerprint(n))) for k, t, n in zip(
                *(c.to_pylist() for c in batch.columns))], closed)

    closed = T.StructType([T.StructField("key", kind), *_RESULT])
    last = tails.join(heads, "following").select("key", "text", "next").mapInArrow(close, closed)
    return rows.where("role = 'done'").select(*last.columns).union(last).withColumnRenamed("key", key)


_RESULT = [T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
           T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
           T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())]


def _compared(text: str, mark: str, following: str, next_mark: str) -> tuple:
    edited = splice(text, following)
    edited_mark = fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)],
                                      names=schema.names)

"""Packing token sequences into fixed-length training rows.

Best-two-fit: a row is filled greedily with the longest pieces that fit; then
its shortest piece gives way to two unpacked pieces that together fill the gap
more tightly.  Only the number of pieces of each length matters for that, so
the rows are planned on the table of lengths (at most ``capacity`` entries at
any input size) and the pieces are then dealt to the planned places in
parallel.  ``join_pieces`` then builds the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tokens import binary_array, slices
from caseflow.sinks.files import materialize

#: The pieces are numbered in about so many groups besides one for each length.
GROUPS = 10_000


def plan_rows(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Rows to build: ({length: pieces of it}, number of equal rows).

    ``counts[n]`` is the number of pieces of length n.
    """
    left = counts.astype(np.int64).copy()
    lengths = np.arange(capacity + 1)
    rows = []
    while left.any():
        free = left.copy()
        below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        row: dict[int, int] = {}
        gap = capacity
        size = int(below[gap])
        while size:
            if free[size]:
                used = int(min(gap // size, free[size]))
                row[size] = used
                free[size] -= used
                gap -= used * size
                size = int(below[min(gap, size - 1)])
            else:
                size = int(below[size - 1])
        if gap and sum(row.values()) > 1:
            last = min(row)
            pair = _closest_pair(free, lengths, last, gap + last)
            if pair:
                row[last] -= 1
                for size in pair:
                    row[size] = row.get(size, 0) + 1
                row = {k: v for k, v in row.items() if v}
        times = min(int(left[k]) // v for k, v in row.items())
        for k, v in row.items():
            left[k] -= times * v
        rows.append((row, times))
    return rows


def _closest_pair(free: np.ndarray, lengths: np.ndarray, least: int, room: int) -> tuple[int, int] | None:
    """Two free pieces, together over ``least`` and as near ``room`` as possible."""
    below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
    first = np.flatnonzero(free[:room] > 0)
    second = below[np.minimum(room - first, first)]
    same = (second == first) & (free[first] < 2)
    second[same] = below[np.maximum(first[same] - 1, 0)]
    total = np.where(second > 0, first + second, 0)
    if not len(total) or total.max() <= least:
        return None
    best = int(total.argmax())
    return int(first[best]), int(second[best])


class Places:
    """Where the n-th piece of a length goes, for every length."""

    SHIFT = 44

    def __init__(self, rows: list[tuple[dict[int, int], int]]):
        taken: dict[int, int] = {}
        entries = []
        sequence = 0
        for row, times in rows:
            offset = 0
            for size, pieces in sorted(row.items(), reverse=True):
                start = taken.get(size, 0)
                entries.append(((size << self.SHIFT) + start, start, times, sequence, offset))
                taken[size] = start + times * pieces
                offset += size * pieces
            sequence += times
        self.table = np.array(sorted(entries), np.int64).reshape(-1, 5)
        self.sequences = sequence

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces number ``rank`` (from 0) of ``size``."""
        at = np.searchsorted(self.table[:, 0], (size << self.SHIFT) + rank, "right") - 1
        _, start, times, sequence, offset = self.table[at].T
        turn = rank - start
        return sequence + turn % times, offset + turn // times * size


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``; the rows of a sequence lie side by
    side from offset 0.  All other columns pass through, repeated rows each
    get a place of their own, and an empty input gives an empty result.  Each
    length must lie between 1 and ``capacity``.
    """
    if clash := {"sequence_id", "offset", "__group", "__rank"} & set(pieces.columns):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    spark = pieces.sparkSession
    rows = materialize(pieces, "pieces")
    # One entry for each length, so at most `capacity` rows reach the driver.
    found = rows.groupBy(F.col(length).alias("n")).count().limit(capacity + 2).collect()
    if any(r.n is None or not 1 <= r.n <= capacity for r in found):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for r in found:
        counts[r.n] = r["count"]
    places = Places(plan_rows(counts, capacity))

    groups = np.maximum(1, counts * GROUPS // max(1, counts.sum()))
    orderable = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    mark = F.xxhash64(*orderable)
    numbered = rows.withColumn(
        "__group", F.pmod(mark, F.element_at(F.lit(groups.tolist()), F.col(length).cast("int") + 1)))
    sizes = numbered.groupBy(F.col(length).alias("n"), "__group").count().collect()
    before = np.zeros(int(groups.sum()), np.int64)
    first = np.cumsum(groups) - groups
    for r in sizes:
        before[first[r.n] + r["__group"]] = r["count"]
    total = np.cumsum(before) - before
    before = total - total[np.repeat(first, groups)]
    shared = spark.sparkContext.broadcast((places, before, first))

    window = Window.partitionBy(length, "__group").orderBy(mark, *orderable)
    ranked = numbered.withColumn("__rank", F.row_number().over(window))
    schema = T.StructType([*rows.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    own = len(rows.columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, earlier, starts = shared.value
        for batch in batches:
            size = batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64)
            group = batch.column("__group").to_numpy(zero_copy_only=False)
            rank = batch.column("__rank").to_numpy(zero_copy_only=False).astype(np.int64) - 1
            sequence, offset = table.find(size, rank + earlier[starts[size] + group])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:own], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(place, schema)


def join_pieces(placed: DataFrame) -> DataFrame:
    """The rows that ``pack`` planned: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` joins the binary column of that name of all pieces in a sequence, as
    little-endian unsigned 32-bit; the pieces may hold theirs in 16 bits.  ``pieces``
    lists their other columns in the same order; ``offset`` tells where in the
    row each begins, and ``length`` how many ids it has.
    """
    parts = [f for f in placed.schema if f.name not in ("sequence_id", "ids")]
    names = [f.name for f in parts]
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("pieces", T.ArrayType(T.StructType(parts)))])

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sequence = batch.column("sequence_id").to_numpy()
        first = np.concatenate([[0], np.flatnonzero(np.diff(sequence)) + 1])
        bounds = np.append(first, len(sequence)).astype(np.int32)
        # The ids of neighbours lie side by side in memory, so a row is cut from them whole.
        column = batch.column("ids")
        _, ends, values = column.buffers()
        cuts = np.frombuffer(ends, np.int32)[column.offset + bounds]
        width = int(cuts[-1] - cuts[0]) // pc.sum(batch.column("length")).as_py()
        ids = np.frombuffer(values, np.uint8)[cuts[0]:cuts[-1]].view(f"<u{width}").astype("<u4")
        joined = binary_array((cuts - cuts[0]) // width, ids)
        pieces = pa.StructArray.from_arrays([batch.column(n) for n in names], names)
        return pa.RecordBatch.from_arrays(
            [pa.array(sequence[first]), joined, pa.ListArray.from_arrays(pa.array(bounds), pieces)], names=schema.names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last sequence seen, which the next batch may continue
        for batch in (part for whole in batches for part in slices(whole, "ids")):
            if held:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            sequence = batch.column("sequence_id").to_numpy()
            last = int(np.searchsorted(sequence, sequence[-1]))
            if last:
                yield rows(batch.slice(0, last))
            held = batch.slice(last)
        if held:
            yield rows(held)

    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(join, schema)

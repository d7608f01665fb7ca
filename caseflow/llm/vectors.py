"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart.  After a rotation that spreads
their length evenly they are cut into low-dimensional blocks; of two vectors
within the distance, at least one pair of blocks keeps to its proportional
share of the squared distance.  So each block is range-joined by itself on a grid, and
the pairs found are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components, unite
from caseflow.sinks.files import materialize

BLOCK_DIMENSIONS = 8
#: Vectors that a grid cell should hold, and those that meet in one task at most.
CELL_VECTORS = 1_000
TILE_VECTORS = 8_000
#: Allowance for rounding in squared distances.
ROUNDING = 1e-7


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _blocks(dimensions: int) -> np.ndarray:
    """Borders of the blocks."""
    return np.append(np.arange(0, dimensions, BLOCK_DIMENSIONS), dimensions)


def _units(vectors: pa.Array) -> np.ndarray:
    values = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # keeps tiny and huge vectors in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _visits(turned: np.ndarray, block: slice, reach: float, axes: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(rows, cell coordinates, is it their own cell?) of the cells that vectors visit in a block.

    Cells are twice as wide as ``reach``, so along an axis only the nearer neighbour is in
    reach.  A vector visits those of its neighbours that come before its own cell.
    """
    at = turned[:, block][:, :axes] / (2 * reach)
    own = np.floor(at).astype(np.int64)
    side = np.where(at - own < 0.5, -1, 1)
    gap = np.where(side < 0, at - own, own + 1 - at) * 2 * reach
    yield np.arange(len(own)), own, True
    for step in product((0, 1), repeat=own.shape[1]):
        if any(step):
            chosen = np.array(step)
            first = side[:, step.index(1)] < 0
            rows = np.flatnonzero(first & ((gap ** 2 * chosen).sum(axis=1) <= reach ** 2))
            yield rows, own[rows] + side[rows] * chosen, False


def near_vectors(vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Vectors with the same label and cosine of at least ``least`` (over 0.5) are linked;
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key
    reachable over links and ``kept`` tells whether it is the row's own.  Null labels,
    null or zero vectors and those with null or non-finite parts link with nothing, nor do
    vectors of different length.  Equal vectors are compared once for all.
    """
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
              & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
              & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    groups = rows.where("usable").groupBy("label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    groups = materialize(groups.withColumn("node", F.monotonically_increasing_id()), "vector-groups")

    linked = materialize(_linked(groups, least), "vector-links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(linked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (groups.join(counts, "node", "left").join(parts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    found = rows.where("usable").join(named, ["label", "vector"]).select("key", "n_links", "component_id").union(alone)
    return found.select(F.col("key").alias(key), "n_links", "component_id",
                        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked(groups: DataFrame, least: float) -> DataFrame:
    """(node, links, other): rows that ``node`` links to, and a node of its group, by task."""
    budget = 2 - 2 * least
    largest = groups.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    axes = int(np.clip(np.ceil(np.log(max(1, largest / CELL_VECTORS)) / np.log(3)), 1, BLOCK_DIMENSIONS))

    def places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, dimensions, place code, own) of a batch, block by block."""
        size = np.fromiter(map(len, batch.column("vector")), np.int64, batch.num_rows)
        for dimensions in np.unique(size).tolist():
            some = np.flatnonzero(size == dimensions)
            turned = _units(batch.column("vector").take(pa.array(some))) @ rotation(dimensions)
            borders = _blocks(dimensions)
            for n, (start, stop) in enumerate(zip(borders, borders[1:])):
                reach = np.sqrt(budget * (stop - start) / dimensions + ROUNDING)
                for rows, cell, own in _visits(turned, slice(start, stop), reach, axes):
                    code = np.full(len(rows), dimensions * 1_000_003 + n, np.int64)
                    for axis in cell.T:
                        code = code * 2_097_169 + axis + 1_000_000
                    yield some[rows], np.full(len(rows), n), code, np.full(len(rows), own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, code, _ in places(batch):
                table = pa.table([batch.column("label").take(pa.array(rows)), code], names=["label", "place"])
                sums = table.group_by(["label", "place"]).aggregate([([], "count_all")])
                yield from sums.select(["label", "place", "count_all"]).rename_columns(["label", "place", "n"]).to_batches()

    kind = dict(groups.dtypes)["label"]
    narrow = groups.select("label", "vector", "node", "copies")
    full = (narrow.mapInArrow(count, f"label {kind}, place long, n long").groupBy("label", "place").agg(F.sum("n").alias("n"))
            .where(F.col("n") > TILE_VECTORS).select("label", "place", F.ceil(F.col("n") / TILE_VECTORS).cast("int").alias("tiles")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1_000) for whole in batches for at in range(0, whole.num_rows, 1_000)):
            for rows, block, code, own in places(batch):
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(block), pa.array(code), pa.array(own)],
                    names=[*batch.schema.names, "block", "place", "own"])

    sent = narrow.mapInArrow(send, f"label {kind}, vector array<double>, node long, copies long, block long, place long, own boolean")
    # A full cell is cut into tiles: every two of its chunks meet in one task.
    chunk = F.pmod(F.xxhash64("node"), F.coalesce("tiles", F.lit(1))).cast("int")
    tiled = (sent.join(full, ["label", "place"], "left").withColumn("chunk", chunk)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)))
             .withColumn("low", F.least("chunk", "with")).withColumn("high", F.greatest("chunk", "with")))

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        units = _units(table.column("vector").combine_chunks())
        node, copies, chunks = (table.column(c).to_numpy() for c in ("node", "copies", "chunk"))
        own = table.column("own").to_numpy(zero_copy_only=False)
        apart = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        turned = units @ rotation(units.shape[1])
        borders = _blocks(units.shape[1])
        allowed = budget * np.diff(borders) / units.shape[1] + ROUNDING
        part = turned[:, borders[block]:borders[block + 1]]
        length = (part ** 2).sum(axis=1)
        links, parent = np.zeros(len(node), np.int64), np.arange(len(node))
        for start in range(0, len(node), 500):
            stop = start + 500
            near = length[start:stop, None] + length[None, start:] - 2 * part[start:stop] @ part[start:].T
            i, j = np.nonzero(near <= allowed[block] + ROUNDING)
            i, j = i + start, j + start
            fit = (i < j) & (own[i] | own[j]) & ((chunks[i] != chunks[j]) | (not apart))
            i, j = i[fit], j[fit]
            for at in range(0, len(i), 100_000):
                a, b = i[at:at + 100_000], j[at:at + 100_000]
                shares = np.add.reduceat((turned[a] - turned[b]) ** 2, borders[:-1], axis=1) <= allowed
                # A pair counts in the first block that it keeps to.
                good = shares[:, block] & (shares.argmax(axis=1) == block) & (
                    np.einsum("ij,ij->i", units[a], units[b]) >= least)
                a, b = a[good], b[good]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                parent = unite(parent, a, b)
        some = np.flatnonzero(links)
        return pa.table([node[some], links[some], node[parent[some]]], names=["node", "links", "other"])

    return tiled.groupBy("label", "place", "low", "high").applyInArrow(compare, "node long, links long, other long")

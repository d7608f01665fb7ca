"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles.  Fingerprints within a few bits of each other are found
by joining a binary trie of all fingerprints with itself: pairs of nodes are
walked together, counting the bits in which their paths differ, and a pair is
dropped as soon as it spends more than the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.components import connected_components, unite
from caseflow.sinks.files import materialize

SEED = 42
#: Fingerprints below one node at which the trie is dealt to tasks.
SUBTREE = 2_000
#: Node pairs a task walks at once.
WALK = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint; 0 without words.  Only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(words[i:i + shingle_words]), SEED)
                       for i in range(max(1, len(words) - shingle_words + 1))], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, simhash) of every document, the fingerprint as a signed long."""
    schema = T.StructType([docs.schema[key], T.StructField("simhash", T.LongType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=schema.names)

    return docs.select(key, text).mapInArrow(mark, schema)


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int, upper: int) -> Iterator[tuple]:
    """Positions (i, j) where left[i] and right[j] differ in at most ``distance``
    bits, at most ``upper`` of them among the first 32.

    Both arrays are sorted and unsigned: a trie node is a run of them.
    """
    if not (len(left) and len(right)):
        return
    waiting = [(0, np.array([[0, len(left), 0, len(right), 0]]))]
    while waiting:
        depth, pairs = waiting.pop()
        few = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= (64 if depth < 64 else np.inf)
        if few.any():
            yield from _compare(left, right, pairs[few], distance)
            pairs = pairs[~few]
        if not len(pairs):
            continue
        shift = np.uint64(63 - depth)
        halves = []
        for values, lo, hi in ((left, pairs[:, 0], pairs[:, 1]), (right, pairs[:, 2], pairs[:, 3])):
            border = ((values[lo] >> shift) | np.uint64(1)) << shift
            middle = np.minimum(np.searchsorted(values, border), hi)
            halves.append(((lo, middle), (middle, hi)))
        spent = pairs[:, 4]
        children = np.concatenate([
            np.stack([*halves[0][x], *halves[1][y], spent + (x != y)], axis=1) for x in (0, 1) for y in (0, 1)])
        allowed = upper if depth < 32 else distance
        children = children[(children[:, 4] <= allowed) & (children[:, 0] < children[:, 1])
                            & (children[:, 2] < children[:, 3])]
        waiting += [(depth + 1, children[at:at + WALK]) for at in range(0, len(children), WALK)]


def _compare(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, distance: int) -> Iterator[tuple]:
    size = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
    part = np.cumsum(size) // 2_000_000
    for p in np.unique(part):
        some, n = pairs[part == p], size[part == p]
        row = np.repeat(np.arange(len(some)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        wide = (some[:, 3] - some[:, 2])[row]
        i, j = some[row, 0] + within // wide, some[row, 2] + within % wide
        near = np.bitwise_count(left[i] ^ right[j]) <= distance
        yield i[near], j[near]


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, simhash, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest key reachable over links.  Null, empty and
    blank texts have fingerprint 0 and link like any other.  Rows without a key
    link nothing and have no component unless their fingerprint is shared.
    Repeated rows each get a row.
    """
    marks = materialize(fingerprints(docs, shingle_words, text, key), "simhash")
    first = materialize(marks.groupBy("simhash").agg(F.min(key).alias("first")).where("first is not null"), "simhash-first")
    groups = connected_components(_links(first, max_bits))
    named = (first.join(groups, first["first"] == groups["node"], "left")
             .select("simhash", F.coalesce("component", "first").alias("component_id")))
    return marks.join(named, "simhash", "left").select(key, "simhash", "component_id")


def _links(first: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the rows of (simhash, first) that join the same groups as all close pairs.

    A close pair has at most half of its differing bits in one 32-bit half, so the trie
    is walked twice, led by either half with that smaller allowance.  Subtrees
    at a depth set by the number of fingerprints are the tasks; a fingerprint
    visits its own subtree and, of those within the allowance, the lower ones.
    """
    depth = min(24, max(1, (first.count() // SUBTREE).bit_length()))
    value = F.col("simhash")
    turned = F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))
    views = []
    for view, (rotated, allowed) in enumerate(((value, max_bits // 2), (turned, (max_bits - 1) // 2))):
        if allowed < 0:
            continue
        flips = [sum(1 << i for i in bits) for n in range(allowed + 1) for bits in combinations(range(depth), n)]
        visits = first.select(F.lit(view).alias("view"), rotated.alias("value"), "first",
                              F.shiftrightunsigned(rotated, 64 - depth).alias("own"))
        views.append(visits.withColumn("flip", F.explode(F.lit(flips).cast("array<bigint>")))
                     .withColumn("node", F.col("own").bitwiseXOR(F.col("flip"))).where("node <= own"))
    visits = views[0].union(views[1]) if len(views) > 1 else views[0]
    kind = first.schema["first"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def walk(table: pa.Table) -> pa.Table:
        value = table.column("value").to_numpy().view(np.uint64)
        order = np.argsort(value)
        value, home = value[order], (table.column("own").to_numpy() == table.column("node").to_numpy())[order]
        upper = (max_bits - table.column("view")[0].as_py()) // 2
        here = np.flatnonzero(home)
        parent = np.arange(len(value))
        for i, j in close_pairs(value[here], value, max_bits, upper):
            parent = unite(parent, here[i], j)
        moved = np.flatnonzero(parent != np.arange(len(value)))
        names = table.column("first").take(pa.array(order))
        return pa.table([names.take(pa.array(moved)), names.take(pa.array(parent[moved]))], names=["a", "b"])

    return visits.groupBy("view", "node").applyInArrow(walk, schema)

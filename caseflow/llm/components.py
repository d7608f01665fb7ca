"""Groups of linked items: connected components on Spark and inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sinks.files import materialize


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; every item then points at its set's smallest."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        parent[a] = b
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    The component is its smallest node.  Alternates two star steps until
    nothing moves: each node first hangs its larger neighbours, then its smaller ones,
    on the smallest node it knows.  Links that a step has made equal are
    dropped at once, so a group costs rows in proportion to its nodes.  Nodes are
    compared as they are; rows with a null end are left out.
    """
    pairs = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and a <> b").distinct())
    pairs = materialize(pairs, "links")
    state = None
    while state != (state := _state(pairs)):
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
                 .select("p.u", "p.v").where("u <> v").distinct())
        pairs = materialize(small, "links")
    roots = pairs.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u"))).first())

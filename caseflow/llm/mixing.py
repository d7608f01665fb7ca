"""Mixing document sources to target weights by weighted fair queueing.

Each source's documents are shuffled and given a virtual finish time: the
source's words so far divided by the source's target.  Of its own words a document
counts half, so that the cut leaves each source as near its target as whole documents
allow.  Sorted by that time over all sources, any stretch of the mix holds the sources in their target
proportions; the mix ends where the total budget is used up, near time 1 (at
time 2 at the latest, if single documents outweigh their source's target).  A source whose
target exceeds its size is read again, up to ``MOST_EPOCHS`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sinks.files import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source is never read more often than this.
MOST_EPOCHS = 3
#: Slices in which running sums are taken: of each source, and of the mix.
SLICES = 4_096


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    The sources, by code point with null last, take ``weights`` in turn, repeating.
    They share the total size by weight; a target stops at ``most``
    times its source's size and the rest is shared again.  Sorting the sources
    by the weight at which they reach that stop gives the final shares at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("weight", weight.cast("double"))
    # Sources that stop come first: those with the least size for their weight.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = budget / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    stopped = most * F.col("source_size") <= level * F.col("weight")
    shares = ranked.withColumn("level", level).withColumn("stopped", stopped)
    shared = F.min(F.when(~F.col("stopped"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(every)
    return shares.select("source", "source_size", F.when(F.col("stopped"), most * F.col("source_size").cast("double"))
                         .otherwise(shared["level"] * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[int], seed: int = 0, text: str = "text", key: str = "doc_id",
        source: str = "source") -> DataFrame:
    """Which documents the mix takes, how often and where.

    One row for each distinct (key, source, text), with ``rows`` (rows of
    ``docs`` that equal it; they are taken together), ``size`` (words),
    ``source_size`` and ``target`` in words, ``copies`` (times it is in the
    mix, 0 to 3) and ``position`` (words of the mix before its first copy; null
    if not taken).  ``text_hash`` tells apart texts that share a key.  Documents
    without words are never repeated and cost nothing: they stay, once.  The
    order depends on key, text and ``seed`` alone, so reruns agree.
    """
    items = materialize(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                    F.xxhash64(text).alias("text_hash"))
        .groupBy("key", "source", "size", "text_hash").agg(F.count("*").alias("rows"))
        .withColumn("order", F.xxhash64("key", "text_hash", F.lit(seed)))
        .withColumn("part", F.shiftrightunsigned("order", 52).cast("int")), "mix-items")
    words = F.col("size") * F.col("rows")

    # Words of the source before each slice of its shuffled order, then before each document.
    slices = items.groupBy("source", "part").agg(F.sum(words).alias("words"))
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "part", F.coalesce(F.sum("words").over(running), F.lit(0)).alias("before"))
    targets = source_targets(items.groupBy("source").agg(F.sum(words).alias("source_size")), weights)
    slices = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "source_size", "target")
    inside = Window.partitionBy("source", "part").orderBy("order", "key", "text_hash", "size")
    timed = (items.withColumn("within", F.sum(words).over(inside)).alias("i")
             .join(slices.alias("s"), F.col("i.source").eqNullSafe(F.col("s.source")) & (F.col("i.part") == F.col("s.part")))
             .select("i.*", "source_size", "target", (F.col("before") + F.col("within")).alias("sum")))
    timed = materialize(timed, "mix-times")

    # Every pass over a source is a document of its own with a later finish time.
    passes = (timed.where("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MOST_EPOCHS - 1))))
              .withColumn("finish", (F.col("sum") - words / 2 + F.col("epoch") * F.col("source_size")) / F.col("target"))
              .where("finish < 2")
              .withColumn("slice", F.floor(F.col("finish") * SLICES))
              .select("key", "source", "text_hash", "size", "rows", "order", "epoch", "finish", "slice"))
    totals = passes.groupBy("slice").agg(F.sum(words).alias("words"))
    totals = totals.select("slice", F.coalesce(F.sum("words").over(
        Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    budget = items.agg(F.coalesce(F.sum(words), F.lit(0))).first()[0]
    ranged = Window.partitionBy("slice").orderBy("finish", "order", "key", "text_hash", "source", "epoch")
    taken = (passes.withColumn("within", F.sum(words).over(ranged)).join(totals, "slice")
             .withColumn("end", F.col("before") + F.col("within")).where(F.col("end") <= budget)
             .groupBy("key", "source", "text_hash")
             .agg(F.count("*").alias("copies"), F.min(F.col("end") - words).alias("position")))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("key", "source", "text_hash")]
    return timed.alias("d").join(taken.alias("m"), same[0] & same[1] & same[2], "left").select(
        F.col("d.key").alias(key), F.col("d.source").alias(source), "d.text_hash", "rows", "size", "source_size",
        "target", F.when(F.col("size") == 0, F.lit(1)).otherwise(F.coalesce("copies", F.lit(0))).cast("int").alias("copies"),
        "position")

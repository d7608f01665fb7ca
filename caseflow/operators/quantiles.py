"""Exact column statistics that scale: value counts, distinct counts and
interpolated quantiles.

Everything starts from a *value-count table*: one row per (column, value)
with the number of rows holding it.  It is built by unpivoting the columns
and aggregating with a map-side combine, so a value repeated in a third of
the rows costs one row per input partition.  The table is written once to
the session's shared folder and read by the later steps, so the input is
scanned once.

Exact quantiles need the values at two ranks per probability.  The value
counts are range-partitioned, each range partition's total is collected (one
small row per partition and column), and running sums within each partition locate the
wanted ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import col_of
from caseflow.operators.filters import is_numeric
from caseflow.sinks.files import materialize

# Distinct values per range partition.
VALUES_PER_RANGE = 1_000_000


def value_key(field: T.StructField) -> Column:
    """A text key that is equal exactly when two values are equal.

    Floating -0.0 and 0.0 are one value and all NaN are one value, as in
    Spark's own distinct counting; instants are keyed by their microseconds
    so no time zone can merge two of them; binary values are hex-encoded.
    """
    ref = col_of(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(ref == 0, F.lit("0.0")).otherwise(ref.cast("string"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(ref).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(ref)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(ref)))
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(ref)
    return ref.cast("string")


def numeric_value(field: T.StructField) -> Column:
    ref = col_of(field.name).cast("double")
    return F.when(ref == 0, F.lit(0.0)).otherwise(ref)


def value_counts(df: DataFrame, fields: Sequence[T.StructField] | None = None) -> DataFrame:
    """(column_index, v, x, n): rows per distinct value of each column.

    ``v`` is the value's key (null for null), ``x`` the value as a double
    for numeric columns (null otherwise).
    """
    fields = list(fields if fields is not None else df.schema.fields)
    cells = F.array(*[F.struct(
        F.lit(i).alias("column_index"),
        value_key(f).alias("v"),
        (numeric_value(f) if is_numeric(f.dataType) else F.lit(None).cast("double")).alias("x"))
        for i, f in enumerate(fields)])
    return (df.select(F.inline(cells))
            .groupBy("column_index", "v", "x")
            .agg(F.count(F.lit(1)).alias("n")))


def _quantile_targets(total: int, probabilities: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probabilities:
        h = p * (total - 1)
        lo = int(math.floor(h))
        out.append((lo, min(lo + 1, total - 1), h - lo))
    return out


def _values_at_ranks(counts: DataFrame, targets: dict[int, set[int]],
                     distinct_values: int) -> dict[tuple[int, int], float]:
    """Values at 0-based ranks (per column) of the sorted multiset that
    ``counts`` (column_index, x, n) describes, found without gathering a
    column into one task.

    The value counts are range-partitioned into pieces of about
    ``VALUES_PER_RANGE`` distinct values, so every running sum works on a
    bounded piece however large the column is.
    """
    spark = counts.sparkSession
    partitions = max(1, -(-distinct_values // VALUES_PER_RANGE))
    ordered = materialize(
        counts.repartitionByRange(partitions, "column_index", "x")
        .withColumn("pid", F.spark_partition_id()), "quantile_ranges")
    sizes = (ordered.groupBy("pid", "column_index").agg(F.sum("n").alias("cnt"))
             .orderBy("column_index", "pid").collect())
    starts, running = [], {}
    for row in sizes:
        begin = running.get(row["column_index"], 0)
        starts.append((row["pid"], row["column_index"], begin))
        running[row["column_index"]] = begin + row["cnt"]
    offsets = spark.createDataFrame(starts, "pid int, column_index int, start long")
    wanted = spark.createDataFrame([(c, r) for c, ranks in targets.items() for r in ranks],
                                   "column_index int, rank long")
    w = (Window.partitionBy("pid", "column_index").orderBy("x")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (ordered.join(F.broadcast(offsets), ["pid", "column_index"])
              .withColumn("end", F.col("start") + F.sum("n").over(w))
              .withColumn("begin", F.col("end") - F.col("n")))
    hits = ranked.join(F.broadcast(wanted), "column_index").filter(
        (F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("end")))
    return {(r["column_index"], r["rank"]): r["x"]
            for r in hits.select("column_index", "rank", "x").collect()}


def quantiles_from_counts(counts: DataFrame, totals: dict[int, tuple[int, int]],
                          probabilities: Sequence[float]) -> dict[int, list]:
    """Exact interpolated quantiles per column from non-null value counts.

    ``totals`` maps column index to (non-null rows, distinct values).
    """
    present = {c: t for c, t in totals.items() if t[0] > 0}
    if not present:
        return {}
    plan = {c: _quantile_targets(rows, probabilities) for c, (rows, _) in present.items()}
    ranks = {c: {r for lo, hi, _ in t for r in (lo, hi)} for c, t in plan.items()}
    values = _values_at_ranks(counts.filter(F.col("column_index").isin(list(present))), ranks,
                              sum(distinct for _, distinct in present.values()))
    result: dict[int, list] = {}
    for c, t in plan.items():
        qs = []
        for lo, hi, frac in t:
            a, b = values[(c, lo)], values[(c, hi)]
            qs.append(a if frac == 0 or a == b else a + frac * (b - a))
        result[c] = qs
    return result


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row per column: exact quantiles with linear interpolation,
    h = p * (n - 1) over the sorted non-null values (NaN sorts highest)."""
    spark: SparkSession = df.sparkSession
    fields = [df.schema[c] for c in columns]
    counts = materialize(value_counts(df, fields).filter(F.col("x").isNotNull()),
                         "quantile_counts")
    totals = {r["column_index"]: (r["rows"], r["values"]) for r in counts.groupBy("column_index")
              .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values")).collect()}
    qs = quantiles_from_counts(counts, totals, probabilities)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    rows = [(c, *[None if q is None else float(q) for q in qs.get(i, [None] * len(names))])
            for i, c in enumerate(columns)]
    schema = "column_name string, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)

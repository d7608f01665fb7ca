"""Grouped summaries, deduplication, run counters and column profiles.

Every aggregate here is a built-in Spark aggregate, so the plan gets a
partial (map-side) aggregation before the shuffle.  That partial step is
what keeps a hot key - one terminal or account holding a large share of the
rows - from landing whole on one task: each input partition sends at most
one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caseflow.functions.text import col_of
from caseflow.operators.filters import is_numeric
from caseflow.operators.quantiles import (exact_quantiles, numeric_value, quantiles_from_counts, value_counts,
                                          value_key)
from caseflow.sinks.files import materialize

QUARTILES = (0.25, 0.5, 0.75)


def group_summary(df: DataFrame, by: str | Sequence[str], value: str = "amount") -> DataFrame:
    """Per key: ``count`` of all rows, ``total_amount`` and ``avg_amount``.

    Null keys form their own group; ``count`` includes rows whose value is
    null while the total and the average skip them (null when a group has
    no value).  A NaN value makes its group's total and average NaN.
    """
    keys = [by] if isinstance(by, str) else list(by)
    amount = col_of(value).cast("double")
    return df.groupBy(*[col_of(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
    )


def dedupe_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in all columns (or in ``subset``)."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


@dataclass
class StageCounter:
    """Row counts of named stages, taken during a single action.

    ``mark`` wraps a DataFrame with an observation; after the action that
    consumes the final DataFrame has run, ``counts`` holds every stage's
    count with no extra pass over the data.  Guards such as emptiness checks
    must run on unmarked DataFrames so they do not fill the observations.
    """

    observations: dict[str, Observation] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def mark(self, df: DataFrame, stage: str) -> DataFrame:
        obs = Observation(f"stage_{stage}")
        self.observations[stage] = obs
        self.frames[stage] = df
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def counts(self) -> dict[str, int]:
        """Rows of each stage.

        Spark drops the counters below a stage that it finds empty while
        running; such stages are counted by themselves.
        """
        found = {}
        for stage, obs in self.observations.items():
            try:
                found[stage] = int(obs.get["rows"])
            except Py4JJavaError:
                found[stage] = self.frames[stage].count()
        return found

    def recount(self) -> dict[str, int]:
        """Rows of each stage, counted anew."""
        return {stage: df.count() for stage, df in self.frames.items()}

    def as_frame(self, spark, extra: dict[str, int] | None = None) -> DataFrame:
        rows = list(self.counts().items()) + list((extra or {}).items())
        return spark.createDataFrame(rows, "stage string, rows bigint")


PROFILE_SCHEMA = ("column_name string, data_type string, nullable boolean, row_count bigint, "
                  "count bigint, distinct_count bigint")


def profile_columns(df: DataFrame, approximate: bool = False,
                    probabilities: Sequence[float] = QUARTILES,
                    rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """One row per column: type, nullability, row count, non-null count,
    distinct count and quartiles (numeric columns only).

    Exact mode builds one value-count table over all columns (a single scan
    with a map-side combine) and derives every figure from it: counts,
    distinct counts and interpolated quantiles, with NaN as one value that
    sorts above every number.  There is never one query per column.
    Approximate mode uses one aggregation with HyperLogLog++ and
    ``percentile_approx`` per column, whose quartiles are values present in
    the data.
    """
    if approximate:
        return _approximate_profile(df, probabilities, rsd, accuracy)
    spark = df.sparkSession
    fields = df.schema.fields
    counts = materialize(value_counts(df, fields), "profile_counts")
    stats = {r["column_index"]: r for r in counts.groupBy("column_index").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("count"),
        F.count("v").alias("distinct"),
        F.sum(F.when(F.col("x").isNotNull(), F.col("n"))).alias("numeric_rows"),
        F.count("x").alias("numeric_values")).collect()}
    numeric = [i for i, f in enumerate(fields) if is_numeric(f.dataType) and i in stats]
    totals = {i: (stats[i]["numeric_rows"] or 0, stats[i]["numeric_values"]) for i in numeric}
    qs = quantiles_from_counts(
        counts.filter(F.col("x").isNotNull() & F.col("column_index").isin(numeric)),
        totals, probabilities) if numeric else {}
    row_count = next(iter(stats.values()))["rows"] if stats else 0
    names = _quantile_names(probabilities)
    rows = []
    for i, f in enumerate(fields):
        st = stats.get(i)
        q = qs.get(i, [None] * len(names))
        rows.append((f.name, f.dataType.simpleString(), f.nullable, int(row_count),
                     int(st["count"] or 0) if st else 0, int(st["distinct"]) if st else 0,
                     *[None if v is None else float(v) for v in q]))
    schema = PROFILE_SCHEMA + "".join(f", {n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def _approximate_profile(df: DataFrame, probabilities: Sequence[float], rsd: float,
                         accuracy: int) -> DataFrame:
    """Approximate profile from one aggregation over the unpivoted columns.

    Each column gets one HyperLogLog++ sketch and (numeric columns) one
    quantile sketch, merged from per-partition partial aggregates; a long
    layout keeps the aggregation buffer small even for wide tables.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    cells = F.array(*[F.struct(
        F.lit(i).alias("column_index"), value_key(f).alias("v"),
        (numeric_value(f) if is_numeric(f.dataType) else F.lit(None).cast("double")).alias("x"))
        for i, f in enumerate(fields)])
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    stats = {r["column_index"]: r for r in df.select(F.inline(cells)).groupBy("column_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("v").alias("count"),
        F.approx_count_distinct("v", rsd).alias("distinct"),
        F.percentile_approx("x", probs, accuracy).alias("q")).collect()}
    names = _quantile_names(probabilities)
    row_count = next(iter(stats.values()))["rows"] if stats else 0
    rows = []
    for i, f in enumerate(fields):
        st = stats.get(i)
        q = list(st["q"]) if st is not None and st["q"] is not None else [None] * len(names)
        rows.append((f.name, f.dataType.simpleString(), f.nullable, int(row_count),
                     int(st["count"]) if st else 0, int(st["distinct"]) if st else 0,
                     *[None if v is None else float(v) for v in q]))
    schema = PROFILE_SCHEMA + "".join(f", {n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def _quantile_names(probabilities: Sequence[float]) -> list[str]:
    return [f"p{int(round(p * 100))}" for p in probabilities]


def quantiles(df: DataFrame, columns: Sequence[str], approximate: bool = False,
              probabilities: Sequence[float] = QUARTILES, accuracy: int = 10000) -> DataFrame:
    """One row per column with its quantiles.

    Exact mode interpolates between ranks (see ``exact_quantiles``);
    approximate mode returns values present in the data from one
    ``percentile_approx`` aggregation, with rank error at most n / accuracy.
    """
    if not approximate:
        return exact_quantiles(df, columns, probabilities)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(col_of(name).cast("double"), probs, accuracy).alias(f"q{i}")
            for i, name in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"q{i}").alias("q"))
            for i, name in enumerate(columns)]
    out = wide.select(F.inline(F.array(*rows)))
    return out.select("column_name", *[F.col("q")[j].cast("double").alias(n)
                                       for j, n in enumerate(_quantile_names(probabilities))])

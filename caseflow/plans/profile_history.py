"""Column profiles of all tickets so far, month by month, without rereading old uploads.

Each month's tickets are summed up once, as counts and as sketches that can be
merged.  The profile up to a month merges the stored sketches of the months before
it, so a new month costs one pass over its own tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.aggregates import QUARTILES
from caseflow.plans.tickets import CLEANED_SCHEMA
from caseflow.sinks.files import replace_partitions

MONTH_SCHEMA = ("column_name string, row_count bigint, count bigint, distinct_sketch binary, value_sketch binary, "
                "loaded_month date")
PROFILED_NUMBERS = ("amount", "multiple")

# Sizes of the sketches: distinct counts come within about 5%, quartiles within half a percent of the ranks.
DISTINCT_SKETCH_BITS = 12
VALUE_SKETCH_SIZE = 1000


def add_months(tickets: DataFrame, history: str) -> None:
    """Sum up cleaned ``tickets`` (with loaded_at) by the month in which they arrived.

    Give all tickets of a month at once: they replace what ``history`` holds of that
    month, so adding a month again changes nothing.  Other months stay as they are.
    """
    names = [f.name for f in CLEANED_SCHEMA.fields]
    figures = [F.count(F.lit(1)).alias("row_count")]
    for i, name in enumerate(names):
        figures += [F.count(name).alias(f"n{i}"),
                    F.hll_sketch_agg(F.col(name).cast("string"), DISTINCT_SKETCH_BITS).alias(f"d{i}")]
        if name in PROFILED_NUMBERS:
            figures.append(F.kll_sketch_agg_double(F.col(name).cast("double"), VALUE_SKETCH_SIZE).alias(f"v{i}"))
    months = tickets.groupBy(F.trunc(F.col("loaded_at").cast("date"), "MM").alias("loaded_month")).agg(*figures)
    columns = F.array(*(F.struct(
        F.lit(name).alias("column_name"), F.col("row_count"), F.col(f"n{i}").alias("count"),
        F.col(f"d{i}").alias("distinct_sketch"),
        (F.col(f"v{i}") if name in PROFILED_NUMBERS else F.lit(None).cast("binary")).alias("value_sketch"))
        for i, name in enumerate(names)))
    replace_partitions(months.select(F.inline(columns), "loaded_month"), history, ["loaded_month"])


def read_profile_history(spark: SparkSession, history: str) -> DataFrame:
    """Per month and column, the profile of all tickets that arrived until then.

    Counts are exact, ``distinct_count`` and the quartiles of the numeric columns are
    estimates from the sketches; each quartile is a value of the data.
    """
    so_far = (Window.partitionBy("column_name").orderBy("loaded_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = spark.read.schema(MONTH_SCHEMA).parquet(history).select(
        "loaded_month", "column_name", F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("count").over(so_far).alias("count"), F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_double("value_sketch").over(so_far).alias("value_sketch"))
    numeric = F.col("column_name").isin(*PROFILED_NUMBERS) & (F.col("count") > 0)
    return merged.select(
        "loaded_month", "column_name", "row_count", "count", F.hll_sketch_estimate("distinct_sketch").alias("distinct_count"),
        *(F.when(numeric, F.kll_sketch_get_quantile_double("value_sketch", F.lit(p))).alias(f"p{int(p * 100)}")
          for p in QUARTILES))

"""Cleaned tickets divided by case, rebuilt only where uploads arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.files import case_of
from caseflow.plans.tickets import CLEANED_SCHEMA, clean_tickets_frame
from caseflow.sinks.files import materialize, replace_partitions

CASE_TICKETS_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), *CLEANED_SCHEMA.fields, T.StructField("case_id", T.StringType())])


def refresh_cases(lines: DataFrame, arrived: DataFrame, target: str, run: int) -> None:
    """Rebuild the cases that the ``arrived`` ticket lines belong to; leave all others as they are.

    ``lines`` are all raw lines so far, the arrived ones included.  Of each affected case
    the whole data is replaced by the valid cleaned rows of all its lines, marked
    with ``run``.  Doing the same again gives the same data.
    """
    case = case_of(F.col("source_file")).alias("case_id")
    # Stored first, so that Spark knows how few they are and leaves the lines in place for the join.
    affected = materialize(arrived.select(case).distinct(), "affected-cases")
    own = lines.select("*", case).join(affected, "case_id", "left_semi")
    clean = clean_tickets_frame(own, keep=["case_id", "source_file", "line_no"])
    replace_partitions(clean.withColumn("run", F.lit(run)), target, ["case_id"])


def read_case_tickets(spark: SparkSession, target: str) -> DataFrame:
    """case_id, run, source_file, line_no and the cleaned columns of every case."""
    rows = spark.read.schema(CASE_TICKETS_SCHEMA).parquet(target)
    # An empty case id is stored like a missing one.
    return rows.select(F.coalesce("case_id", F.lit("")).alias("case_id"), *[c for c in rows.columns if c != "case_id"])

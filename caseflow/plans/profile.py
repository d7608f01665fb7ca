"""Column profiles, schema descriptions and previews of datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import col_of
from caseflow.operators.aggregates import profile_columns
from caseflow.sources.auto import scan_auto
from caseflow.sources.parquet import dataset_files


def table_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position (from 1), column_name, data_type and nullable per column.

    Built from the schema alone; no row is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def profile_table(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: type, nullability, row count, non-null count, distinct
    count and quartiles of numeric columns (see ``profile_columns``)."""
    return profile_columns(df, approximate=approximate)


@dataclass
class DatasetProfile:
    profile: DataFrame
    total_bytes: int | None
    last_modified: object


def profile_path(spark: SparkSession, path: str, approximate: bool = False, encoding: str = "GBK",
                 infer_types: bool = True) -> DatasetProfile:
    """Profile the dataset at ``path`` (Parquet or CSV, file or folder) with its total
    size in bytes and latest modification time.

    CSV is read in ``encoding``; without ``infer_types`` its values are compared as
    written, so '007' and '7' differ.
    """
    df = scan_auto(spark, path, encoding, infer_types)
    sizes = dataset_files(spark, path).agg(F.sum("length").alias("bytes"),
                                            F.max("modified").alias("modified")).first()
    return DatasetProfile(profile_table(df, approximate), sizes["bytes"], sizes["modified"])


def preview_table(df: DataFrame, limit: int = 10, exact: bool = False) -> DataFrame:
    """Schema, row count, first rows and column profile in one answer.

    One row per column: its position, name, type and nullability, the
    profile figures, and ``first_values`` - the column's values (as text)
    in the first ``limit`` rows.  The first rows come from a limit, which
    reads only as much data as it needs.  Distinct counts and quartiles are
    estimates unless ``exact`` is asked for; row counts are always exact.
    """
    spark = df.sparkSession
    schema = table_schema(spark, df)
    profile = profile_table(df, approximate=not exact)
    head = df.limit(limit)
    first = head.select(*[F.collect_list(
        F.coalesce(col_of(f.name).cast("string"), F.lit("null"))).alias(f"v{i}")
        for i, f in enumerate(df.schema.fields)])
    per_column = first.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"v{i}").alias("first_values"))
        for i in range(len(df.schema.fields))])))
    return (schema.join(profile.drop("data_type", "nullable"), "column_name")
            .join(per_column, "position")
            .orderBy("position"))


def preview_path(spark: SparkSession, path: str, limit: int = 10, encoding: str = "GBK") -> DataFrame:
    """Preview of an uploaded file or dataset opened by extension; CSV is read in ``encoding``."""
    return preview_table(scan_auto(spark, path, encoding), limit)

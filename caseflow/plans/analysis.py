"""Threshold, time-range and group analyses, and plain format conversion.

An analysis guards against empty input, builds one filter or one grouped
aggregate, writes the result as a single CSV file and reports its row
count.  The result is computed once, into a written table that the export, the
count and the caller read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.aggregates import StageCounter, group_summary
from caseflow.operators.filters import (filter_threshold, filter_time_range, register_view,
                                        require_rows)
from caseflow.sinks.files import materialize, write_csv, write_csv_single, write_parquet
from caseflow.sources.csv import scan_csv

ANALYSIS_TYPES = ("threshold", "time_series", "group")


@dataclass
class AnalysisResult:
    path: str
    count: int
    data: DataFrame


def build_analysis(df: DataFrame, analysis_type: str, threshold: float | None = None,
                   time_range: str | None = None, group_by: str | None = None,
                   value: str = "amount", time_column: str = "time") -> DataFrame:
    """The analysis as a DataFrame; the type is matched ignoring case."""
    kind = (analysis_type or "").strip().lower()
    if kind == "threshold":
        if threshold is None:
            raise ValueError("threshold analysis needs a threshold")
        return filter_threshold(df, threshold, value)
    if kind == "time_series":
        return filter_time_range(df, time_range, time_column)
    if kind == "group":
        if not group_by:
            raise ValueError("group analysis needs a grouping column")
        return group_summary(df, group_by, value)
    raise ValueError(f"unknown analysis type {analysis_type!r}; expected one of {ANALYSIS_TYPES}")


def analyze(df: DataFrame, analysis_type: str, target: str, threshold: float | None = None,
            time_range: str | None = None, group_by: str | None = None,
            value: str = "amount", time_column: str = "time",
            view_name: str | None = "raw_data", single_file: bool = True) -> AnalysisResult:
    """Run one analysis over ``df`` and export it as CSV at ``target``.

    Fails on empty input before anything is written; the target folder is
    replaced.  The service exports one CSV file, which one task writes after
    the scan and filter ran in parallel; with ``single_file=False`` the
    export is written in parallel part files instead, which suits large
    threshold or range results.  Returns the path, the exported row count
    and the result.
    """
    require_rows(df, "input")
    if view_name:
        register_view(df, view_name)
    result = materialize(build_analysis(df, analysis_type, threshold, time_range, group_by, value, time_column), "analysis")
    writer = write_csv_single if single_file else write_csv
    writer(result, target)
    return AnalysisResult(target, result.count(), result)


def analyze_file(spark: SparkSession, path: str, analysis_type: str, target: str,
                 **kwargs) -> AnalysisResult:
    """Read a UTF-8 CSV upload (header, inferred types) and analyze it."""
    return analyze(scan_csv(spark, path), analysis_type, target, **kwargs)


def convert_to_parquet(df: DataFrame, uri: str) -> tuple[str, int]:
    """Write ``df`` unchanged as Parquet at ``uri``; return the URI and count."""
    counter = StageCounter()
    write_parquet(counter.mark(df, "rows"), uri)
    return uri, counter.counts()["rows"]


def csv_to_parquet(spark: SparkSession, path: str, uri: str) -> tuple[str, int]:
    """Convert a UTF-8 CSV upload to Parquet without analysis."""
    return convert_to_parquet(scan_csv(spark, path), uri)

"""Cleaning of delimited tables of any shape.

* the generic clean drops incomplete rows, drops duplicates, then turns the
  sentinel texts into nulls (so its output may hold nulls and rows that
  became equal); a variant nulls the sentinels first;
* the basic clean drops incomplete and duplicate rows only;
* transcoding rewrites GBK text as UTF-8 without interpreting any value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseflow.operators.aggregates import StageCounter, dedupe_rows
from caseflow.operators.filters import (EmptyInputError, drop_incomplete, nullify_sentinels,
                                        require_rows)
from caseflow.plans.tickets import CleanReceipt, make_receipt
from caseflow.session import prepare_session
from caseflow.sinks.files import write_csv, write_parquet, write_parquet_balanced
from caseflow.sources.csv import NULL_MARKER, scan_csv_dialect


def generic_clean_frame(df: DataFrame, sentinels_first: bool = False) -> DataFrame:
    """The generic clean as a DataFrame, without guards or counters."""
    if sentinels_first:
        return dedupe_rows(drop_incomplete(nullify_sentinels(df)))
    return nullify_sentinels(dedupe_rows(drop_incomplete(df)))


def clean_generic(df: DataFrame, target: str, sentinels_first: bool = False,
                  files: int | None = None,
                  run_id: str | None = None, run_time: _dt.datetime | None = None) -> CleanReceipt:
    """Generic clean of ``df`` written as Parquet.

    With ``files`` the rows are spread evenly over that many files (the
    service uses ten); without it adaptive execution sizes the files, which
    is what large inputs need.

    Fails when the input is empty, or when no row survives the null drop
    (deduplication cannot empty a non-empty table, so that check stops at
    the first complete row and needs no shuffle); with ``sentinels_first`` an
    empty result is written instead.  The receipt carries the stage counts raw,
    complete and distinct, observed during the single write, and written,
    taken from the written files.
    """
    if not sentinels_first:
        require_rows(df, "input")
    if not sentinels_first and drop_incomplete(df).isEmpty():
        raise EmptyInputError("no complete rows remain after dropping nulls")
    counter = StageCounter()
    raw = counter.mark(df, "raw")
    if sentinels_first:
        complete = counter.mark(drop_incomplete(nullify_sentinels(raw)), "complete")
        out = counter.mark(dedupe_rows(complete), "distinct")
    else:
        complete = counter.mark(drop_incomplete(raw), "complete")
        out = nullify_sentinels(counter.mark(dedupe_rows(complete), "distinct"))
    write_parquet_balanced(out, target, files=files)
    counts = counter.counts()
    # Parquet keeps row counts in its file footers, so no data is read for this.
    counts["written"] = df.sparkSession.read.schema(out.schema).parquet(target).count()
    if counts["distinct"] != counts["written"]:
        # A lost stage that was computed again has been counted again.
        counts |= counter.recount()
    return make_receipt("COMMON", target, counts, run_id, run_time)


def clean_generic_file(spark: SparkSession, path: str, target: str, delimiter: str | None = ",",
                       encoding: str | None = "UTF-8", **kwargs) -> CleanReceipt:
    """Read a delimited upload (header, inferred types) and clean it."""
    return clean_generic(scan_csv_dialect(spark, path, delimiter, encoding), target, **kwargs)


def basic_clean_frame(df: DataFrame) -> DataFrame:
    """Rows with no null and no NaN, one copy of each."""
    return dedupe_rows(drop_incomplete(df))


def clean_basic(df: DataFrame, target: str) -> DataFrame:
    """Basic clean written as Parquet, replacing the target; returns the written rows.

    No emptiness check: an empty result is written.  Running it on its own
    output changes nothing.
    """
    out = basic_clean_frame(df)
    write_parquet(out, target)
    return df.sparkSession.read.schema(out.schema).parquet(target)


def clean_basic_file(spark: SparkSession, path: str, target: str, encoding: str = "GBK",
                     schema: T.StructType | None = None) -> DataFrame:
    """Read a GBK (or GB18030) upload with a header and basic-clean it.

    Types are inferred unless ``schema`` gives them; ids that look like numbers need it to stay text.
    """
    return clean_basic(scan_csv_dialect(spark, path, encoding=encoding, schema=schema), target)


def transcode_csv(spark: SparkSession, path: str, target: str, encoding: str = "GBK") -> int:
    """Rewrite GBK CSV as UTF-8 CSV, every field kept as text.

    Values are never inferred, so ids keep their leading zeros.  Returns the
    number of rows written.
    """
    prepare_session(spark)
    df = (spark.read.option("header", True).option("encoding", encoding)
          .option("mode", "PERMISSIVE").option("nullValue", NULL_MARKER).csv(path))
    counter = StageCounter()
    write_csv(counter.mark(df, "rows"), target)
    return counter.counts()["rows"]

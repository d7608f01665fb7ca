"""File writers.  Every writer replaces its target unless told to append."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseflow.functions.text import col_of
from caseflow.session import prepare_session, work_path


def _csv_writer(df: DataFrame, encoding: str, delimiter: str, mode: str):
    # Keep leading and trailing spaces: the writer trims them by default.
    return (df.write.mode(mode)
            .option("header", True)
            .option("encoding", encoding)
            .option("sep", delimiter)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv_single(df: DataFrame, path: str, encoding: str = "UTF-8",
                     delimiter: str = ",") -> None:
    """One CSV part file with a header, replacing the folder.

    The rows are moved to one task by a shuffle, so the scan and filter
    before it keep their parallelism; only the final, usually small, result
    is written by one task.
    """
    prepare_session(df.sparkSession)
    _csv_writer(df.repartition(1), encoding, delimiter, "overwrite").csv(path)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", delimiter: str = ",",
              mode: str = "overwrite") -> None:
    """CSV written in parallel, one header per part file."""
    prepare_session(df.sparkSession)
    _csv_writer(df, encoding, delimiter, mode).csv(path)


def write_parquet(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Parquet at a local or distributed-file-system URI."""
    df.write.mode(mode).parquet(uri)


def write_parquet_balanced(df: DataFrame, path: str, files: int | None = None,
                           mode: str = "overwrite") -> None:
    """Parquet spread evenly over ``files`` part files.

    Without ``files`` the rows are rebalanced and adaptive execution sizes
    the output files, which is the right choice for large data.
    """
    balanced = df.repartition(files) if files else df.hint("rebalance")
    balanced.write.mode(mode).parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str],
                              mode: str = "overwrite") -> None:
    """Parquet partitioned into folders by the ``by`` columns.

    Rows are rebalanced on the partition columns first so each folder gets
    few, well-filled files instead of one file per task.
    """
    balanced = df.hint("rebalance", *[col_of(c) for c in by])
    balanced.write.mode(mode).partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Parquet partitioned by ``by``, replacing only the folders that ``df`` has rows for.

    All other folders, and their files, stay as they are.
    """
    balanced = df.hint("rebalance", *[col_of(c) for c in by])
    balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared work folder and
    read it back.

    This cuts the lineage: later steps read the written table instead of
    recomputing ``df`` (for example re-parsing uploaded text), and a lost
    executor costs a re-read, not a recomputation.  The copy is scratch
    under the shared folder and can be removed once the run is over.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

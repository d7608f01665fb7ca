"""Parquet readers and dataset validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class InvalidDatasetError(ValueError):
    """The path is not a readable, non-empty Parquet dataset."""


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder, read whole."""
    return spark.read.parquet(path)


def dataset_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the files under ``path``: path, length, modified time.

    Uses the binary-file source without its content column, so nothing but
    the listing is read.  Names starting with '_' or '.' are not listed.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .select("path", "length", F.col("modificationTime").alias("modified")))


def _has_marker_or_parquet(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return True
    # Spark's own sources hide names that start with '_'.
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        return True
    try:
        return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                .option("recursiveFileLookup", True)
                .load(path).select("path").limit(1).count() > 0)
    except AnalysisException:
        return False


def validated_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset after checking that it can be loaded.

    The path must exist; a folder must hold a ``_SUCCESS`` marker or a
    ``.parquet`` file; the data must have at least one row.  Any failure
    raises :class:`InvalidDatasetError` before anything is written.
    """
    if not path:
        raise InvalidDatasetError("dataset path is empty")
    if not _has_marker_or_parquet(spark, path):
        raise InvalidDatasetError(f"no Parquet dataset at {path}")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise InvalidDatasetError(f"cannot read Parquet at {path}: {exc}") from exc
    if df.isEmpty():
        raise InvalidDatasetError(f"Parquet dataset at {path} has no rows")
    return df

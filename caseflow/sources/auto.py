"""Open an uploaded path by its extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from caseflow.sources.csv import scan_csv_dialect


class UnsupportedFileError(ValueError):
    """The path has an extension the service does not read."""


def _extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[1].lower() if "." in name else ""


def _holds(spark: SparkSession, path: str, pattern: str) -> bool:
    """Whether a file matching ``pattern`` lies anywhere under ``path``."""
    try:
        return not (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                    .option("recursiveFileLookup", True).load(path).select("path").isEmpty())
    except AnalysisException:
        return False


def scan_auto(spark: SparkSession, path: str, encoding: str = "GBK", infer_types: bool = True) -> DataFrame:
    """Parquet for '.parquet' paths and for folders holding Parquet files,
    CSV with a header for '.csv' paths and for folders holding CSV files;
    anything else is an error.

    A folder is always read whole, whatever its name: every part file, and the
    columns that its partition folders stand for.  CSV is read in ``encoding``, and
    as plain text without ``infer_types``.
    """
    ext = _extension(path)
    if ext == "parquet":
        return spark.read.parquet(path)
    if ext == "csv":
        return scan_csv_dialect(spark, path, encoding=encoding, infer_types=infer_types)
    if _holds(spark, path, "*.parquet"):
        return spark.read.parquet(path)
    if _holds(spark, path, "*.csv"):
        return scan_csv_dialect(spark, path, encoding=encoding, infer_types=infer_types)
    raise UnsupportedFileError(f"neither Parquet nor CSV at {path}")

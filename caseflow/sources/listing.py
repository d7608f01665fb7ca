"""File collections as tables: recursive listings and archive contents."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.files import base_name

ARCHIVE_MEMBER_SCHEMA = "zip_path string, member string, size bigint, readable boolean"


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of ``root``: path, file_name, length, modified.

    The binary-file source lists files on the cluster; without its content
    column no file body is read.  Names starting with '_' or '.' and empty
    files are not listed by that source.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", True)
               .load(root))
    return listing.select(
        "path",
        base_name("path").alias("file_name"),
        "length",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    rows += [(path, info.filename, info.file_size, True) for info in archive.infolist()]
            except (zipfile.BadZipFile, NotImplementedError, ValueError, UnicodeError):
                rows.append((path, None, None, False))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["zip_path", "member", "size", "readable"])


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every '.zip' file under ``root``.

    Spark's own reader fetches the archives, so any storage that it reads will do,
    and storage that cannot be reached raises an error instead of passing for a bad
    archive.  Each archive is held by one task and may have up to 2 GB.  A damaged or
    empty file gives one row with readable false and null member and size; an archive
    without entries gives no rows.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.zip")
             .load(root))
    return files.select("path", "content").mapInArrow(_members, ARCHIVE_MEMBER_SCHEMA)

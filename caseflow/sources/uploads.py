"""Uploaded text files as rows, whatever columns each of them has.

Every file is parsed whole by one task, so a quoted field may hold line
breaks and a header of any length is read; many files are parsed at once.
The result has one common form for all layouts: the file, its header, the line's
number and its fields by position.  Names in a header therefore never become
column names, and cannot clash with others.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.files import relative_source

LINE_SCHEMA = "source_file string, header array<string>, line_no int, fields array<string>"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Where uploads lie below their root: data/<case>/<file>.
UPLOAD_PATTERN = "data/*/*"

# Bytes handed to one micro-batch by default: a backlog of uploads is worked
# off in bounded batches instead of one batch holding everything.  A batch costs
# seconds however little it holds, so small uploads are counted by size, not number.
BYTES_PER_TRIGGER = 1 << 30

# Manifest files handed to one micro-batch by default.
FILES_PER_TRIGGER = 1000

# The file source skips files older than this relative to the newest file
# it has seen.  Uploads can arrive with old modification times (copied with
# their original time), so the limit is set far beyond any upload's age and
# arrival is decided by the checkpoint's record of files already seen.
MAX_FILE_AGE = "36500d"

# Lines handed on at once, and the longest field.
_LINES_AT_ONCE = 20_000
_LONGEST_FIELD = 2 ** 31 - 1


def upload_lines(files: DataFrame, root: str, encoding: str = "GBK") -> DataFrame:
    """The lines of ``files`` (path, content): source_file, header, line_no, fields.

    Line 1 is the header and has a row of its own, so a file with nothing else
    still appears.  An unquoted empty field is null, a quoted one is an empty text; a
    blank line has no fields.  Bytes that the encoding lacks become replacement signs.
    """
    # A byte order mark is no part of the first name.
    codec = "utf-8-sig" if encoding.lower().replace("-", "") == "utf8" else encoding

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_LONGEST_FIELD)
        for batch in batches:
            for source, content in zip(batch.column("source_file"), batch.column("content")):
                text = io.TextIOWrapper(io.BytesIO(content.as_py()), codec, "replace", newline="")
                rows = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
                header, number = None, 1
                while part := list(islice(rows, _LINES_AT_ONCE)):
                    if header is None:
                        header = pa.array([[name or "" for name in part[0]]], pa.list_(pa.string()))
                    same = pa.array([0] * len(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([source.as_py()]).take(same), header.take(same),
                         pa.array(range(number, number + len(part)), pa.int32()),
                         pa.array(part, pa.list_(pa.string()))], names=["source_file", "header", "line_no", "fields"])
                    number += len(part)

    named = files.select(relative_source(F.col("path"), root).alias("source_file"), "content")
    return named.mapInArrow(parse, LINE_SCHEMA)


def read_upload_lines(spark: SparkSession, root: str, pattern: str = UPLOAD_PATTERN,
                      encoding: str = "GBK") -> DataFrame:
    """The lines of every uploaded file under ``root``."""
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{pattern}")
    return upload_lines(files, root, encoding)


def upload_file_stream(spark: SparkSession, root: str, pattern: str = UPLOAD_PATTERN,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly arrived files under ``root`` as a stream; give each micro-batch to ``upload_lines``.

    A micro-batch takes files up to ``BYTES_PER_TRIGGER``, or ``max_files_per_trigger`` files if given.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.load(f"{root.rstrip('/')}/{pattern}")

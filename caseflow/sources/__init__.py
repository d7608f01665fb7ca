"""Readers: delimited text, Parquet, automatic choice and file listings."""

from caseflow.sources.auto import UnsupportedFileError, scan_auto
from caseflow.sources.listing import archive_members, file_catalog
from caseflow.sources.parquet import (InvalidDatasetError, dataset_files, scan_parquet,
                                      validated_parquet)

__all__ = [
    "InvalidDatasetError", "UnsupportedFileError", "archive_members", "dataset_files",
    "file_catalog", "scan_auto",
    "scan_parquet", "validated_parquet",
]

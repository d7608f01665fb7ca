"""Reports over the catalog of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.files import (base_name, coarse_file_type, dotted_extension,
                                      format_size, format_time)
from caseflow.operators.ranking import top_per_group

TOP_FILES = 10


def catalog_report(listing: DataFrame) -> DataFrame:
    """path, file_name, extension, length, modified_text and file_type of
    every listed file (``listing`` has path, length and modified)."""
    name = base_name("path")
    return listing.select(
        "path",
        name.alias("file_name"),
        dotted_extension(name).alias("extension"),
        "length",
        format_time("modified").alias("modified_text"),
        coarse_file_type("path").alias("file_type"),
    )


def top_files(listing: DataFrame, k: int = TOP_FILES) -> DataFrame:
    """Each case's ``k`` largest files, ranked by bytes (ties by path).

    Sizes are ranked as numbers; ``size_text`` is only for display.
    """
    ranked = top_per_group(listing, "case_id", [F.desc("length"), F.asc("path")], k)
    name = F.col("file_name") if "file_name" in listing.columns else base_name("path")
    return ranked.select(
        "case_id", "rank", "path", name.alias("file_name"), "length",
        format_size("length").alias("size_text"),
        format_time("modified").alias("modified_text"),
    )


class UnknownCaseError(ValueError):
    """The requested case is not in the case register."""


def case_file_report(listing: DataFrame, cases: DataFrame, case_id: str = "all",
                     k: int = TOP_FILES) -> DataFrame:
    """Top files of one case (or of every case for 'all') with the case name.

    Only cases present in ``cases`` are reported; asking for a case that is
    not registered is an error.  The case register is small and bounded, so
    it joins without moving the file rows more than once.
    """
    register = cases.select("case_id", "case_name")
    if case_id != "all":
        register = register.filter(F.col("case_id") == F.lit(case_id))
        if register.isEmpty():
            raise UnknownCaseError(f"case {case_id!r} is not registered")
        listing = listing.filter(F.col("case_id") == F.lit(case_id))
    top = top_files(listing, k)
    return top.join(register, "case_id", "inner").select(
        "case_id", "case_name", "rank", "file_name", "length")

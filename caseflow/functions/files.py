"""Column expressions describing files: names, extensions, sizes, times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.text import col_of

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A file larger than this many bytes is shown in MB, otherwise in KB.
MB_DISPLAY_THRESHOLD = 524288


def base_name(path: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def dotted_extension(name: str | Column) -> Column:
    """The name from its last dot on, dot included and case kept.

    Leading dots belong to the stem, so '.hidden' has no extension while
    '..07.csv' has '.csv' and 'a.csv.bak' has '.bak'.
    """
    stem = F.regexp_replace(col_of(name), r"^\.+", "")
    return F.when(stem.contains("."), F.concat(F.lit("."), F.substring_index(stem, ".", -1))) \
        .otherwise(F.lit(""))


def coarse_file_type(path: str | Column) -> Column:
    """'PARQUET', 'CSV' or 'UNKNOWN' by a case-sensitive suffix test."""
    ref = col_of(path)
    return (F.when(ref.endswith(".parquet"), F.lit("PARQUET"))
            .when(ref.endswith(".csv"), F.lit("CSV"))
            .otherwise(F.lit("UNKNOWN")))


def format_time(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp."""
    return F.date_format(col_of(ts), TIME_FORMAT)


def format_size(length: str | Column) -> Column:
    """Human-readable size: MB above 512 KiB, otherwise KB, two decimals.

    Values are rounded half to even before formatting, so 128 bytes prints
    as '0.12KB'.
    """
    n = col_of(length).cast("double")
    mb = F.format_string("%.2fMB", F.bround(n / F.lit(1048576.0), 2))
    kb = F.format_string("%.2fKB", F.bround(n / F.lit(1024.0), 2))
    return F.when(col_of(length) > F.lit(MB_DISPLAY_THRESHOLD), mb).otherwise(kb)


# Scheme and host of a file URI; the path after it is compared with the root's.
_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*"


def relative_source(source_path: Column, root: str) -> Column:
    """The file path relative to the upload ``root`` ('data/c1/x.csv')."""
    anchor = re.sub(_STORE, "/", root).rstrip("/") + "/"
    path = F.regexp_replace(source_path, _STORE, "/")
    return F.when(path.startswith(anchor), F.substring(path, len(anchor) + 1, 2 ** 31 - 1)).otherwise(path)


def case_of(source_file: Column) -> Column:
    """The case id: the path part right after 'data/'."""
    return F.regexp_extract(source_file, r"(?:^|/)data/([^/]+)/", 1)

"""Upload checks over a file manifest and over archive member listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import lower_extension

# Upload rules of the service endpoint: size limit, extensions (lower case,
# without the dot), declared content types, and the allowed name characters.
MAX_UPLOAD_BYTES = 10485760
SERVICE_EXTENSIONS = ("csv", "xlsx", "xls", "parquet")
SERVICE_MIME_TYPES = (
    "text/csv",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/octet-stream",
)
SAFE_NAME_PATTERN = r"^[a-zA-Z0-9._-]+$"

# Rules of the archive-aware upload endpoint: accepted extensions, and the
# case-sensitive suffixes under which an accepted file is actually stored.
ARCHIVE_ENDPOINT_EXTENSIONS = ("xlsx", "xls", "csv", "zip")
STORED_SUFFIXES = (".zip", ".csv", ".xlsx", ".xls")


def upload_reject_reason(length: Column, file_name: Column, content_type: Column,
                         max_bytes: int = MAX_UPLOAD_BYTES,
                         extensions: Sequence[str] = SERVICE_EXTENSIONS,
                         mime_types: Sequence[str] = SERVICE_MIME_TYPES,
                         name_pattern: str = SAFE_NAME_PATTERN) -> Column:
    """The first failed upload check, or null when every check passes.

    Order: 'empty', 'too_large', 'extension', 'mime', 'unsafe_name',
    'name_chars'.  A file of exactly ``max_bytes`` passes the size check.
    """
    ext = lower_extension(file_name)
    return (F.when(length == 0, F.lit("empty"))
            .when(length > F.lit(max_bytes), F.lit("too_large"))
            .when(file_name.isNull() | ~ext.isin(list(extensions)), F.lit("extension"))
            .when(content_type.isNull() | ~content_type.isin(list(mime_types)), F.lit("mime"))
            .when(file_name.contains(".."), F.lit("unsafe_name"))
            .when(~file_name.rlike(name_pattern), F.lit("name_chars")))


def audit_files(manifest: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES,
                extensions: Sequence[str] = SERVICE_EXTENSIONS) -> DataFrame:
    """path, case_id and the first failed upload check of every file."""
    return manifest.select(
        "path", "case_id",
        upload_reject_reason(F.col("length"), F.col("file_name"), F.col("content_type"),
                             max_bytes, extensions).alias("reject_reason"))


def accepted_name(name: Column, extensions: Sequence[str] = ARCHIVE_ENDPOINT_EXTENSIONS) -> Column:
    """Non-empty name with a dot whose last extension (any case) is allowed."""
    ok = (name != "") & name.contains(".") & lower_extension(name).isin(list(extensions))
    return F.coalesce(ok, F.lit(False))


def audit_files_archive_endpoint(manifest: DataFrame) -> DataFrame:
    """Per file: ``accepted`` by extension alone, and ``stored`` when the
    name also ends, case-sensitively, in a suffix the endpoint saves."""
    name = F.col("file_name")
    accepted = accepted_name(name)
    stored = F.lit(False)
    for suffix in STORED_SUFFIXES:
        stored = stored | F.coalesce(name.endswith(suffix), F.lit(False))
    return manifest.select("path", "case_id", accepted.alias("accepted"),
                           (accepted & stored).alias("stored"))


def audit_archives(manifest: DataFrame, members: DataFrame) -> DataFrame:
    """Accept or reject each uploaded '.zip' file by its member listing.

    ``members`` has one row per entry (zip_path, member, readable); an
    archive that cannot be opened has a row with readable false.  The
    listing is reduced per archive before the join, so the join carries one
    row per archive.  Reason 'corrupt' wins over 'member'; directory entries
    (ending in '/') and nested archives pass; an archive with no entries is
    allowed.
    """
    member = F.col("member")
    bad = member.isNotNull() & ~member.endswith("/") & ~accepted_name(member)
    per_archive = members.groupBy(F.col("zip_path").alias("path")).agg(
        F.count(member).alias("members"),
        F.count(F.when(bad, F.lit(1))).alias("bad"),
        F.max(F.when(~F.col("readable"), F.lit(True)).otherwise(F.lit(False))).alias("corrupt"),
    )
    archives = manifest.filter(F.col("path").endswith(".zip")).select("path")
    joined = archives.join(per_archive, "path", "left")
    corrupt = F.coalesce(F.col("corrupt"), F.lit(False))
    members_n = F.coalesce(F.col("members"), F.lit(0))
    bad_n = F.coalesce(F.col("bad"), F.lit(0))
    reason = F.when(corrupt, F.lit("corrupt")).when(bad_n > 0, F.lit("member"))
    return joined.select(
        "path",
        F.when(corrupt, F.lit(0)).otherwise(members_n).cast("bigint").alias("member_count"),
        F.when(corrupt, F.lit(0)).otherwise(bad_n).cast("bigint").alias("bad_members"),
        reason.isNull().alias("allowed"),
        reason.alias("reason"),
    )

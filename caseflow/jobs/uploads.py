"""Jobs over the upload catalog: audits, listings, reports and censuses.

``file_manifest`` lists every uploaded file (path, case_id, file_name,
length, modified, content_type); ``archive_members`` lists the entries of
uploaded ZIP archives; ``cases`` is the case register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import audit, census
from caseflow.jobs.tickets import CLEAN_TICKETS_SQL
from caseflow.plans import files, overview
from caseflow.plans.intake import intake_uploads
from caseflow.plans.tickets import DATED_COLUMNS
from caseflow.session import prepare_session, work_path

REPORT_CASE = "all"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def audit_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """The first upload rule each file breaks (null when it passes)."""
    return audit.audit_files(_table(spark, tables, "file_manifest"))


def audit_uploads_archive_endpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each file is accepted, and stored, by the archive endpoint."""
    return audit.audit_files_archive_endpoint(_table(spark, tables, "file_manifest"))


def audit_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Accept or reject every uploaded '.zip' by its member listing."""
    return audit.audit_archives(_table(spark, tables, "file_manifest"),
                                _table(spark, tables, "archive_members"))


def file_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every uploaded file with name, extension, size, time and coarse type."""
    return files.catalog_report(_table(spark, tables, "file_manifest"))


def top_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each case's ten largest files with human-readable sizes."""
    return files.top_files(_table(spark, tables, "file_manifest"))


def case_file_report(spark: SparkSession, tables: str, case_id: str = REPORT_CASE) -> DataFrame:
    """Top files of registered cases with the case name."""
    return files.case_file_report(_table(spark, tables, "file_manifest"),
                                  _table(spark, tables, "cases"), case_id)


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    return census.table_counts([_table(spark, tables, "fund_transfers"),
                                _table(spark, tables, "user_profiles")])


def data_census(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of all imported case tables with the two category subtotals."""
    return census.table_census(_counts(spark, tables))


def case_data_census(spark: SparkSession, tables: str, case_id: str = "c1") -> DataFrame:
    """The census of one case's tables (names starting '<case_id>_')."""
    return census.case_census(_counts(spark, tables), case_id)


def case_data_census_all(spark: SparkSession, tables: str) -> DataFrame:
    """The per-case census of every registered case in one pass."""
    return census.case_census_all(_counts(spark, tables), _table(spark, tables, "cases"))


def case_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Files, rejected files, ticket sales and imported rows of every registered case."""
    names = ("cases", "file_manifest", "ticket_lines", "fund_transfers", "user_profiles")
    return overview.case_overview(*(_table(spark, tables, name) for name in names))


def intake(spark: SparkSession, tables: str) -> DataFrame:
    """What became of every upload: rejected, loaded as tickets or as a generic table, or stored."""
    names = ("file_manifest", "archive_members", "ticket_lines")
    return intake_uploads(*(_table(spark, tables, name) for name in names), work_path(spark, "intake"))


AUDIT_UPLOADS_SQL = r"""
SELECT path, case_id,
  CASE
    WHEN length = 0 THEN 'empty'
    WHEN length > 10485760 THEN 'too_large'
    WHEN (CASE WHEN contains(file_name, '.') THEN lower(split_part(file_name, '.', -1)) ELSE '' END)
         NOT IN ('csv', 'xlsx', 'xls', 'parquet') THEN 'extension'
    WHEN content_type IS NULL OR content_type NOT IN ('text/csv', 'application/vnd.ms-excel',
         'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet',
         'application/octet-stream') THEN 'mime'
    WHEN contains(file_name, '..') THEN 'unsafe_name'
    WHEN NOT regexp_full_match(file_name, '[a-zA-Z0-9._-]+') THEN 'name_chars'
  END AS reject_reason
FROM file_manifest
"""

CASE_OVERVIEW_SQL = CLEAN_TICKETS_SQL + f""",
audit AS ({AUDIT_UPLOADS_SQL}),
f AS (SELECT case_id, count(*) AS files, sum(length)::BIGINT AS bytes, max(modified) AS last_upload
      FROM file_manifest GROUP BY case_id),
r AS (SELECT case_id, count(reject_reason) AS rejected_files FROM audit GROUP BY case_id),
t AS (SELECT regexp_extract(source_file, '(?:^|/)data/([^/]+)/', 1) AS case_id, count(*) AS tickets,
             sum(amount) AS ticket_amount FROM valid GROUP BY 1),
b AS (SELECT case_id, count(*) AS trans_rows FROM cases JOIN fund_transfers
      ON starts_with(table_name, case_id || '_') GROUP BY case_id),
u AS (SELECT case_id, count(*) AS user_rows FROM cases JOIN user_profiles
      ON starts_with(table_name, case_id || '_') GROUP BY case_id)
SELECT case_id, case_name, coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes,
       coalesce(rejected_files, 0) AS rejected_files, last_upload, coalesce(tickets, 0) AS tickets,
       coalesce(ticket_amount, 0) AS ticket_amount, coalesce(trans_rows, 0) AS trans_rows,
       coalesce(user_rows, 0) AS user_rows
FROM cases LEFT JOIN f USING (case_id) LEFT JOIN r USING (case_id) LEFT JOIN t USING (case_id)
LEFT JOIN b USING (case_id) LEFT JOIN u USING (case_id)
"""

AUDIT_UPLOADS_ARCHIVE_ENDPOINT_SQL = """
SELECT path, case_id, accepted,
       accepted AND (suffix(file_name, '.zip') OR suffix(file_name, '.csv')
                     OR suffix(file_name, '.xlsx') OR suffix(file_name, '.xls')) AS stored
FROM (SELECT *, coalesce(file_name <> '' AND contains(file_name, '.')
                AND lower(split_part(file_name, '.', -1)) IN ('xlsx', 'xls', 'csv', 'zip'), false)
                AS accepted
      FROM file_manifest)
"""

AUDIT_ARCHIVES_SQL = """
WITH m AS (
  SELECT zip_path,
         count(member) AS members,
         count(*) FILTER (WHERE member IS NOT NULL AND NOT suffix(member, '/') AND NOT coalesce(
             member <> '' AND contains(member, '.')
             AND lower(split_part(member, '.', -1)) IN ('xlsx', 'xls', 'csv', 'zip'), false)) AS bad,
         bool_or(NOT readable) AS corrupt
  FROM archive_members GROUP BY zip_path
)
SELECT f.path,
       CASE WHEN coalesce(m.corrupt, false) THEN 0 ELSE coalesce(m.members, 0) END AS member_count,
       CASE WHEN coalesce(m.corrupt, false) THEN 0 ELSE coalesce(m.bad, 0) END AS bad_members,
       NOT coalesce(m.corrupt, false) AND coalesce(m.bad, 0) = 0 AS allowed,
       CASE WHEN coalesce(m.corrupt, false) THEN 'corrupt'
            WHEN coalesce(m.bad, 0) > 0 THEN 'member' END AS reason
FROM file_manifest f LEFT JOIN m ON f.path = m.zip_path
WHERE suffix(f.path, '.zip')
"""

_RAW = ", ".join(DATED_COLUMNS)

INTAKE_SQL = CLEAN_TICKETS_SQL + f""",
audit AS ({AUDIT_UPLOADS_SQL}),
archives AS ({AUDIT_ARCHIVES_SQL}),
judged AS (
  SELECT m.path, m.case_id, CASE WHEN suffix(m.path, '.zip') THEN z.reason ELSE nullif(a.reject_reason, 'name_chars') END AS reason,
         CASE WHEN suffix(m.path, '.zip') THEN 'stored' WHEN contains(split_part(m.path, '/', -1), '竞彩') THEN 'tickets'
              WHEN suffix(lower(m.path), '.csv') THEN 'generic' ELSE 'stored' END AS route
  FROM file_manifest m JOIN audit a USING (path) LEFT JOIN archives z USING (path)),
given AS (SELECT source_file AS path, count(*) AS n FROM ticket_lines GROUP BY 1),
t AS (SELECT source_file AS path, count(*) AS n FROM valid GROUP BY 1),
g AS (SELECT source_file AS path, count(*) AS n FROM (
        SELECT DISTINCT source_file, {_RAW} FROM ticket_lines
        WHERE {" AND ".join(f"{c} <> ''" for c in DATED_COLUMNS)}) GROUP BY 1)
SELECT path, case_id, CASE WHEN reason IS NULL THEN route ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL AND route <> 'stored' THEN coalesce(given.n, 0) ELSE 0 END AS input_rows,
       CASE WHEN reason IS NOT NULL THEN 0 WHEN route = 'tickets' THEN coalesce(t.n, 0)
            WHEN route = 'generic' THEN coalesce(g.n, 0) ELSE 0 END AS output_rows
FROM judged LEFT JOIN given USING (path) LEFT JOIN t USING (path) LEFT JOIN g USING (path)
"""

FILE_CATALOG_SQL = r"""
SELECT path, split_part(path, '/', -1) AS file_name,
       CASE WHEN contains(regexp_replace(split_part(path, '/', -1), '^\.+', ''), '.')
            THEN '.' || split_part(regexp_replace(split_part(path, '/', -1), '^\.+', ''), '.', -1)
            ELSE '' END AS extension,
       length, strftime(modified, '%Y-%m-%d %H:%M:%S') AS modified_text,
       CASE WHEN suffix(path, '.parquet') THEN 'PARQUET' WHEN suffix(path, '.csv') THEN 'CSV'
            ELSE 'UNKNOWN' END AS file_type
FROM file_manifest
"""

TOP_FILES_SQL = """
SELECT case_id, rank, path, file_name, length,
       CASE WHEN length > 524288 THEN printf('%.2fMB', round_even(length / 1048576.0, 2))
            ELSE printf('%.2fKB', round_even(length / 1024.0, 2)) END AS size_text,
       strftime(modified, '%Y-%m-%d %H:%M:%S') AS modified_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY case_id ORDER BY length DESC, path) AS INTEGER)
                AS rank FROM file_manifest)
WHERE rank <= 10
"""

CASE_FILE_REPORT_SQL = """
SELECT t.case_id, c.case_name, t.rank, t.file_name, t.length
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY case_id ORDER BY length DESC, path) AS INTEGER)
                AS rank FROM file_manifest) t
JOIN cases c ON c.case_id = t.case_id
WHERE t.rank <= 10
"""

_TABLE_COUNTS = """
WITH counts AS (
  SELECT table_name, count(*) AS n FROM (
    SELECT table_name FROM fund_transfers UNION ALL SELECT table_name FROM user_profiles)
  GROUP BY table_name)
"""

_CENSUS_SUMS = """
  CAST(sum(n) FILTER (WHERE NOT contains(lower(table_name), 'table')) AS BIGINT) AS total_rows,
  CAST(sum(n) FILTER (WHERE contains(table_name, '资金交易')) AS BIGINT) AS trans_rows,
  CAST(sum(n) FILTER (WHERE contains(table_name, '用户信息综合数据')) AS BIGINT) AS user_rows
"""

DATA_CENSUS_SQL = _TABLE_COUNTS + "SELECT" + _CENSUS_SUMS + "FROM counts"

CASE_DATA_CENSUS_SQL = (_TABLE_COUNTS + "SELECT" + _CENSUS_SUMS
                        + "FROM counts WHERE starts_with(table_name, 'c1_')")

CASE_DATA_CENSUS_ALL_SQL = _TABLE_COUNTS + """
SELECT c.case_id, s.total_rows, s.trans_rows, s.user_rows
FROM cases c LEFT JOIN LATERAL (
  SELECT """ + _CENSUS_SUMS + """
  FROM counts WHERE starts_with(counts.table_name, c.case_id || '_')) s ON true
"""

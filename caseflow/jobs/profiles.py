"""Profiling and schema jobs over the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans import profile
from caseflow.session import prepare_session


def profile_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Exact profile of fund transfers, read from its Parquet path."""
    prepare_session(spark)
    return profile.profile_path(spark, f"{tables}/fund_transfers.parquet").profile


def profile_transfers_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate profile: exact counts, estimated distincts and quartiles."""
    prepare_session(spark)
    return profile.profile_path(spark, f"{tables}/fund_transfers.parquet", approximate=True).profile


def ticket_lines_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the ticket-lines table, read from the Parquet footer only."""
    prepare_session(spark)
    return profile.table_schema(spark, spark.read.parquet(f"{tables}/ticket_lines.parquet"))


def preview_ticket_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Schema, counts, quartiles and first values of the ticket-lines table."""
    prepare_session(spark)
    return profile.preview_path(spark, f"{tables}/ticket_lines.parquet")


# Columns of fund_transfers and whether each is numeric, for the SQL below.
_TRANSFER_FIELDS = (
    ("txn_no", "bigint", True), ("table_name", "string", False),
    ("account_no", "string", False), ("account_name", "string", False),
    ("counterparty_no", "string", False), ("counterparty_name", "string", False),
    ("direction", "string", False), ("amount", "double", True), ("balance", "double", True),
    ("trade_time", "timestamp_ntz", False), ("channel", "string", False),
    ("remark", "string", False),
)


def _profile_select(name: str, dtype: str, numeric: bool) -> str:
    q = (f"quantile_cont({name}, 0.25) AS p25, quantile_cont({name}, 0.5) AS p50, "
         f"quantile_cont({name}, 0.75) AS p75" if numeric
         else "NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75")
    return (f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, true AS nullable, "
            f"count(*) AS row_count, count({name}) AS count, "
            f"count(DISTINCT {name}) AS distinct_count, {q} FROM fund_transfers")


PROFILE_TRANSFERS_SQL = "\nUNION ALL\n".join(
    _profile_select(n, t, num) for n, t, num in _TRANSFER_FIELDS)

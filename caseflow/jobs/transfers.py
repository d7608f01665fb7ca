"""Jobs over imported case tables: fund transfers, user profiles, events.

Analyses write their result as one CSV file under the session's shared
work folder and return the result rows; cleaning jobs write Parquet there
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.aggregates import group_summary
from caseflow.operators.filters import filter_threshold
from caseflow.operators.ranking import preview_rows
from caseflow.plans import analysis, flows, generic, profiles_by_risk
from caseflow.session import prepare_session, work_path
from caseflow.sinks.files import write_csv
from caseflow.sources.csv import NULL_MARKER

LARGE_TRANSFER_THRESHOLD = 10000.0
TRANSFER_WINDOW = "2023-03-01,2023-03-31"

# Part files the service writes for a cleaned table.
SERVICE_FILES = 10


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def threshold_analysis(spark: SparkSession, tables: str,
                       threshold: float = LARGE_TRANSFER_THRESHOLD) -> DataFrame:
    """Transfers whose amount is strictly above ``threshold``, exported as CSV."""
    result = analysis.analyze(table(spark, tables, "fund_transfers"), "threshold",
                              work_path(spark, "analysis_threshold"), threshold=threshold)
    return result.data


def time_range_analysis(spark: SparkSession, tables: str,
                        time_range: str = TRANSFER_WINDOW) -> DataFrame:
    """Transfers with trade_time in the inclusive range, exported as CSV."""
    result = analysis.analyze(table(spark, tables, "fund_transfers"), "time_series",
                              work_path(spark, "analysis_time_range"),
                              time_range=time_range, time_column="trade_time")
    return result.data


def group_analysis(spark: SparkSession, tables: str, group_by: str = "channel") -> DataFrame:
    """Count, total and average amount per channel, exported as CSV."""
    result = analysis.analyze(table(spark, tables, "fund_transfers"), "group",
                              work_path(spark, "analysis_group"), group_by=group_by)
    return result.data


def events_group_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Count, value total and value average per event type."""
    return group_summary(table(spark, tables, "events"), "event_type", "value")


def large_transfers_by_account(spark: SparkSession, tables: str,
                               threshold: float = LARGE_TRANSFER_THRESHOLD) -> DataFrame:
    """Per account, count and sum of the transfers above ``threshold``.

    One account holds a large share of the rows; the partial aggregation
    reduces it to one row per input partition before the shuffle.
    """
    kept = filter_threshold(table(spark, tables, "fund_transfers"), threshold, "amount")
    return group_summary(kept, "account_no", "amount")


def convert_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Fund transfers written unchanged as Parquet, read back."""
    uri, _ = analysis.convert_to_parquet(table(spark, tables, "fund_transfers"),
                                         work_path(spark, "converted"))
    return spark.read.parquet(uri)


def generic_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Generic clean of fund transfers (nulls and duplicates dropped, then
    sentinels nulled), read back from the written Parquet."""
    target = work_path(spark, "clean_generic")
    generic.clean_generic(table(spark, tables, "fund_transfers"), target, files=SERVICE_FILES)
    return spark.read.parquet(target)


def generic_clean_sentinels_first(spark: SparkSession, tables: str) -> DataFrame:
    """Generic clean with the sentinels nulled before the drops."""
    target = work_path(spark, "clean_generic_sentinels_first")
    generic.clean_generic(table(spark, tables, "fund_transfers"), target, sentinels_first=True)
    return spark.read.parquet(target)


def generic_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stage counts (raw, complete, distinct, written) of one generic clean."""
    target = work_path(spark, "clean_generic_counts")
    receipt = generic.clean_generic(table(spark, tables, "fund_transfers"), target)
    return spark.createDataFrame(
        [(s, receipt.stage_rows[s]) for s in ("raw", "complete", "distinct", "written")],
        "stage string, rows bigint")


def basic_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Basic clean of user profiles, read back from the written Parquet."""
    target = work_path(spark, "clean_basic")
    generic.clean_basic(table(spark, tables, "user_profiles"), target)
    return spark.read.parquet(target)


def export_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Fund transfers written as UTF-8 CSV part files (a header in each),
    read back with the header and the table's own schema."""
    df = table(spark, tables, "fund_transfers")
    target = work_path(spark, "export_csv")
    write_csv(df, target)
    return (spark.read.schema(df.schema).option("header", True)
            .option("nullValue", NULL_MARKER).option("multiLine", True).csv(target))


def account_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: inflows, outflows and distinct counterparties, each
    transfer counted once."""
    return flows.account_flows(table(spark, tables, "fund_transfers"))


def accounts_across_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts that occur in the transfers of two or more registered cases."""
    return flows.accounts_across_cases(table(spark, tables, "fund_transfers"), table(spark, tables, "cases"))


def pass_through(spark: SparkSession, tables: str, hours: int = 24) -> DataFrame:
    """Incoming transfers whose amount left the account again within ``hours``."""
    return flows.pass_through(table(spark, tables, "fund_transfers"), hours)


def users_by_province_and_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct users of the user-information tables per folded
    province and risk level."""
    return profiles_by_risk.users_by_province_and_risk(table(spark, tables, "user_profiles"))


def preview_ordered(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first ``n`` transfers by txn_no."""
    return preview_rows(table(spark, tables, "fund_transfers"), n, ["txn_no"])


_TRANSFER_COLUMNS = ("txn_no, table_name, account_no, account_name, counterparty_no, "
                     "counterparty_name, direction, amount, balance, trade_time, channel, remark")

THRESHOLD_ANALYSIS_SQL = f"SELECT {_TRANSFER_COLUMNS} FROM fund_transfers WHERE amount > 10000"

TIME_RANGE_ANALYSIS_SQL = (
    f"SELECT {_TRANSFER_COLUMNS} FROM fund_transfers "
    "WHERE trade_time BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-31 00:00:00'")

GROUP_ANALYSIS_SQL = """
SELECT channel, count(*) AS count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM fund_transfers GROUP BY channel
"""

EVENTS_GROUP_ANALYSIS_SQL = """
SELECT event_type, count(*) AS count, sum(value) AS total_amount, avg(value) AS avg_amount
FROM events GROUP BY event_type
"""

LARGE_TRANSFERS_BY_ACCOUNT_SQL = """
SELECT account_no, count(*) AS count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM fund_transfers WHERE amount > 10000 GROUP BY account_no
"""

CONVERT_TO_PARQUET_SQL = f"SELECT {_TRANSFER_COLUMNS} FROM fund_transfers"

_COMPLETE_TRANSFERS = " AND ".join(
    f"{c.strip()} IS NOT NULL" for c in _TRANSFER_COLUMNS.split(",")) + \
    " AND NOT isnan(amount) AND NOT isnan(balance)"

_NULLED = ", ".join(
    f"CASE WHEN {c} IN ('NULL', 'N/A') THEN NULL ELSE {c} END AS {c}"
    if c not in ("txn_no", "amount", "balance", "trade_time") else c
    for c in (x.strip() for x in _TRANSFER_COLUMNS.split(",")))

GENERIC_CLEAN_SQL = f"""
SELECT {_NULLED} FROM (
  SELECT DISTINCT {_TRANSFER_COLUMNS} FROM fund_transfers WHERE {_COMPLETE_TRANSFERS})
"""

GENERIC_CLEAN_SENTINELS_FIRST_SQL = f"""
SELECT DISTINCT {_TRANSFER_COLUMNS} FROM (SELECT {_NULLED} FROM fund_transfers)
WHERE {_COMPLETE_TRANSFERS}
"""

GENERIC_STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows FROM fund_transfers
UNION ALL SELECT 'complete', count(*) FROM fund_transfers WHERE {_COMPLETE_TRANSFERS}
UNION ALL SELECT 'distinct', count(*) FROM (
  SELECT DISTINCT {_TRANSFER_COLUMNS} FROM fund_transfers WHERE {_COMPLETE_TRANSFERS})
UNION ALL SELECT 'written', count(*) FROM (
  SELECT DISTINCT {_TRANSFER_COLUMNS} FROM fund_transfers WHERE {_COMPLETE_TRANSFERS})
"""

_PROFILE_COLUMNS = ("user_id", "table_name", "user_name", "phone", "gender", "birth_date",
                    "province", "address", "registered_at", "risk_level")

BASIC_CLEAN_SQL = (f"SELECT DISTINCT {', '.join(_PROFILE_COLUMNS)} FROM user_profiles WHERE "
                   + " AND ".join(f"{c} IS NOT NULL" for c in _PROFILE_COLUMNS))

EXPORT_CSV_ROUND_TRIP_SQL = f"SELECT {_TRANSFER_COLUMNS} FROM fund_transfers"

PREVIEW_ORDERED_SQL = f"SELECT {_TRANSFER_COLUMNS} FROM fund_transfers ORDER BY txn_no LIMIT 100"

ACCOUNT_FLOWS_SQL = """
SELECT account_no,
       count(*) FILTER (WHERE direction = '进') AS in_count,
       sum(amount) FILTER (WHERE direction = '进' AND amount IS NOT NULL AND NOT isnan(amount))
         AS in_total,
       count(*) FILTER (WHERE direction = '出') AS out_count,
       sum(amount) FILTER (WHERE direction = '出' AND amount IS NOT NULL AND NOT isnan(amount))
         AS out_total,
       count(DISTINCT counterparty_no) AS counterparties
FROM (SELECT * FROM fund_transfers QUALIFY row_number() OVER (PARTITION BY txn_no) = 1)
GROUP BY account_no
"""

USERS_BY_PROVINCE_AND_RISK_SQL = """
WITH once AS (SELECT DISTINCT * FROM user_profiles),
folded AS (
  SELECT user_id,
         nullif(regexp_replace(trim(CASE WHEN province IN ('NULL', 'N/A') THEN NULL
                                         ELSE province END, ' '), '省$', ''), '') AS province,
         CASE WHEN risk_level IN ('NULL', 'N/A') THEN NULL ELSE risk_level END AS risk_level
  FROM once)
SELECT province, risk_level, count(*) AS rows, count(DISTINCT user_id) AS users
FROM folded GROUP BY province, risk_level
"""

ACCOUNTS_ACROSS_CASES_SQL = """
WITH sides AS (
  SELECT DISTINCT txn_no, case_id, trade_time, unnest([account_no, counterparty_no]) AS account_no
  FROM fund_transfers JOIN cases ON starts_with(table_name, case_id || '_'))
SELECT account_no, count(DISTINCT case_id) AS cases, list_sort(list(DISTINCT case_id)) AS case_ids,
       count(DISTINCT txn_no) AS transfers, min(trade_time) AS first_time, max(trade_time) AS last_time
FROM sides WHERE account_no NOT IN ('', 'NULL', 'N/A')
GROUP BY account_no HAVING count(DISTINCT case_id) >= 2
"""

PASS_THROUGH_SQL = """
WITH once AS (SELECT DISTINCT txn_no, account_no, direction, amount, trade_time FROM fund_transfers
              WHERE amount > 0 AND NOT isnan(amount))
SELECT i.txn_no, i.account_no, i.trade_time, i.amount, count(*) AS payments, round(sum(o.amount), 2) AS paid_out
FROM once i JOIN once o ON i.account_no = o.account_no AND i.direction = '进' AND o.direction = '出'
  AND o.trade_time > i.trade_time AND o.trade_time <= i.trade_time + INTERVAL 24 HOUR
GROUP BY ALL HAVING round(sum(o.amount), 2) >= i.amount
"""

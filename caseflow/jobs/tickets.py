"""Ticket jobs over a folder holding the ``ticket_lines`` table.

``ticket_lines`` has one row per data line of an uploaded ticket file with
every field still text, plus ``source_file``, ``line_no`` and
``loaded_at``.  Each job cleans it with the shared ticket rules and answers
one question.  Each ``*_SQL`` constant states the same answer in DuckDB SQL
over the table registered under its own name; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.files import case_of
from caseflow.operators.aggregates import quantiles
from caseflow.operators.filters import filter_threshold, filter_time_range
from caseflow.plans import case_tickets, ledger, profile_history
from caseflow.plans import tickets as tk
from caseflow.session import prepare_session, work_path

LARGE_STAKE_THRESHOLD = 1000.0
# Lines that arrived before this time are taken in first, the others later.
ARRIVAL_CUTOFF = "2024-01-01 00:00:00"
SALES_WINDOW = "2024-01-01,2024-01-31"


def ticket_lines(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{tables}/ticket_lines.parquet")


def valid_tickets(spark: SparkSession, tables: str, keep=()) -> DataFrame:
    """Valid cleaned tickets (13 columns), repeated lines included."""
    return tk.clean_tickets_frame(ticket_lines(spark, tables), dated=True, keep=keep)


def sales_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticket count, total and average amount per province centre."""
    return tk.sales_summary(valid_tickets(spark, tables), "province")


def sales_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticket count, total and average amount per city centre."""
    return tk.sales_summary(valid_tickets(spark, tables), "city")


def sales_by_game_type(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticket count, total and average amount per game type."""
    return tk.sales_summary(valid_tickets(spark, tables), "game_type")


def sales_by_pass_type(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticket count, total and average amount per parlay code."""
    return tk.sales_summary(valid_tickets(spark, tables), "pass_type")


def sales_by_terminal(spark: SparkSession, tables: str) -> DataFrame:
    """Per selling terminal; one terminal sells a large share of tickets,
    which the partial aggregation absorbs before the shuffle."""
    return tk.sales_summary(valid_tickets(spark, tables), "terminal_id")


def sales_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per parsed sale day; unreadable days form the null group."""
    return tk.sales_summary(valid_tickets(spark, tables), "sale_date")


def sales_by_case(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticket count, total and average amount per case, the case
    being the folder after 'data/' in the upload path."""
    clean = valid_tickets(spark, tables, keep=["source_file"])
    return tk.sales_summary(clean.withColumn("case_id", case_of(F.col("source_file"))), "case_id")


def sales_restated(spark: SparkSession, tables: str) -> DataFrame:
    """How each month's valid sales grew as later uploads arrived."""
    return tk.restated_sales(valid_tickets(spark, tables, keep=["loaded_at"]))


def sales_by_match(spark: SparkSession, tables: str) -> DataFrame:
    """Valid tickets and stakes per sale day and match named in the bet texts."""
    return tk.match_sales(valid_tickets(spark, tables))


def _by_arrival(lines: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return lines.filter(early), lines.filter(~early)


def ticket_ledger(spark: SparkSession, tables: str, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Each ticket once, in its latest version: early uploads make the ledger, later ones are merged into it."""
    target = work_path(spark, "ticket_ledger")
    clean = valid_tickets(spark, tables, keep=ledger.ORIGIN_COLUMNS)
    ledger.create_ledger(spark, target)
    for arrived in _by_arrival(clean, cutoff):
        ledger.merge_tickets(arrived, target)
    return ledger.read_ledger(spark, target)


def refreshed_case_tickets(spark: SparkSession, tables: str, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Cleaned tickets by case; run 2 rebuilds only the cases that later uploads belong to."""
    target = work_path(spark, "case_tickets")
    lines = ticket_lines(spark, tables)
    early, late = _by_arrival(lines, cutoff)
    case_tickets.refresh_cases(early, early, target, run=1)
    case_tickets.refresh_cases(lines, late, target, run=2)
    return case_tickets.read_case_tickets(spark, target)


def profile_by_month(spark: SparkSession, tables: str, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Profile of all tickets so far at the end of each month; later months build on the earlier ones' sketches."""
    history = work_path(spark, "profile_history")
    for arrived in _by_arrival(valid_tickets(spark, tables, keep=["loaded_at"]), cutoff):
        profile_history.add_months(arrived, history)
    return profile_history.read_profile_history(spark, history)


def large_stakes(spark: SparkSession, tables: str,
                 threshold: float = LARGE_STAKE_THRESHOLD) -> DataFrame:
    """Valid tickets whose amount is strictly above ``threshold``."""
    return filter_threshold(valid_tickets(spark, tables), threshold, "amount")


def sales_in_window(spark: SparkSession, tables: str, time_range: str = SALES_WINDOW) -> DataFrame:
    """Valid tickets sold within the inclusive range 'start,end'."""
    return filter_time_range(valid_tickets(spark, tables), time_range, "sale_time")


def amount_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quartiles of amount and multiple over valid tickets."""
    return quantiles(valid_tickets(spark, tables), ["amount", "multiple"])


def amount_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles (values from the data, rank error under 1%)."""
    return quantiles(valid_tickets(spark, tables), ["amount", "multiple"], approximate=True)


def rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Dropped lines with the first rule each fails and their raw texts."""
    return tk.ticket_rejects(ticket_lines(spark, tables))


def time_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose sale date or time text is present but unreadable."""
    return tk.time_parse_failures(ticket_lines(spark, tables))


def duplicate_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket numbers on two or more valid rows."""
    return tk.duplicate_numbers(valid_tickets(spark, tables, keep=["source_file"]))


def distinct_terminals_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Per province: rows, estimated distinct terminals and ticket numbers."""
    return tk.distinct_terminals_estimate(valid_tickets(spark, tables))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw, typed, valid and written counts of one partitioned clean.

    The counts are observed during the write of the cleaned dataset.
    """
    target = work_path(spark, "tickets_dated")
    receipt = tk.write_clean_tickets_dated(ticket_lines(spark, tables), target)
    return spark.createDataFrame(
        [(stage, receipt.stage_rows[stage]) for stage in ("raw", "typed", "valid", "written")],
        "stage string, rows bigint")


# DuckDB statement of the cleaning rules: trim ASCII spaces, defaults,
# sport recoding, numbers with fallbacks, slash dates and minutes.
CLEAN_TICKETS_SQL = """
WITH typed AS (
  SELECT
    source_file, line_no, loaded_at,
    trim(ticket_number, ' ') AS ticket_number,
    coalesce(trim(province, ' '), '未知') AS province,
    coalesce(trim(city, ' '), '未知') AS city,
    trim(store_id, ' ') AS store_id,
    trim(terminal_id, ' ') AS terminal_id,
    CAST(try_strptime(trim(sale_date, ' '), '%Y/%m/%d') AS DATE) AS sale_date,
    coalesce(try_strptime(trim(sale_time, ' '), '%Y/%m/%d %H:%M'),
             date_trunc('minute', try_strptime(trim(sale_time, ' '), '%Y/%m/%d %H:%M:%S')))
      AS sale_time,
    CASE coalesce(trim(sport_type, ' '), '未知')
      WHEN '足球' THEN 'FOOTBALL' WHEN '篮球' THEN 'BASKETBALL'
      ELSE coalesce(trim(sport_type, ' '), '未知') END AS sport_type,
    trim(pass_type, ' ') AS pass_type,
    coalesce(trim(game_type, ' '), '未知') AS game_type,
    CASE WHEN try_cast(trim(amount, ' ') AS DOUBLE) IS NULL
              OR isnan(try_cast(trim(amount, ' ') AS DOUBLE)) THEN 0.0
         ELSE try_cast(trim(amount, ' ') AS DOUBLE) END AS amount,
    trim(bet_content, ' ') AS bet_content,
    coalesce(try_cast(trunc(try_cast(trim(multiple, ' ') AS DOUBLE)) AS INTEGER), 1) AS multiple,
    amount AS raw_amount, multiple AS raw_multiple,
    sale_date AS raw_date, sale_time AS raw_time
  FROM ticket_lines
),
valid AS (
  SELECT * FROM typed WHERE ticket_number IS NOT NULL AND amount > 0 AND multiple > 0
)
"""

_SUMMARY = ("SELECT {key}, count(*) AS count, sum(amount) AS total_amount, "
            "avg(amount) AS avg_amount FROM valid GROUP BY {key}")

TICKET_LEDGER_SQL = CLEAN_TICKETS_SQL + """
SELECT * EXCLUDE (digits, turn) FROM (
  SELECT source_file, line_no, loaded_at, ticket_number, province, city, store_id, terminal_id, sale_date, sale_time,
         sport_type, pass_type, game_type, amount, bet_content, multiple,
         regexp_full_match(ticket_number, '[0-9]+') AS digits,
         row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS turn
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM valid))
WHERE turn = 1 OR NOT digits
"""

REFRESHED_CASE_TICKETS_SQL = CLEAN_TICKETS_SQL + """,
cases_of AS (
  SELECT regexp_extract(source_file, '(?:^|/)data/([^/]+)/', 1) AS case_id,
         bool_or(loaded_at >= TIMESTAMP '2024-01-01 00:00:00') AS late FROM ticket_lines GROUP BY ALL)
SELECT c.case_id, CASE WHEN late THEN 2 ELSE 1 END AS run, source_file, line_no, ticket_number, province, city, store_id,
       terminal_id, sale_date, sale_time, sport_type, pass_type, game_type, amount, bet_content, multiple
FROM valid JOIN cases_of c ON c.case_id = regexp_extract(source_file, '(?:^|/)data/([^/]+)/', 1)
"""

SALES_BY_PROVINCE_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="province")
SALES_BY_CITY_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="city")
SALES_BY_GAME_TYPE_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="game_type")
SALES_BY_PASS_TYPE_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="pass_type")
SALES_BY_TERMINAL_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="terminal_id")
SALES_BY_DAY_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="sale_date")
SALES_BY_SPORT_SQL = CLEAN_TICKETS_SQL + _SUMMARY.format(key="sport_type")
SALES_BY_CASE_SQL = CLEAN_TICKETS_SQL + (
    "SELECT case_id, count(*) AS count, sum(amount) AS total_amount, avg(amount) AS avg_amount "
    "FROM (SELECT *, regexp_extract(source_file, '(?:^|/)data/([^/]+)/', 1) AS case_id "
    "FROM valid) GROUP BY case_id")

SALES_RESTATED_SQL = CLEAN_TICKETS_SQL + """, months AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(date_trunc('month', loaded_at) AS DATE) AS loaded_month,
         count(*) AS count, sum(amount) AS total_amount
  FROM valid GROUP BY ALL)
SELECT m.*, CAST(sum(o.count) AS BIGINT) AS count_to_date, sum(o.total_amount) AS amount_to_date
FROM months m JOIN months o
  ON m.sale_month IS NOT DISTINCT FROM o.sale_month AND o.loaded_month <= m.loaded_month
GROUP BY ALL
"""

SALES_BY_MATCH_SQL = CLEAN_TICKETS_SQL + """, named AS (
  SELECT sale_date, amount, list_distinct(list_filter(
    list_transform(string_split(bet_content, ' / '), lambda leg: substring(leg, 1, 5)),
    lambda code: regexp_full_match(code, '周[一二三四五六日][0-9]{3}'))) AS codes
  FROM valid)
SELECT sale_date, match_code, count(*) AS count, sum(amount) AS total_amount,
       sum(CASE WHEN len(codes) = 1 THEN amount ELSE 0 END) AS single_amount
FROM (SELECT *, unnest(codes) AS match_code FROM named) GROUP BY ALL
"""

_VALID_COLUMNS = ", ".join(tk.DATED_COLUMNS)

LARGE_STAKES_SQL = CLEAN_TICKETS_SQL + f"SELECT {_VALID_COLUMNS} FROM valid WHERE amount > 1000"

SALES_IN_WINDOW_SQL = CLEAN_TICKETS_SQL + (
    f"SELECT {_VALID_COLUMNS} FROM valid "
    "WHERE sale_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'")

AMOUNT_QUARTILES_SQL = CLEAN_TICKETS_SQL + """
SELECT 'amount' AS column_name,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75 FROM valid
UNION ALL
SELECT 'multiple', quantile_cont(multiple, 0.25), quantile_cont(multiple, 0.5),
       quantile_cont(multiple, 0.75) FROM valid
"""

REJECTS_SQL = CLEAN_TICKETS_SQL + """
SELECT source_file, line_no,
       CASE WHEN ticket_number IS NULL THEN 'missing_ticket_number'
            WHEN NOT amount > 0 THEN 'bad_amount'
            ELSE 'bad_multiple' END AS reason,
       raw_amount, raw_multiple
FROM typed
WHERE NOT (ticket_number IS NOT NULL AND amount > 0 AND multiple > 0)
"""

TIME_PARSE_FAILURES_SQL = CLEAN_TICKETS_SQL + """
SELECT source_file, line_no, raw_date, raw_time, date_ok, time_ok FROM (
  SELECT source_file, line_no, raw_date, raw_time,
         (trim(raw_date, ' ') IS NULL OR trim(raw_date, ' ') = '' OR sale_date IS NOT NULL) AS date_ok,
         (trim(raw_time, ' ') IS NULL OR trim(raw_time, ' ') = '' OR sale_time IS NOT NULL) AS time_ok
  FROM typed)
WHERE NOT (date_ok AND time_ok)
"""

DUPLICATE_NUMBERS_SQL = CLEAN_TICKETS_SQL + f"""
SELECT ticket_number, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT ({_VALID_COLUMNS})) = 1 AS identical_rows
FROM valid GROUP BY ticket_number HAVING count(*) >= 2
"""

STAGE_COUNTS_SQL = CLEAN_TICKETS_SQL + """
SELECT 'raw' AS stage, count(*) AS rows FROM ticket_lines
UNION ALL SELECT 'typed', count(*) FROM typed
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'written', count(*) FROM valid
"""

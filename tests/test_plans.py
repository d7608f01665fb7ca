"""Plan shape: pushed filters, pruned columns, no Python in cleaning,
partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io

from caseflow.jobs import tickets, transfers
from caseflow.operators.filters import filter_threshold, filter_time_range
from tests.support import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_threshold_and_range_reach_the_scan(spark):
    ft = transfers.table(spark, tables_dir("sf0.01"), "fund_transfers")
    plan = _plan(filter_threshold(ft, 10000, "amount"))
    assert "GreaterThan(amount,10000.0)" in plan
    plan = _plan(filter_time_range(ft, "2023-03-01,2023-03-31", "trade_time"))
    assert "GreaterThanOrEqual(trade_time" in plan and "LessThanOrEqual(trade_time" in plan


def test_ticket_cleaning_stays_in_the_jvm_and_prunes_columns(spark):
    df = tickets.sales_by_province(spark, tables_dir("sf0.01"))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "bet_content" not in read_schema and "source_file" not in read_schema
    assert "partial_count" in plan


def test_skewed_terminal_summary_has_partial_aggregation(spark):
    df = tickets.sales_by_terminal(spark, tables_dir("sf0.01"))
    plan = _plan(df)
    assert "partial_sum" in plan and "partial_count" in plan
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in logical


def test_top_files_limit_each_case_before_the_shuffle(spark):
    from caseflow.jobs import uploads
    plan = _plan(uploads.top_files(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan

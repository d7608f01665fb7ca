"""Every table job against its DuckDB statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from caseflow.jobs import profiles, tickets, transfers, uploads
from tests.support import diff, duck_rows, spark_rows, tables_dir

CASES = [
    (transfers.threshold_analysis, transfers.THRESHOLD_ANALYSIS_SQL),
    (transfers.time_range_analysis, transfers.TIME_RANGE_ANALYSIS_SQL),
    (transfers.group_analysis, transfers.GROUP_ANALYSIS_SQL),
    (transfers.events_group_analysis, transfers.EVENTS_GROUP_ANALYSIS_SQL),
    (transfers.large_transfers_by_account, transfers.LARGE_TRANSFERS_BY_ACCOUNT_SQL),
    (transfers.convert_to_parquet, transfers.CONVERT_TO_PARQUET_SQL),
    (transfers.generic_clean, transfers.GENERIC_CLEAN_SQL),
    (transfers.generic_clean_sentinels_first, transfers.GENERIC_CLEAN_SENTINELS_FIRST_SQL),
    (transfers.generic_stage_counts, transfers.GENERIC_STAGE_COUNTS_SQL),
    (transfers.basic_clean, transfers.BASIC_CLEAN_SQL),
    (transfers.export_csv_round_trip, transfers.EXPORT_CSV_ROUND_TRIP_SQL),
    (transfers.preview_ordered, transfers.PREVIEW_ORDERED_SQL),
    (transfers.account_flows, transfers.ACCOUNT_FLOWS_SQL),
    (transfers.users_by_province_and_risk, transfers.USERS_BY_PROVINCE_AND_RISK_SQL),
    (transfers.accounts_across_cases, transfers.ACCOUNTS_ACROSS_CASES_SQL),
    (transfers.pass_through, transfers.PASS_THROUGH_SQL),
    (tickets.sales_restated, tickets.SALES_RESTATED_SQL),
    (tickets.sales_by_match, tickets.SALES_BY_MATCH_SQL),
    (tickets.sales_by_case, tickets.SALES_BY_CASE_SQL),
    (uploads.file_catalog, uploads.FILE_CATALOG_SQL),
    (uploads.audit_uploads, uploads.AUDIT_UPLOADS_SQL),
    (uploads.audit_uploads_archive_endpoint, uploads.AUDIT_UPLOADS_ARCHIVE_ENDPOINT_SQL),
    (uploads.audit_archives, uploads.AUDIT_ARCHIVES_SQL),
    (uploads.top_files, uploads.TOP_FILES_SQL),
    (uploads.case_file_report, uploads.CASE_FILE_REPORT_SQL),
    (uploads.data_census, uploads.DATA_CENSUS_SQL),
    (uploads.case_data_census, uploads.CASE_DATA_CENSUS_SQL),
    (uploads.case_data_census_all, uploads.CASE_DATA_CENSUS_ALL_SQL),
    (profiles.profile_transfers, profiles.PROFILE_TRANSFERS_SQL),
    (tickets.sales_by_province, tickets.SALES_BY_PROVINCE_SQL),
    (tickets.sales_by_city, tickets.SALES_BY_CITY_SQL),
    (tickets.sales_by_game_type, tickets.SALES_BY_GAME_TYPE_SQL),
    (tickets.sales_by_pass_type, tickets.SALES_BY_PASS_TYPE_SQL),
    (tickets.sales_by_terminal, tickets.SALES_BY_TERMINAL_SQL),
    (tickets.sales_by_day, tickets.SALES_BY_DAY_SQL),
    (tickets.large_stakes, tickets.LARGE_STAKES_SQL),
    (tickets.sales_in_window, tickets.SALES_IN_WINDOW_SQL),
    (tickets.amount_quartiles, tickets.AMOUNT_QUARTILES_SQL),
    (tickets.rejects, tickets.REJECTS_SQL),
    (tickets.time_parse_failures, tickets.TIME_PARSE_FAILURES_SQL),
    (tickets.duplicate_numbers, tickets.DUPLICATE_NUMBERS_SQL),
    (tickets.stage_counts, tickets.STAGE_COUNTS_SQL),
    (tickets.ticket_ledger, tickets.TICKET_LEDGER_SQL),
    (tickets.refreshed_case_tickets, tickets.REFRESHED_CASE_TICKETS_SQL),
    (uploads.case_overview, uploads.CASE_OVERVIEW_SQL),
    (uploads.intake, uploads.INTAKE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    tables = tables_dir(folder)
    cols, rows = spark_rows(job(spark, tables))
    duck_cols, expected = duck_rows(sql, tables)
    assert cols == duck_cols
    assert diff(rows, expected) is None


def test_case_census_matches_literally(spark):
    tables = tables_dir("sf0.01")
    one = uploads.case_data_census(spark, tables, "ac1").collect()[0]
    everyone = {r.case_id: r for r in uploads.case_data_census_all(spark, tables).collect()}
    assert tuple(one) == tuple(everyone["ac1"])[1:]


def test_approximate_estimates_are_within_bounds(spark):
    tables = tables_dir("sf0.01")
    exact = {r.province: r for r in tickets.valid_tickets(spark, tables).groupBy("province").agg(
        {"terminal_id": "count"}).withColumnRenamed("count(terminal_id)", "n").collect()}
    est = tickets.distinct_terminals_estimate(spark, tables).collect()
    assert {r.province for r in est} == set(exact)
    from pyspark.sql import functions as F
    truth = {r.province: (r.t, r.k) for r in tickets.valid_tickets(spark, tables).groupBy(
        "province").agg(F.count_distinct("terminal_id").alias("t"),
                        F.count_distinct("ticket_number").alias("k")).collect()}
    for r in est:
        t, k = truth[r.province]
        assert abs(r.terminals - t) <= 0.1 * t + 1e-9
        assert abs(r.tickets - k) <= 0.1 * k + 1e-9


def test_approximate_quartiles_are_data_values_within_rank_error(spark):
    tables = tables_dir("sf0.01")
    valid = tickets.valid_tickets(spark, tables)
    approx = {r.column_name: r for r in tickets.amount_quartiles_approx(spark, tables).collect()}
    for column in ("amount", "multiple"):
        values = sorted(r[0] for r in valid.select(column).collect())
        n = len(values)
        row = approx[column]
        assert row.p25 <= row.p50 <= row.p75
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_approximate_profile_bounds(spark):
    tables = tables_dir("sf0.01")
    exact = {r.column_name: r for r in profiles.profile_transfers(spark, tables).collect()}
    approx = {r.column_name: r for r in profiles.profile_transfers_approx(spark, tables).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.row_count, a["count"], a.data_type) == (e.row_count, e["count"], e.data_type)
        assert abs(a.distinct_count - e.distinct_count) <= 0.1 * e.distinct_count
        assert (a.p50 is None) == (e.p50 is None)

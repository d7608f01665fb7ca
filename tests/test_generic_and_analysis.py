"""Generic cleaning and the three analyses on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from caseflow.operators.filters import EmptyInputError, parse_time_range
from caseflow.plans import analysis, generic


def _write(path: str, text: str, encoding: str = "UTF-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


# Made-up generic upload with duplicates, sentinels and a NaN.
GENERIC_TEXT = "id;tag;amount\n1;a;10\n1;a;10\n2;;5\n3;NULL;7\n3;N/A;7\n4;null;8\n5;b;NaN\n"


def test_generic_clean_order_and_receipt(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "t.csv"), GENERIC_TEXT)
    target = os.path.join(scratch_dir, "out")
    when = dt.datetime(2024, 5, 6, 7, 8, 9)
    receipt = generic.clean_generic_file(spark, path, target, delimiter=";", run_time=when,
                                         files=10)
    rows = sorted(spark.read.parquet(target).collect(), key=lambda r: (r.id, str(r.tag)))
    assert [tuple(r) for r in rows] == [(1, "a", 10.0), (3, None, 7.0), (3, None, 7.0),
                                        (4, "null", 8.0)]
    assert receipt.data_id == f"COMMON_{int(when.timestamp() * 1000)}"
    assert receipt.clean_type == "COMMON" and receipt.clean_timestamp == "2024-05-06T07:08:09"
    assert receipt.stage_rows == {"raw": 7, "complete": 5, "distinct": 4, "written": 4}
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) <= 10


def test_generic_clean_sentinels_first_is_idempotent(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "t.csv"), GENERIC_TEXT)
    df = spark.read.option("header", True).option("sep", ";").option("inferSchema", True).csv(path)
    once = generic.generic_clean_frame(df, sentinels_first=True)
    twice = generic.generic_clean_frame(once, sentinels_first=True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [(1, "a", 10.0), (4, "null", 8.0)]


def test_generic_clean_fails_on_empty_input(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "t.csv"), "id;tag\n1;\n")
    with pytest.raises(EmptyInputError):
        generic.clean_generic_file(spark, path, os.path.join(scratch_dir, "out"), delimiter=";")


def test_basic_clean_reads_gbk_and_is_idempotent(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "t.csv"),
                  "名称,数量\n甲,1\n甲,1\n乙,\n丙,3\n", encoding="GBK")
    out = generic.clean_basic_file(spark, path, os.path.join(scratch_dir, "out"))
    assert sorted(map(tuple, out.collect())) == [("丙", 3), ("甲", 1)]
    assert sorted(map(tuple, generic.basic_clean_frame(out).collect())) == [("丙", 3), ("甲", 1)]


# Made-up analysis table with a null amount and a null category.
ANALYSIS_TEXT = ("time,category,amount\n2021-01-01 00:00:00,a,10\n2021-01-02 00:00:00,a,\n"
                 "2021-01-02 10:00:00,b,30\n2021-01-03 00:00:00,,20\n")


def test_analyses(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "a.csv"), ANALYSIS_TEXT)
    out = os.path.join(scratch_dir, "out")
    res = analysis.analyze_file(spark, path, "THRESHOLD", out, threshold=20)
    assert res.count == 1
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    res = analysis.analyze_file(spark, path, "time_series", out,
                                time_range=" 2021-01-01 , 2021-01-02 ")
    assert res.count == 2
    res = analysis.analyze_file(spark, path, "threshold", out, threshold=5, single_file=False)
    assert res.count == 3
    res = analysis.analyze_file(spark, path, "group", out, group_by="category")
    got = {r.category: (r["count"], r.total_amount, r.avg_amount) for r in res.data.collect()}
    assert got == {"a": (2, 10.0, 10.0), "b": (1, 30.0, 30.0), None: (1, 20.0, 20.0)}


def test_group_summary_nan_and_all_null(spark):
    from caseflow.operators.aggregates import group_summary
    df = spark.createDataFrame([("x", float("nan")), ("x", 1.0), ("y", None)], "k string, amount double")
    got = {r.k: r for r in group_summary(df, "k").collect()}
    assert math.isnan(got["x"].total_amount) and math.isnan(got["x"].avg_amount)
    assert got["y"]["count"] == 1 and got["y"].total_amount is None


def test_analysis_errors(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "a.csv"), ANALYSIS_TEXT)
    with pytest.raises(ValueError):
        analysis.analyze_file(spark, path, "median", os.path.join(scratch_dir, "o"))
    with pytest.raises(ValueError):
        parse_time_range("2021-01-01,2021-01-02,2021-01-03")
    with pytest.raises(ValueError):
        parse_time_range("2021-01-01")
    empty = _write(os.path.join(scratch_dir, "e", "a.csv"), "time,category,amount\n")
    with pytest.raises(EmptyInputError):
        analysis.analyze_file(spark, empty, "threshold", os.path.join(scratch_dir, "o"), threshold=1)


def test_csv_to_parquet_round_trip(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "in", "a.csv"), ANALYSIS_TEXT)
    uri, count = analysis.csv_to_parquet(spark, path, os.path.join(scratch_dir, "pq"))
    assert count == 4 and spark.read.parquet(uri).count() == 4


def test_profile_quartiles_and_odd_columns(spark):
    from caseflow.plans.profile import profile_table
    # Made-up table: Chinese and dotted names, a date, a boolean, an all-null column.
    df = spark.createDataFrame(
        [(10, dt.date(2024, 1, 1), True, None), (20, None, False, None),
         (30, dt.date(2024, 1, 1), None, None), (None, dt.date(2024, 1, 2), True, None)],
        "`金额.x` int, `day col` date, flag boolean, nothing string")
    got = {r.column_name: r for r in profile_table(df).collect()}
    amount = got["金额.x"]
    assert (amount.row_count, amount["count"], amount.distinct_count) == (4, 3, 3)
    assert (amount.p25, amount.p50, amount.p75) == (15.0, 20.0, 25.0)
    assert (got["day col"]["count"], got["day col"].distinct_count, got["day col"].p50) == (3, 2, None)
    assert (got["flag"]["count"], got["flag"].distinct_count) == (3, 2)
    assert (got["nothing"]["count"], got["nothing"].distinct_count) == (0, 0)
    assert got["day col"].data_type == "date"

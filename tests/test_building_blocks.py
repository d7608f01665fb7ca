"""Small building blocks on made-up rows with fixed results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from caseflow.operators.aggregates import StageCounter
from caseflow.operators.filters import fill_defaults, project_rename
from caseflow.plans.tickets import make_receipt
from caseflow.sinks.files import replace_partitions
from caseflow.sources.parquet import scan_parquet


def test_rename_keeps_order_and_accepts_renamed_input(spark):
    df = spark.createDataFrame([("f", "1", "x")], ["file", "票号", "other"])
    pairs = [("票号", "ticket_number")]
    out = project_rename(df, pairs, keep=["file"])
    assert out.columns == ["file", "ticket_number"] and out.collect() == project_rename(out, pairs, keep=["file"]).collect()


def test_defaults_replace_nulls_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), None), ("a", 2.0, 3)], "name string, amount double, n int")
    out = fill_defaults(df, {"name": "未知", "amount": 0}).collect()
    assert [tuple(r) for r in out] == [("未知", 0.0, None), ("a", 2.0, 3)]


def test_counts_and_receipts_as_tables(spark, scratch_dir):
    counter = StageCounter()
    counter.mark(spark.range(5), "raw").write.parquet(os.path.join(scratch_dir, "rows"))
    assert [tuple(r) for r in counter.as_frame(spark, {"kept": 2}).collect()] == [("raw", 5), ("kept", 2)]
    assert scan_parquet(spark, os.path.join(scratch_dir, "rows")).count() == 5
    receipt = make_receipt("COMMON", "out", {}, run_time=dt.datetime(2024, 1, 2, 3, 4, 5), run_id="COMMON_1")
    assert tuple(receipt.as_frame(spark).first()) == ("COMMON_1", "COMMON", "out", "2024-01-02T03:04:05")


@pytest.mark.parametrize("provinces", [["浙江"], ["浙江", "新"]])
def test_replacing_one_province_leaves_the_others(spark, scratch_dir, provinces):
    schema = "province string, n int"
    replace_partitions(spark.createDataFrame([("浙江", 1), ("上海", 2)], schema), scratch_dir, ["province"])
    kept = os.path.join(scratch_dir, "province=上海")
    files = sorted(os.listdir(kept))
    replace_partitions(spark.createDataFrame([(p, 9) for p in provinces], schema), scratch_dir, ["province"])
    rows = spark.read.parquet(scratch_dir).select("province", "n").collect()
    assert sorted(map(tuple, rows)) == sorted([("上海", 2), *((p, 9) for p in provinces)])
    assert sorted(os.listdir(kept)) == files

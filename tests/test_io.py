"""Readers and writers: round trips, dialects, automatic choice, datasets."""

from __future__ import annotations

import os

import pytest

from caseflow.plans import tickets as tk
from caseflow.sinks.files import write_csv
from caseflow.sources.auto import UnsupportedFileError, scan_auto
from caseflow.sources.parquet import InvalidDatasetError, validated_parquet
from tests.ticket_fixtures import DIRTY_LINES, ODD_LINES, write_ticket_file


def test_csv_round_trip_keeps_spaces_empty_and_nan(spark, scratch_dir):
    # Made-up rows with padded, empty and Chinese text.
    df = spark.createDataFrame([(1, " 上海 ", "", float("nan")), (2, None, " ", 1.5)],
                               "id int, a string, b string, x double")
    target = os.path.join(scratch_dir, "csv")
    write_csv(df.repartition(2), target)
    back = spark.read.schema(df.schema).option("header", True).option("nullValue", "\u0000").csv(target)
    got = sorted(back.collect(), key=lambda r: r.id)
    assert got[0].a == " 上海 " and got[0].b == "" and got[0].x != got[0].x
    assert got[1].a is None and got[1].b == " "


def test_scan_auto(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"名{i}") for i in range(10)], "id int, name string")
    folder = os.path.join(scratch_dir, "upload")
    df.repartition(3).write.parquet(folder)
    assert scan_auto(spark, folder).count() == 10
    assert scan_auto(spark, folder + "/").count() == 10
    gbk = os.path.join(scratch_dir, "t.csv")
    with open(gbk, "w", encoding="GBK") as fh:
        fh.write("编号,名称\n1,甲\n")
    assert scan_auto(spark, gbk).collect()[0][1] == "甲"
    with pytest.raises(UnsupportedFileError):
        scan_auto(spark, os.path.join(scratch_dir, "t.txt"))


def test_scan_auto_reads_any_folder_whole(spark, scratch_dir):
    df = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(10)], "id int, side string")
    dotted = os.path.join(scratch_dir, "export.2024")
    df.write.partitionBy("side").parquet(dotted)
    assert sorted(tuple(r) for r in scan_auto(spark, dotted).select("id", "side").collect()) == \
        sorted(tuple(r) for r in df.collect())
    export = os.path.join(scratch_dir, "csv-export")
    df.repartition(2).write.option("header", True).csv(export)
    assert scan_auto(spark, export).count() == 10


def test_dataset_marked_complete_needs_no_parquet_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "plain")
    spark.range(5).coalesce(1).write.parquet(folder)
    (part,) = [n for n in os.listdir(folder) if n.startswith("part-")]
    os.rename(os.path.join(folder, part), os.path.join(folder, "data"))
    assert validated_parquet(spark, folder).count() == 5


def test_validated_parquet(spark, scratch_dir):
    with pytest.raises(InvalidDatasetError):
        validated_parquet(spark, os.path.join(scratch_dir, "missing"))
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], "id int").write.parquet(empty)
    with pytest.raises(InvalidDatasetError):
        validated_parquet(spark, empty)
    good = os.path.join(scratch_dir, "good")
    spark.createDataFrame([(1,)], "id int").write.parquet(good)
    assert validated_parquet(spark, good).count() == 1


def test_partitioned_ticket_dataset_round_trip_and_pruning(spark, scratch_dir):
    src = write_ticket_file(os.path.join(scratch_dir, "in", "竞彩_1.csv"), DIRTY_LINES + ODD_LINES
                            + [["x1", "", "c", None, "t", None, None, "足球", "2X1", "g", "5", "b", "1"]])
    target = os.path.join(scratch_dir, "out")
    receipt = tk.clean_ticket_files_dated(spark, src, target)
    assert receipt.stage_rows == {"raw": 11, "typed": 11, "valid": 7, "written": 7}
    back = tk.read_cleaned_tickets(spark, target)
    provinces = sorted(r.province for r in back.collect())
    assert provinces == sorted(["", "上海", "上海", "广东省", "未知", "浙江", "　广东"])
    one = tk.read_cleaned_tickets(spark, target, province="浙江")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan and one.count() == 1
    assert tk.read_cleaned_tickets(spark, target, province="").count() == 1


def test_dated_clean_fails_without_valid_rows(spark, scratch_dir):
    from caseflow.operators.filters import EmptyInputError
    src = write_ticket_file(os.path.join(scratch_dir, "in", "t.csv"), [DIRTY_LINES[3]])
    with pytest.raises(EmptyInputError):
        tk.clean_ticket_files_dated(spark, src, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_undated_clean_writes_ten_files_and_receipt(spark, scratch_dir):
    src = write_ticket_file(os.path.join(scratch_dir, "in", "t.csv"), DIRTY_LINES * 5)
    target = os.path.join(scratch_dir, "out")
    receipt = tk.clean_ticket_files(spark, src, target, files=10)
    assert receipt.clean_type == "LOTTERY" and receipt.data_id.startswith("LOTTERY_")
    assert receipt.stage_rows == {"raw": 40, "typed": 40, "valid": 20}
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) <= 10
    assert spark.read.parquet(target).count() == 20


def test_source_paths_survive_special_characters(spark, scratch_dir):
    from caseflow.plans import ingest
    root = os.path.join(scratch_dir, "up")
    names = ["竞彩 销售 1.csv", "a+b.csv", "100%.csv"]
    for name in names:
        write_ticket_file(os.path.join(root, "data", "c1", name), DIRTY_LINES[:1])
    got = {r.source_file for r in ingest.read_uploads(spark, root).select("source_file").collect()}
    assert got == {f"data/c1/{n}" for n in names}

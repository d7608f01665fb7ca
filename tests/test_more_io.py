"""Transcoding, dataset profiles with sizes, and database-load guards."""

from __future__ import annotations

import os

import pytest

from caseflow.plans import database, generic, profile
from caseflow.sinks.jdbc import write_jdbc
from caseflow.sources.parquet import InvalidDatasetError


def test_transcode_keeps_text_exactly(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in.csv")
    with open(src, "w", encoding="GBK") as fh:
        fh.write('票号,省中心名称\n007, 上海 \n008,""\n009,\n')
    target = os.path.join(scratch_dir, "out")
    assert generic.transcode_csv(spark, src, target) == 3
    back = spark.read.option("header", True).option("nullValue", "\u0000").csv(target)
    rows = sorted(map(tuple, back.collect()))
    assert rows == [("007", " 上海 "), ("008", ""), ("009", None)]


def test_profile_path_reports_size_and_time(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ds")
    spark.createDataFrame([(i, float(i)) for i in range(5)], "id int, x double") \
        .repartition(2).write.parquet(folder)
    result = profile.profile_path(spark, folder)
    on_disk = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)
                  if f.endswith(".parquet"))
    assert result.total_bytes == on_disk and result.last_modified is not None
    x = {r.column_name: r for r in result.profile.collect()}["x"]
    assert (x.p25, x.p50, x.p75) == (1.0, 2.0, 3.0)


def test_database_load_validates_before_connecting(spark, scratch_dir):
    # The URL points nowhere: validation must fail first, so no connection is tried.
    url = "jdbc:unknown://nowhere/db"
    with pytest.raises(InvalidDatasetError):
        database.parquet_to_jdbc(spark, os.path.join(scratch_dir, "missing"), url, "t")
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], "id int").write.parquet(empty)
    with pytest.raises(InvalidDatasetError):
        database.parquet_to_jdbc(spark, empty, url, "t", mode="append")
    with pytest.raises(ValueError):
        write_jdbc(spark.createDataFrame([(1,)], "id int"), url, "t", mode="merge")


def test_profile_path_reads_gbk_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "upload.csv")
    # Made-up upload with Chinese headers and a missing amount.
    with open(path, "w", encoding="GBK") as fh:
        fh.write("名称,金额\n甲,10\n乙,\n丙,30\n")
    result = profile.profile_path(spark, path)
    rows = {r.column_name: r for r in result.profile.collect()}
    assert rows["金额"].data_type == "bigint" and rows["金额"]["count"] == 2
    assert (rows["金额"].p25, rows["金额"].p50, rows["金额"].p75) == (15.0, 20.0, 25.0)
    assert rows["名称"].distinct_count == 3 and result.total_bytes == os.path.getsize(path)

"""Routing helpers: file routes by name and column names of other layouts."""

from __future__ import annotations

import os
import zipfile

import pytest

from caseflow.plans.generic import clean_generic
from caseflow.plans.ingest import ingest_layouts, ingest_routed, read_layout, route_of
from caseflow.plans.tickets import TICKET_HEADERS
from caseflow.sources.listing import archive_members


def test_routes_by_file_name(spark):
    names = ["竞彩_1.csv", "竞彩_1.csv.bak", "tickets.CSV", "a.csv", "notes.txt", "csv", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    from pyspark.sql import functions as F
    got = [r.route for r in df.select(route_of(F.col("name")).alias("route")).collect()]
    assert got == ["tickets", "tickets", "generic", "generic", "none", "none", "none"]


def test_generic_upload_with_a_quoted_header_is_loaded(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads", "data", "c1")
    os.makedirs(folder)
    # Made-up upload; one of its column names holds a comma.
    with open(os.path.join(folder, "places.csv"), "w", encoding="GBK") as fh:
        fh.write('id,"city, zone"\n01,"甲, 1"\n02,乙\n02,乙\n')
    targets = [os.path.join(scratch_dir, name) for name in ("tickets", "generic")]
    report = ingest_routed(spark, os.path.join(scratch_dir, "uploads"), *targets).collect()
    assert [tuple(r) for r in report] == [("data/c1/places.csv", "generic", 3, 2)]
    rows = read_layout(spark, targets[1], ["id", "city, zone"])
    assert rows.columns == ["source_file", "id", "city, zone"]
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [("01", "甲, 1"), ("02", "乙")]


def test_archives_are_listed_and_broken_ones_reported(spark, scratch_dir):
    with zipfile.ZipFile(os.path.join(scratch_dir, "good one.zip"), "w") as zf:
        zf.writestr("a.csv", "x" * 10)
    with open(os.path.join(scratch_dir, "bad.zip"), "wb") as fh:
        fh.write(b"not an archive")
    rows = archive_members(spark, scratch_dir).collect()
    assert sorted((r.member or "", r["size"], r.readable) for r in rows) == [("", None, False), ("a.csv", 10, True)]


def test_unreachable_storage_is_an_error_and_no_bad_archive(spark, scratch_dir):
    for root in ("nosuchstore://bucket/uploads", os.path.join(scratch_dir, "missing")):
        with pytest.raises(Exception, match="(?i)scheme|filesystem|not exist"):
            archive_members(spark, root).collect()


def test_sentinels_first_clean_may_leave_nothing(spark, scratch_dir):
    df = spark.createDataFrame([("NULL", 1), ("N/A", 2)], "name string, n int").repartition(3)
    for step in ("once", "again"):
        receipt = clean_generic(df, os.path.join(scratch_dir, step), sentinels_first=True)
        df = spark.read.schema(df.schema).parquet(os.path.join(scratch_dir, step))
        assert receipt.stage_rows == {"raw": 2 if step == "once" else 0, "complete": 0, "distinct": 0, "written": 0}


def write_uploads(root, files):
    for name, text in files.items():
        path = os.path.join(root, "data", "c1", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="GBK", newline="") as fh:
            fh.write(text)


def test_any_header_is_loaded_and_reported(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    long_names = [f"column_{i}_{'x' * 1000}" for i in range(1200)]  # a header of over 1 MB
    # Made-up uploads with headers that clash with each other or with the library's own columns.
    write_uploads(root, {
        "clash.csv": "source_file,source_path,ID,id,,ID\na,b,c,d,e,f\n",
        "header only.CSV": "x,y\n",
        "break.csv": 'x,y\r\n"two\nlines",1\r\n"two\nlines",1\r\n,2\r\n"",3\r\n4\r\n 5,06,surplus,\r\n',
        "late.csv": "p,q\n1,2\n" + ",".join(TICKET_HEADERS) + "\n",
        "long.csv": ",".join(long_names) + "\n" + ",".join("1" * 1200) + "\n"})
    targets = [os.path.join(scratch_dir, name) for name in ("tickets", "generic")]
    report = {r[0].rsplit("/", 1)[1]: tuple(r)[1:] for r in ingest_routed(spark, root, *targets).collect()}
    assert report == {"clash.csv": ("generic", 1, 1), "header only.CSV": ("generic", 0, 0), "break.csv": ("generic", 6, 2),
                      "late.csv": ("generic", 2, 2), "long.csv": ("generic", 1, 1)}
    clash = read_layout(spark, targets[1], ["source_file", "source_path", "ID", "id", "", "ID"])
    assert clash.columns == ["source_file", "source_file_1", "source_path", "ID", "id_4", "_5", "ID_6"]
    assert tuple(clash.first())[1:] == tuple("abcdef")
    assert sorted(tuple(r)[1:] for r in read_layout(spark, targets[1], ["x", "y"]).collect()) == [(" 5", "06"), ("two\nlines", "1")]


def test_layout_report_counts_every_column(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    # Made-up uploads; the second has the same names in another order.
    write_uploads(root, {"1.csv": 'id,city\n01,甲\n01,甲\n02,"甲"\n03,\n', "2.CSV": "city,id\n甲,1\n", "3.csv": "id,city\n01,乙\n",
                         "4.csv": "empty\n", "5.txt": "id,city\n9,9\n"})
    report, left_out = ingest_layouts(spark, root, os.path.join(scratch_dir, "out"))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("city|id", 1, "city", 1, 1, 1, 1), ("city|id", 2, "id", 1, 1, 1, 1), ("empty", 1, "empty", 1, 0, 0, 0),
        ("id|city", 1, "id", 2, 5, 3, 2), ("id|city", 2, "city", 2, 5, 3, 2)]
    assert [r.source_file for r in left_out.collect()] == ["data/c1/5.txt"]

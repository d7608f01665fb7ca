"""File listings, archive checks, upload audits, reports and the census."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from caseflow.operators import audit, census
from caseflow.plans import files
from caseflow.sources.listing import archive_members, file_catalog


def _touch(path: str, size: int) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"x" * size)
    return path


def test_catalog_lists_files_recursively(spark, scratch_dir):
    _touch(os.path.join(scratch_dir, "data", "c1", "a.csv"), 10)
    _touch(os.path.join(scratch_dir, "data", "c1", "sub", "b.parquet"), 3)
    _touch(os.path.join(scratch_dir, "data", "c2", "jc.csv.bak"), 5)
    listing = file_catalog(spark, scratch_dir).withColumn("case_id", F.lit("c"))
    report = {r.file_name: r for r in files.catalog_report(listing).collect()}
    assert set(report) == {"a.csv", "b.parquet", "jc.csv.bak"}
    assert report["b.parquet"].file_type == "PARQUET" and report["a.csv"].length == 10
    assert report["jc.csv.bak"].extension == ".bak" and report["jc.csv.bak"].file_type == "UNKNOWN"


def test_extensions_sizes_and_types(spark):
    names = ["jc.csv.bak", "..07.csv", ".hidden", "a.", "noext", "A.CSV"]
    df = spark.createDataFrame([(n, f"data/c1/{n}") for n in names], "name string, path string")
    from caseflow.functions.files import coarse_file_type, dotted_extension
    got = {r.name: (r.e, r.t) for r in df.select(
        "name", dotted_extension("name").alias("e"), coarse_file_type("path").alias("t")).collect()}
    assert got == {"jc.csv.bak": (".bak", "UNKNOWN"), "..07.csv": (".csv", "CSV"),
                   ".hidden": ("", "UNKNOWN"), "a.": (".", "UNKNOWN"), "noext": ("", "UNKNOWN"),
                   "A.CSV": (".CSV", "UNKNOWN")}
    from caseflow.functions.files import format_size
    sizes = spark.createDataFrame([(n,) for n in (0, 128, 9216, 524288, 524289, 10485760)],
                                  "length long")
    got = [r.s for r in sizes.select(format_size("length").alias("s")).collect()]
    assert got == ["0.00KB", "0.12KB", "9.00KB", "512.00KB", "0.50MB", "10.00MB"]


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "path string, case_id string, file_name string, "
                                       "length long, modified timestamp, content_type string")


def test_upload_audit_order_and_limits(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up uploads covering each rule and the exact size limit.
    rows = [
        ("p0", "c1", "a.csv", 0, t, "text/csv"),
        ("p1", "c1", "a.csv", 10485761, t, "text/csv"),
        ("p2", "c1", "a.csv", 10485760, t, "text/csv"),
        ("p3", "c1", "a.txt", 5, t, "text/csv"),
        ("p4", "c1", "noext", 5, t, "text/csv"),
        ("p5", "c1", "a.CSV", 5, None and t, None),
        ("p6", "c1", "a..csv", 5, t, "text/csv"),
        ("p7", "c1", "票 1.csv", 5, t, "application/octet-stream"),
        ("p8", "c1", "a.xlsx", 5, t, "text/plain"),
    ]
    got = {r.path: r.reject_reason for r in audit.audit_files(_manifest(spark, rows)).collect()}
    assert got == {"p0": "empty", "p1": "too_large", "p2": None, "p3": "extension",
                   "p4": "extension", "p5": "mime", "p6": "unsafe_name", "p7": "name_chars",
                   "p8": "mime"}
    flags = {r.path: (r.accepted, r.stored)
             for r in audit.audit_files_archive_endpoint(_manifest(spark, rows)).collect()}
    assert flags["p5"] == (True, False) and flags["p3"] == (False, False)
    assert flags["p2"] == (True, True) and flags["p4"] == (False, False)


def test_archive_audit_with_real_zips(spark, scratch_dir):
    root = os.path.join(scratch_dir, "zip")
    os.makedirs(root)
    with zipfile.ZipFile(os.path.join(root, "ok.zip"), "w") as zf:
        zf.writestr("docs/", "")
        zf.writestr("docs/a.CSV", "x")
        zf.writestr("inner.zip", "x")
    with zipfile.ZipFile(os.path.join(root, "bad.zip"), "w") as zf:
        zf.writestr("a.csv", "x")
        zf.writestr("run.exe", "x")
        zf.writestr("README", "x")
    with zipfile.ZipFile(os.path.join(root, "empty.zip"), "w"):
        pass
    with open(os.path.join(root, "broken.zip"), "wb") as fh:
        fh.write(b"this is not an archive")
    members = archive_members(spark, root)
    listing = file_catalog(spark, root).withColumn("case_id", F.lit("c1"))
    got = {os.path.basename(r.path): (r.member_count, r.bad_members, r.allowed, r.reason)
           for r in audit.audit_archives(listing, members).collect()}
    assert got["ok.zip"] == (3, 0, True, None)
    assert got["bad.zip"] == (3, 2, False, "member")
    assert got["broken.zip"] == (0, 0, False, "corrupt")
    assert got["empty.zip"] == (0, 0, True, None)


def test_top_files_rank_by_bytes_and_report(spark):
    t = dt.datetime(2024, 1, 1, 8, 0, 5)
    rows = [(f"data/c1/f{i:02d}.csv", "c1", f"f{i:02d}.csv", size, t, "text/csv")
            for i, size in enumerate([9216, 10485760, 5, 5, 7, 8, 9, 10, 11, 12, 13, 14])]
    rows.append(("data/c9/x.csv", "c9", "x.csv", 1, t, "text/csv"))
    manifest = _manifest(spark, rows)
    top = files.top_files(manifest).filter("case_id = 'c1'").orderBy("rank").collect()
    assert len(top) == 10 and top[0].file_name == "f01.csv" and top[0].size_text == "10.00MB"
    assert top[1].size_text == "9.00KB" and top[0].modified_text == "2024-01-01 08:00:05"
    cases = spark.createDataFrame([("c1", " 案件 "), ("c2", None)], "case_id string, case_name string")
    report = files.case_file_report(manifest, cases, "all").collect()
    assert {r.case_id for r in report} == {"c1"} and report[0].case_name == " 案件 "
    one = files.case_file_report(manifest, cases, "c1").orderBy("rank").collect()
    assert [r.rank for r in one] == list(range(1, 11)) and one[0].file_name == "f01.csv"
    assert files.case_file_report(manifest, cases, "c2").count() == 0
    try:
        files.case_file_report(manifest, cases, "c9")
    except files.UnknownCaseError:
        pass
    else:
        raise AssertionError("an unregistered case must be an error")


def test_census_prefixes_are_literal(spark):
    # Made-up imported table names.
    names = [("c1_资金交易明细", 3), ("c1_用户信息综合数据", 2), ("c11_资金交易明细", 5),
             ("ac1_资金交易流水", 7), ("c1x资金交易", 11), ("tmp_table_c1_资金交易", 13),
             ("c1_TABLE_资金交易", 17)]
    counts = spark.createDataFrame(names, "table_name string, table_rows long")
    one = census.case_census(counts, "c1").collect()[0]
    assert tuple(one) == (5, 20, 2)
    everyone = {r.case_id: tuple(r)[1:] for r in census.case_census_all(
        counts, spark.createDataFrame([("c1",), ("ac1",), ("c2",)], "case_id string")).collect()}
    assert everyone == {"c1": (5, 20, 2), "ac1": (7, 7, None), "c2": (None, None, None)}
    total = census.table_census(counts).collect()[0]
    assert tuple(total) == (28, 56, 2)

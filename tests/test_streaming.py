"""Incremental jobs: restarts add nothing twice and results equal batch."""

from __future__ import annotations

import os

from caseflow.plans import ingest, tickets as tk
from caseflow.sources import uploads
from caseflow.streaming import routed, tickets as streams
from tests.ticket_fixtures import DIRTY_LINES, ODD_LINES, write_ticket_file


def _upload(root: str, case: str, name: str, lines, stamp: int) -> str:
    path = write_ticket_file(os.path.join(root, "data", case, name), lines)
    os.utime(path, (stamp, stamp))
    return path


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ticket_ingest_survives_restart(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _upload(root, "c1", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    _upload(root, "c2", "竞彩_2.csv", ODD_LINES, 1_700_000_100)
    streams.ingest_tickets_incremental(spark, root, out, ckpt, max_files_per_trigger=1)
    first = streams.read_ingested_tickets(spark, out).count()
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    assert streams.read_ingested_tickets(spark, out).count() == first
    _upload(root, "c1", "竞彩_3.csv", DIRTY_LINES[:2], 1_700_000_200)
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    got = streams.read_ingested_tickets(spark, out)
    batch = tk.clean_tickets_frame(ingest.read_uploads(spark, root), keep=["source_file"])
    assert got.count() == batch.count() == first + 2
    assert _rows(got.drop("case_id")) == _rows(batch)
    assert {r.case_id for r in got.select("case_id").distinct().collect()} == {"c1", "c2"}


def test_rejects_and_sales_streams_equal_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    _upload(root, "c1", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    _upload(root, "c3", "竞彩_9.csv", ODD_LINES, 1_700_000_050)
    quarantine, totals = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "t")
    streams.stream_ticket_rejects(spark, root, quarantine, os.path.join(scratch_dir, "c1"),
                                  max_files_per_trigger=1)
    streams.stream_sales_by_sport(spark, root, totals, os.path.join(scratch_dir, "c2"),
                                  max_files_per_trigger=1)
    streams.stream_sales_by_sport(spark, root, totals, os.path.join(scratch_dir, "c2"))
    lines = ingest.read_uploads(spark, root)
    expected = tk.ticket_rejects(lines, keep=("source_file",),
                                 raw_columns=("ticket_number", "amount", "multiple"))
    assert _rows(spark.read.parquet(quarantine).drop("batch_id")) == _rows(expected)
    batch = tk.sales_summary(tk.clean_tickets_frame(lines, dated=False), "sport_type")
    assert _rows(streams.read_sales_by_sport(spark, totals)) == _rows(batch)


def test_routed_stream_equals_batch_and_reports_unrouted(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    _upload(root, "c1", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    # A generic file: complete lines only, repeats within the file dropped.
    full = [["1"] * 13, ["1"] * 13, ["2"] * 12 + [""], ["3"] * 13]
    _upload(root, "c1", "tickets_1.CSV", full, 1_700_000_010)
    _upload(root, "c2", "notes.csv.bak", DIRTY_LINES[:3], 1_700_000_020)
    # Made-up uploads whose header is not the ticket layout.
    for name, stamp in (("other.csv", 1_700_000_030), ("竞彩_2.csv", 1_700_000_040)):
        path = os.path.join(root, "data", "c3", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="GBK") as fh:
            fh.write("编号,名称\n1,甲\n2,乙\n")
        os.utime(path, (stamp, stamp))
    out = os.path.join(scratch_dir, "out")
    report = ingest.ingest_routed(spark, root, os.path.join(out, "t"), os.path.join(out, "g"))
    got = {r.source_file: (r.route, r.input_rows, r.output_rows) for r in report.collect()}
    assert got == {"data/c1/竞彩_1.csv": ("tickets", 8, 4),
                   "data/c1/tickets_1.CSV": ("generic", 4, 2),
                   "data/c2/notes.csv.bak": ("none", 3, 0),
                   "data/c3/other.csv": ("generic", 2, 2),
                   "data/c3/竞彩_2.csv": ("none", 2, 0)}
    layout = ingest.read_layout(spark, os.path.join(out, "g"), ["编号", "名称"])
    assert layout.columns == ["source_file", "编号", "名称"]
    assert sorted(tuple(r)[1:] for r in layout.collect()) == [("1", "甲"), ("2", "乙")]
    target, ckpt = os.path.join(scratch_dir, "inc"), os.path.join(scratch_dir, "ckpt")
    routed.ingest_routed_incremental(spark, root, target, ckpt, max_files_per_trigger=1)
    routed.ingest_routed_incremental(spark, root, target, ckpt)
    inc = {r.source_file: (r.route, r.input_rows, r.output_rows)
           for r in routed.read_routed_report(spark, target).collect()}
    assert inc == got
    assert spark.read.parquet(os.path.join(target, "tickets")).count() == 4


def test_upload_audit_stream_equals_batch(spark, scratch_dir):
    import datetime as dt

    from caseflow.operators.audit import audit_files
    rows = [(f"data/c1/f{i}.csv", "c1", f"f{i}.csv", i * 1000, dt.datetime(2024, 1, 1 + i),
             "text/csv") for i in range(6)]
    manifest = spark.createDataFrame(rows, "path string, case_id string, file_name string, "
                                           "length long, modified timestamp, content_type string")
    src = os.path.join(scratch_dir, "manifest")
    manifest.repartitionByRange(3, "modified").write.parquet(src)
    out, ckpt = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ck")
    routed.audit_uploads_incremental(spark, src, out, ckpt, max_files_per_trigger=1,
                                     schema=manifest.schema)
    routed.audit_uploads_incremental(spark, src, out, ckpt)
    assert _rows(routed.read_audits(spark, out)) == _rows(audit_files(manifest))


def test_ticket_ingest_passes_over_files_with_another_header(spark, scratch_dir):
    root = os.path.join(scratch_dir, "data")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _upload(root, "007", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    # Made-up upload whose header is not the ticket layout.
    path = os.path.join(root, "data", "12", "竞彩_2.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="GBK") as fh:
        fh.write("编号,名称\n1,甲\n")
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    first = streams.read_ingested_tickets(spark, out).count()
    _upload(root, "12", "竞彩_3.csv", DIRTY_LINES, 1_700_000_200)
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    got = streams.read_ingested_tickets(spark, out)
    assert got.count() == 2 * first > 0
    assert {tuple(r) for r in got.select("case_id", "source_file").distinct().collect()} == {
        ("007", "data/007/竞彩_1.csv"), ("12", "data/12/竞彩_3.csv")}
    others = spark.read.parquet(f"{out}_other_layouts")
    assert [r.source_file for r in others.collect()] == ["data/12/竞彩_2.csv"]


def test_ticket_ingest_picks_up_late_files_with_old_times(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _upload(root, "c1", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    first = streams.read_ingested_tickets(spark, out).count()
    # An upload that arrives later but keeps a month-old modification time.
    _upload(root, "c2", "竞彩_old.csv", DIRTY_LINES, 1_700_000_000 - 30 * 86400)
    streams.ingest_tickets_incremental(spark, root, out, ckpt)
    assert streams.read_ingested_tickets(spark, out).count() == 2 * first


def test_sales_streams_go_on_after_a_foreign_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "uploads")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    sport, ckpt2 = os.path.join(scratch_dir, "sport"), os.path.join(scratch_dir, "ckpt2")
    _upload(root, "c1", "竞彩_1.csv", DIRTY_LINES, 1_700_000_000)
    # Made-up uploads without the ticket header, one of them with a ticket name and one without lines.
    for name, text, stamp in (("竞彩_2.csv", "编号,名称\n1,甲\n", 1_700_000_010), ("x.txt", "a\n", 1_700_000_020)):
        path = os.path.join(root, "data", "c2", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="GBK") as fh:
            fh.write(text)
        os.utime(path, (stamp, stamp))

    def run(**options):
        streams.stream_case_sales(spark, root, out, ckpt, **options)
        streams.stream_sales_by_sport(spark, root, sport, ckpt2, **options)
        return sorted(tuple(r) for r in streams.read_totals(spark, out).collect())

    first = [("c1", 1, 0, 4, 46.0), ("c2", 0, 2, 0, 0.0)]
    assert run(max_files_per_trigger=1) == first
    assert run() == first  # a restart counts nothing twice
    _upload(root, "c2", "any name.CSV", DIRTY_LINES[:2], 1_700_000_030)
    assert run() == [first[0], ("c2", 1, 2, 2, 30.0)]
    assert {r.sport_type: (r["count"], r.avg_amount) for r in streams.read_sales_by_sport(spark, sport).collect()} == {
        "FOOTBALL": (3, 10.0), "BASKETBALL": (2, 20.0), "网球": (1, 6.0)}
    foreign = spark.read.parquet(f"{out}_foreign_files")
    assert sorted(r.source_file for r in foreign.collect()) == ["data/c2/x.txt", "data/c2/竞彩_2.csv"]


def test_small_uploads_share_a_batch_up_to_its_bytes(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "uploads", "data", "c1")
    os.makedirs(folder)
    for number in range(1001):
        with open(os.path.join(folder, f"{number}.csv"), "w") as fh:
            fh.write("a\n1\n")

    def batches(name):
        sizes = []
        files = uploads.upload_file_stream(spark, os.path.join(scratch_dir, "uploads"))
        writer = files.writeStream.option("checkpointLocation", os.path.join(scratch_dir, name))
        streams.run_stream(writer.foreachBatch(lambda batch, _: sizes.append(batch.count())), available_now=True)
        return sizes

    assert batches("one") == [1001]
    monkeypatch.setattr(uploads, "BYTES_PER_TRIGGER", 4 * 600)
    assert batches("two") == [600, 401]

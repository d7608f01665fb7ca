"""Ticket cleaning rules on small made-up files, including odd values."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.plans import tickets as tk
from tests.ticket_fixtures import DIRTY_LINES, ODD_LINES, write_ticket_file


def _clean(spark, scratch, lines, dated=True):
    path = write_ticket_file(os.path.join(scratch, "data", "c1", "竞彩_1.csv"), lines)
    return tk.clean_tickets_frame(tk.read_ticket_files(spark, path), dated=dated)


def test_dirty_file_keeps_four_rows_with_leading_zeros(spark, scratch_dir):
    rows = sorted(_clean(spark, scratch_dir, DIRTY_LINES).collect(),
                  key=lambda r: r.ticket_number)
    assert [r.ticket_number for r in rows] == [
        "00000000000000000001", "00000000000000000001", "00000000000000000002",
        "00000000000000000003"]
    first, _, second, third = rows
    assert (first.province, first.store_id, first.sport_type, first.amount, first.multiple) == \
        ("上海", "007", "FOOTBALL", 10.0, 5)
    assert first.sale_date == dt.date(2021, 3, 4)
    assert first.sale_time == dt.datetime(2021, 3, 4, 5, 6)
    assert (second.province, second.city, second.game_type, second.multiple) == \
        ("未知", "未知", "未知", 1)
    assert second.sale_date == dt.date(2021, 3, 5) and second.sport_type == "BASKETBALL"
    assert third.sale_date is None and third.sale_time is None
    assert (third.sport_type, third.amount, third.multiple) == ("网球", 6.0, 2)


def test_odd_values(spark, scratch_dir):
    rows = {r.city: r for r in _clean(spark, scratch_dir, ODD_LINES).collect()}
    gz = rows["广州"]
    assert gz.ticket_number == "" and gz.province == "　广东"
    assert gz.terminal_id == "8.80000E+12" and gz.pass_type == "2x1"
    assert gz.sale_time == dt.datetime(2024, 8, 1, 7, 15) and gz.amount == 12.0
    sz = rows["深圳"]
    assert sz.sale_date is None and sz.sale_time is None
    assert sz.sport_type == "BASKETBALL" and sz.multiple == 1 and sz.amount == 2.5


def test_undated_form_has_eleven_columns(spark, scratch_dir):
    df = _clean(spark, scratch_dir, DIRTY_LINES, dated=False)
    assert tuple(df.columns) == tk.UNDATED_COLUMNS


def test_rejects_give_first_failed_rule(spark, scratch_dir):
    path = write_ticket_file(os.path.join(scratch_dir, "t.csv"), DIRTY_LINES)
    raw = tk.read_ticket_files(spark, path)
    rejects = tk.ticket_rejects(raw, keep=(), raw_columns=("ticket_number", "amount", "multiple"))
    got = sorted((r.reason, r.raw_amount, r.raw_multiple) for r in rejects.collect())
    assert got == [("bad_amount", "NaN", "1"), ("bad_amount", "abc", "1"),
                   ("bad_multiple", "4", "0"), ("missing_ticket_number", "8", "1")]
    kept = tk.clean_tickets_frame(raw).count()
    assert kept + rejects.count() == raw.count()


def test_time_parse_failures(spark, scratch_dir):
    path = write_ticket_file(os.path.join(scratch_dir, "t.csv"), DIRTY_LINES + ODD_LINES)
    raw = tk.read_ticket_files(spark, path)
    got = sorted((r.raw_date, r.raw_time, r.date_ok, r.time_ok)
                 for r in tk.time_parse_failures(raw, keep=()).collect())
    assert got == [("2021/2/30", "bad", False, False), ("2024-08-01", "24:00", False, False)]


def test_header_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="GBK") as fh:
        fh.write("a,b\n1,2\n")
    try:
        tk.read_ticket_files(spark, path).collect()
    except Exception as exc:  # header check failure surfaces at read time
        assert "header" in str(exc).lower() or "CSV" in str(exc)
    else:
        raise AssertionError("a file with another header must not be read")


def test_duplicate_numbers_identical_flag(spark):
    # Made-up cleaned rows: number A twice identical, number B twice differing.
    base = ("A", "p", "c", None, "t", dt.date(2024, 1, 1), None, "FOOTBALL", "2X1", "g", 2.0, "b", 1)
    other = ("B",) + base[1:10] + (4.0,) + base[11:]
    rows = [("f1",) + base, ("f2",) + base, ("f1",) + other, ("f1",) + other[:10] + (6.0,)
            + other[11:], ("f3", "C") + base[1:]]
    schema = "source_file string, " + tk.CLEANED_SCHEMA.simpleString()[7:-1].replace(":", " ")
    df = spark.createDataFrame(rows, schema)
    got = {r.ticket_number: (r.rows, r.files, r.identical_rows)
           for r in tk.duplicate_numbers(df).collect()}
    assert got == {"A": (2, 2, True), "B": (2, 1, False)}


amount_text = st.one_of(st.none(), st.sampled_from(["", "abc", "NaN", "-2", "0", " 3 ", "2.50"]),
                        st.integers(-5, 500).map(str))
multiple_text = st.one_of(st.none(), st.sampled_from(["", "x", "2.7", "0", "-1"]),
                          st.integers(0, 99).map(str))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.just(""), st.just("0001")), amount_text,
                          multiple_text), min_size=1, max_size=12))
def test_cleaned_rows_always_satisfy_the_validity_rule(spark, cells):
    rows = [(t, "p", "c", None, "t", "2024/1/1", "2024/1/1 1:00", "足球", "2X1", "g", a, "b", m)
            for t, a, m in cells]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in tk.DATED_COLUMNS))
    clean = tk.clean_tickets_frame(raw).collect()
    assert all(r.ticket_number is not None and r.amount > 0 and r.multiple > 0 for r in clean)
    assert len(clean) + tk.ticket_rejects(raw, keep=()).count() == len(rows)

"""The ticket ledger, case refreshes and monthly profiles, on made-up tickets."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from caseflow.jobs.tickets import valid_tickets
from caseflow.plans import case_tickets, ledger, profile_history
from caseflow.plans.tickets import DATED_COLUMNS, clean_tickets_frame
from caseflow.sinks.files import materialize
from tests.support import tables_dir

SCHEMA = "source_file string, line_no int, loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in DATED_COLUMNS)


def lines(spark, *rows):
    """Made-up raw ticket lines: (file, line, day of arrival, number, amount)."""
    def line(file, number, day, ticket, amount):
        values = {"ticket_number": ticket, "amount": amount, "province": "浙江", "multiple": "1"}
        return (file, number, dt.datetime(2024, 1, day), *(values.get(c) for c in DATED_COLUMNS))
    return spark.createDataFrame([line(*r) for r in rows], SCHEMA)


def clean(frame):
    return clean_tickets_frame(frame, keep=ledger.ORIGIN_COLUMNS)


def held(spark, path):
    return sorted((r.source_file, r.line_no, r.ticket_number, r.amount) for r in ledger.read_ledger(spark, path).collect())


FIRST = [("data/c1/a", 1, 1, "01", "5"), ("data/c1/a", 2, 1, "1", "6"), ("data/c1/a", 3, 1, "1.2E+19", "7"),
         ("data/c1/a", 4, 1, "1.2E+19", "7"), ("data/c1/a", 5, 1, "", "8"), ("data/c1/a", 6, 1, "02", "9")]
# Later, earlier and equally old versions of ticket 01 and 02; a tie goes to the greater file name, then the higher line.
SECOND = [("data/c1/b", 1, 3, "01", "50"), ("data/c1/b", 2, 3, "01", "51"), ("data/c1/0", 9, 3, "01", "52"),
          ("data/c2/b", 1, 1, "02", "90"), ("data/c2/b", 2, 1, "02", "-1"), ("data/c2/b", 3, 1, "1.2E+19", "7")]
MERGED = sorted([("data/c1/a", 2, "1", 6.0), ("data/c1/a", 3, "1.2E+19", 7.0), ("data/c1/a", 4, "1.2E+19", 7.0),
                 ("data/c1/a", 5, "", 8.0), ("data/c1/b", 2, "01", 51.0), ("data/c2/b", 1, "02", 90.0), ("data/c2/b", 3, "1.2E+19", 7.0)])


@pytest.mark.parametrize("parts", [(FIRST, SECOND), (SECOND, FIRST), (FIRST + SECOND,), (FIRST, SECOND, FIRST, SECOND)])
def test_order_and_repeats_change_nothing(spark, scratch_dir, parts):
    ledger.create_ledger(spark, scratch_dir, buckets=3)
    for part in parts:
        ledger.merge_tickets(clean(lines(spark, *part, part[0])), scratch_dir)
    assert held(spark, scratch_dir) == MERGED


def test_interrupted_merge_leaves_the_ledger_readable(spark, scratch_dir, monkeypatch):
    ledger.create_ledger(spark, scratch_dir)
    assert held(spark, scratch_dir) == []
    ledger.merge_tickets(clean(lines(spark, *FIRST)), scratch_dir)
    before = held(spark, scratch_dir)
    with monkeypatch.context() as patch:
        def stop(*args):
            raise RuntimeError("stopped before the switch")
        patch.setattr(ledger, "_switch", stop)
        with pytest.raises(RuntimeError):
            ledger.merge_tickets(clean(lines(spark, *SECOND)), scratch_dir)
    assert held(spark, scratch_dir) == before
    ledger.merge_tickets(clean(lines(spark, *SECOND)), scratch_dir)
    assert held(spark, scratch_dir) == MERGED


def test_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    ledger.create_ledger(spark, scratch_dir, buckets=50)
    ledger.merge_tickets(clean(lines(spark, *FIRST, *SECOND)), scratch_dir)
    old = ledger._state(spark, scratch_dir)[2]
    ledger.merge_tickets(clean(lines(spark, ("data/c9/z", 1, 9, "02", "3"))), scratch_dir)
    new = ledger._state(spark, scratch_dir)[2]
    assert sum(old.get(b) != run for b, run in new.items()) == 1
    assert ("data/c9/z", 1, "02", 3.0) in held(spark, scratch_dir) and len(held(spark, scratch_dir)) == len(MERGED)


def test_refresh_leaves_other_cases_untouched(spark, scratch_dir):
    early, late = lines(spark, *FIRST, ("data/007/x", 1, 1, "5", "5")), lines(spark, *SECOND[:3], ("data/c3/n", 1, 9, None, "5"))
    case_tickets.refresh_cases(early, early, scratch_dir, 1)
    folder = os.path.join(scratch_dir, "case_id=007")
    files = sorted(os.listdir(folder))
    for _ in range(2):  # the same run again changes nothing
        case_tickets.refresh_cases(early.unionByName(late), late, scratch_dir, 2)
        rows = case_tickets.read_case_tickets(spark, scratch_dir)
        assert sorted((r.case_id, r.run, r["count"]) for r in rows.groupBy("case_id", "run").count().collect()) == [
            ("007", 1, 1), ("c1", 2, 9)]
    assert sorted(os.listdir(folder)) == files


def test_profile_history_is_within_its_bounds(spark, scratch_dir):
    rows = valid_tickets(spark, tables_dir("sf0.01"), keep=["loaded_at"])
    cutoff = dt.datetime(2024, 3, 1)
    for part in (rows.filter(rows.loaded_at < cutoff), rows.filter(rows.loaded_at >= cutoff), rows.filter(rows.loaded_at >= cutoff)):
        profile_history.add_months(part, scratch_dir)
    table = rows.toPandas()
    months = table.loaded_at.dt.to_period("M").dt.start_time.dt.date
    found = profile_history.read_profile_history(spark, scratch_dir).collect()
    assert sorted((r.loaded_month, r.column_name) for r in found) == sorted((m, c) for m in set(months) for c in DATED_COLUMNS)
    for r in found:
        so_far = table.loc[months <= r.loaded_month, r.column_name]
        values = so_far.dropna()
        assert (r.row_count, r["count"]) == (len(so_far), len(values))
        assert abs(r.distinct_count - values.nunique()) <= 0.1 * values.nunique()
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if r.column_name in ("amount", "multiple"):
                assert (values == value).any()
                assert (values < value).sum() <= (p + 0.01) * len(values) and (values <= value).sum() >= (p - 0.01) * len(values)
            else:
                assert value is None


def plan_of(frame):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain()
    return text.getvalue()


def test_merge_moves_whole_rows_once(spark, scratch_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(ledger, "materialize", lambda df, name: stored.append(plan_of(df)) or materialize(df, name))
    ledger.create_ledger(spark, scratch_dir)
    ledger.merge_tickets(clean(lines(spark, *FIRST, *SECOND)), scratch_dir)
    assert len(stored) == 1 and "Exchange" not in stored[0]
    assert held(spark, scratch_dir) == MERGED


def test_refresh_joins_large_lines_in_place(spark, scratch_dir, monkeypatch):
    raw = lines(spark, *((f"data/c{i % 5}/a{i}", i, 1, str(i * 7919), "5") for i in range(1, 5001)))
    raw.write.parquet(f"{scratch_dir}/lines")
    raw, plans = spark.read.parquet(f"{scratch_dir}/lines"), []
    monkeypatch.setattr(case_tickets, "replace_partitions", lambda df, *to: plans.append(plan_of(df)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        case_tickets.refresh_cases(raw, raw, f"{scratch_dir}/cases", 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]

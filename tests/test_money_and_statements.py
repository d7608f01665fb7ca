"""Traced money and imported statements, on made-up transfers and files."""

from __future__ import annotations

import datetime as dt
import os
import random

from caseflow.plans.money import trace_money
from caseflow.plans.statements import import_statements

DAY0 = dt.datetime(2024, 1, 1)
SCHEMA = "txn_no long, account_no string, counterparty_no string, direction string, trade_time timestamp_ntz, amount double"


def plain_trace(rows, start, days):
    """Every payment looked at again until nothing changes."""
    usable = {}
    for number, account, other, direction, time, amount in rows:
        sides = {"出": (account, other), "进": (other, account)}.get(direction)
        if sides and time and amount and amount > 0 and sides[0] != sides[1] and not {*sides} & {None, "", "NULL", "N/A"}:
            usable[number] = (*sides, time, amount)
    hops = {n: 1 for n, p in usable.items() if p[0] == start}
    changed = True
    while changed:
        changed = False
        for n, (payer, _, time, _) in usable.items():
            via = [hops[m] + 1 for m, q in usable.items() if m in hops and q[1] == payer
                   and dt.timedelta(0) < time - q[2] <= dt.timedelta(days=days)]
            if via and min(via) < hops.get(n, 10 ** 9):
                hops[n] = min(via)
                changed = True
    out = {}
    for n, h in hops.items():
        _, payee, time, amount = usable[n]
        if payee != start:
            old = out.get(payee, (h, time, 0, 0.0))
            out[payee] = (min(old[0], h), min(old[1], time), old[2] + 1, old[3] + amount)
    return out


def test_money_is_followed_to_the_end(spark):
    rng = random.Random(9)
    accounts = [f"a{i}" for i in range(25)] + ["", "NULL", None]
    rows = [(i, rng.choice(accounts), rng.choice(accounts), rng.choice(["出", "进", "进", "?", None]),
             rng.choice([None, *[DAY0 + dt.timedelta(days=rng.randint(0, 400))] * 9]), rng.choice([None, float("nan"), -1.0, 0.0, *[2.0] * 9]))
            for i in range(400)]
    chain = [(1000 + i, f"c{i}", f"c{i + 1}", "出", DAY0 + dt.timedelta(days=10 * i), 1.0) for i in range(12)]
    # Exactly ten days count, an equal time and a microsecond more do not.
    edge = [(2000, "c12", "late", "出", DAY0 + dt.timedelta(days=120, microseconds=1), 1.0),
            (2001, "c3", "same", "出", DAY0 + dt.timedelta(days=20), 1.0)]
    for data, start, days in ((rows + rows[:20], "a1", 30), (chain + edge, "c0", 10)):
        out = trace_money(spark.createDataFrame(data, SCHEMA), start, days).collect()
        assert {r.account_no: tuple(r)[1:] for r in out} == plain_trace(data, start, days)
    assert max(r.hops for r in out) == 12 and not {"late", "same"} & {r.account_no for r in out}
    assert trace_money(spark.createDataFrame(chain, SCHEMA), "nobody").collect() == []


def test_statements_of_any_layout(spark, scratch_dir):
    # Made-up statements: other names, another order, quoted and damaged values.
    files = {"a.csv": '账号,交易日期,金额,"摘要, 备注"\n007,2024/1/05, 12.50 ,"rent, May"\n007,2024/1/05,12.50,"rent, May"\n'
                      "007,2024/2/30,1,x\n,2024/1/1,1,x\n8,2024-01-01,1,x\n8,2024/1/1,1e3,x\n9,2024/1/1\n",
             "b.CSV": "Total.Amount,note,ACCOUNT,Day\n-3,x,1,2024/12/31,surplus\n", "c.csv": "account,day\n1,2024/1/1\n", "d.txt": "account\n"}
    folder = os.path.join(scratch_dir, "uploads", "data", "c7")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="GBK") as fh:
            fh.write(text)
    target = os.path.join(scratch_dir, "out")
    out = import_statements(spark, os.path.join(scratch_dir, "uploads"), target).collect()
    assert sorted(tuple(r) for r in out) == [
        ("c7", "data/c7/a.csv", 2, "007", dt.date(2024, 1, 5), 12.5, "rent, May"),
        ("c7", "data/c7/b.CSV", 2, "1", dt.date(2024, 12, 31), -3.0, None)]
    unreadable = spark.read.parquet(f"{target}/unreadable").collect()
    assert sorted((r.line_no, r.text) for r in unreadable) == [
        (4, "007,2024/2/30,1,x"), (5, ",2024/1/1,1,x"), (6, "8,2024-01-01,1,x"), (7, "8,2024/1/1,1e3,x"), (8, "9,2024/1/1,,")]
    assert [r.source_file for r in spark.read.parquet(f"{target}/not_statements").collect()] == ["data/c7/c.csv"]

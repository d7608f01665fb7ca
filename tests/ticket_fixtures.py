"""Small ticket files built by the tests.

All ticket rows here are made up for the tests: they mimic the shape of
uploaded ticket files, including their dirty values.
"""

from __future__ import annotations

import os

from caseflow.plans.tickets import TICKET_HEADERS

# Made-up dirty ticket lines (13 fields each, None = empty field).
DIRTY_LINES = [
    ["00000000000000000001", " 上海 ", "浦东", "007", "T1", "2021/3/4", "2021/3/4 5:06", "足球",
     "2X1", "胜平负", "10", "a", "5"],
    ["00000000000000000002", None, None, None, "T1", "2021/03/05", "2021/03/05 15:06", "篮球",
     "FSGL", None, "20", "b", None],
    ["00000000000000000003", "浙江", "杭州", "008", "T2", "2021/2/30", "bad", "网球", "FSGL",
     "比分", "6", "c", "2.7"],
    [None, "浙江", "杭州", "008", "T2", "2021/3/6", "2021/3/6 9:00", "足球", "2X1", "比分", "8",
     "d", "1"],
    ["00000000000000000005", "浙江", "杭州", "008", "T2", "2021/3/6", "2021/3/6 9:00", "足球",
     "2X1", "比分", "abc", "e", "1"],
    ["00000000000000000006", "浙江", "杭州", "008", "T2", "2021/3/6", "2021/3/6 9:00", "足球",
     "2X1", "比分", "NaN", "f", "1"],
    ["00000000000000000007", "浙江", "杭州", "008", "T2", "2021/3/6", "2021/3/6 9:00", "足球",
     "2X1", "比分", "4", "g", "0"],
    ["00000000000000000001", " 上海 ", "浦东", "007", "T1", "2021/3/4", "2021/3/4 5:06", "足球",
     "2X1", "胜平负", "10", "a", "5"],
]

# Made-up odd lines: an empty (quoted) ticket number is kept, U+3000 stays,
# seconds are dropped, an English sport passes, a lower-case parlay code
# stays, a space-padded amount parses.
ODD_LINES = [
    ["", "　广东", "广州", None, "8.80000E+12", "2024/8/1", "2024/8/1 7:15:42", "FOOTBALL",
     "2x1", "胜负", " 12 ", "x / y", "3"],
    ["00000000000000000009", "广东省", "深圳", None, "8800123400017", "2024-08-01", "24:00",
     " 篮球", "FSGL", "胜负", "2.50", "z", "x"],
]


def csv_field(value) -> str:
    if value is None:
        return ""
    if value == "":
        return '""'
    return value


def write_ticket_file(path: str, lines, encoding: str = "GBK") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(",".join(TICKET_HEADERS) + "\n")
        for line in lines:
            fh.write(",".join(csv_field(v) for v in line) + "\n")
    return path

"""Schema description and preview, checked against brute-force answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from caseflow.jobs import profiles
from caseflow.plans.profile import preview_table
from tests.support import tables_dir

ARROW_NAMES = {"string": "string", "large_string": "string", "int32": "int",
               "timestamp[us]": "timestamp_ntz", "int64": "bigint", "double": "double"}


def test_schema_matches_the_parquet_footer(spark):
    tables = tables_dir("sf0.01")
    got = [tuple(r) for r in profiles.ticket_lines_schema(spark, tables).collect()]
    footer = pq.read_schema(os.path.join(tables, "ticket_lines.parquet"))
    expected = [(i + 1, f.name, ARROW_NAMES[str(f.type)], True) for i, f in enumerate(footer)]
    assert got == expected


@pytest.mark.parametrize("exact", [True, False])
def test_preview_agrees_with_profile_and_rows(spark, exact):
    tables = tables_dir("odd")
    lines = spark.read.parquet(os.path.join(tables, "ticket_lines.parquet"))
    found = preview_table(lines, exact=True) if exact else profiles.preview_ticket_lines(spark, tables)
    preview = {r.column_name: r for r in found.collect()}
    table = pq.read_table(os.path.join(tables, "ticket_lines.parquet")).to_pandas()
    assert list(preview) == list(table.columns)
    for name, row in preview.items():
        column = table[name]
        assert row.row_count == len(table)
        assert row["count"] == int(column.notna().sum())
        distinct = int(column.dropna().nunique())
        assert abs(row.distinct_count - distinct) <= (0 if exact else 0.1 * distinct)
        assert len(row.first_values) == 10
    median = float(table["line_no"].median())
    assert abs(preview["line_no"].p50 - median) <= (0 if exact else 0.02 * median)

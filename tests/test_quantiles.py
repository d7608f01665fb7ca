"""Exact quantiles against a brute-force computation, on both paths."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.operators.quantiles import exact_quantiles

PROBS = (0.25, 0.5, 0.75)


def brute_force(values, p):
    data = sorted((v for v in values if v is not None),
                  key=lambda v: (math.isnan(v), 0.0 if math.isnan(v) else v))
    if not data:
        return None
    h = p * (len(data) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(data) - 1)
    a, b = data[lo], data[hi]
    if h == lo or a == b or (math.isnan(a) and math.isnan(b)):
        return a
    return a + (h - lo) * (b - a)


def same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


cells = st.one_of(st.none(), st.just(float("nan")), st.just(-0.0),
                  st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(cells, st.one_of(st.none(), st.integers(-3, 3))), max_size=40))
def test_exact_quantiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "x double, k int")
    got = {r.column_name: r for r in exact_quantiles(df, ["x", "k"], PROBS).collect()}
    for name, idx in (("x", 0), ("k", 1)):
        values = [None if r[idx] is None else float(r[idx]) for r in rows]
        for p, field in zip(PROBS, ("p25", "p50", "p75")):
            assert same(got[name][field], brute_force(values, p)), (name, p)

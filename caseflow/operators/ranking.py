"""Ordered previews and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import col_of


def preview_rows(df: DataFrame, n: int = 100,
                 order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; in a repeatable order when ``order_by`` is given.

    An ordered limit plans as a top-k (each partition keeps ``n`` rows
    before the merge), never a full sort.
    """
    if order_by:
        return df.orderBy(*[col_of(c) if isinstance(c, str) else c for c in order_by]).limit(n)
    return df.limit(n)


def top_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so a group holding a large share of the rows sends only ``k``
    rows per input partition.
    """
    keys = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*[col_of(c) for c in keys]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)

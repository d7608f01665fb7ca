"""Row census of imported case tables.

Imported tables are identified by a ``table_name`` column on their rows.
The census first reduces the rows to one count per table name (a partial
aggregation, so the shuffle carries one row per name and input partition),
then sums those counts by category.  Categories are literal substring tests;
no character acts as a wildcard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Substrings that name the two table categories, and the marker of scratch
# tables that the total leaves out.
FUND_TRANSACTION_MARK = "资金交易"
USER_INFO_MARK = "用户信息综合数据"
SCRATCH_MARK = "table"


def table_counts(tables: Sequence[DataFrame], name_column: str = "table_name") -> DataFrame:
    """Exact row count per table name over all the given row sets."""
    names = None
    for df in tables:
        part = df.select(F.col(name_column).alias("table_name"))
        names = part if names is None else names.unionByName(part)
    return names.groupBy("table_name").agg(F.count(F.lit(1)).alias("table_rows"))


def _census_sums(counts: DataFrame) -> list:
    name = F.col("table_name")
    n = F.col("table_rows")
    return [
        F.sum(F.when(~F.lower(name).contains(SCRATCH_MARK), n)).cast("bigint").alias("total_rows"),
        F.sum(F.when(name.contains(FUND_TRANSACTION_MARK), n)).cast("bigint").alias("trans_rows"),
        F.sum(F.when(name.contains(USER_INFO_MARK), n)).cast("bigint").alias("user_rows"),
    ]


def table_census(counts: DataFrame) -> DataFrame:
    """One row: total_rows (names without 'table', any case), trans_rows and
    user_rows.  Each is null when no table matches."""
    return counts.agg(*_census_sums(counts))


def case_census(counts: DataFrame, case_id: str) -> DataFrame:
    """The census limited to tables whose name starts with ``<case_id>_``."""
    prefix = f"{case_id}_"
    return table_census(counts.filter(F.col("table_name").startswith(prefix)))


def tables_by_case(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """``rows`` with a ``table_name``, each under the ``case_id`` of its registered case.

    Rows of other tables are dropped.  A table belongs to case ``c`` when its name starts with ``c_``; so the
    candidate case ids of a name are its prefixes that end just before an
    underscore.  Exploding those prefixes turns the prefix test into an
    equi-join with the case register, with no cross product.
    """
    parts = F.split(F.col("table_name"), "_", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "_"))
    candidates = (rows
                  .filter(F.size(parts) > 1)
                  .select(*rows.columns, F.explode(prefixes).alias("case_id")))
    return candidates.join(cases.select("case_id").distinct(), "case_id", "left_semi")


def case_census_all(counts: DataFrame, cases: DataFrame) -> DataFrame:
    """The per-case census for every case of ``cases`` in one pass."""
    per_case = tables_by_case(counts, cases).groupBy("case_id").agg(*_census_sums(counts))
    return cases.select("case_id").join(per_case, "case_id", "left")

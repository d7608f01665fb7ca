"""One row on everything each case holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.files import case_of
from caseflow.operators.audit import upload_reject_reason
from caseflow.operators.census import table_counts
from caseflow.plans.tickets import clean_tickets_frame

SUMS = {"files": "bigint", "bytes": "bigint", "rejected_files": "bigint", "tickets": "bigint", "ticket_amount": "double",
        "trans_rows": "bigint", "user_rows": "bigint"}


def _imported(rows: DataFrame, name: str) -> DataFrame:
    """Rows of imported tables by each text before an underscore of the table's name.

    One of these texts is the case's id; the others match no registered case.
    """
    counts = table_counts([rows]).filter(F.contains("table_name", F.lit("_")))
    parts = F.split("table_name", "_")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "_"))
    return counts.select(F.explode(beginnings).alias("case_id"), F.col("table_rows").alias(name))


def case_overview(cases: DataFrame, manifest: DataFrame, ticket_lines: DataFrame, transfers: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Uploaded files, rejected files, valid tickets and imported rows of every registered case.

    Each table is reduced to sums by case first; the sums then meet in one grouping
    with the register instead of a chain of joins.  Numbers of a case that has
    nothing are 0, and its ``last_upload`` is null.  Other cases are left out.
    """
    refused = upload_reject_reason(F.col("length"), F.col("file_name"), F.col("content_type"))
    files = manifest.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.count(refused).alias("rejected_files"),
        F.max("modified").alias("last_upload"))
    tickets = (clean_tickets_frame(ticket_lines, dated=False, keep=["source_file"])
               .groupBy(case_of(F.col("source_file")).alias("case_id"))
               .agg(F.count(F.lit(1)).alias("tickets"), F.sum("amount").alias("ticket_amount")))
    register = cases.select("case_id", "case_name", F.lit(True).alias("registered"))
    parts = [register, files, tickets, _imported(transfers, "trans_rows"), _imported(users, "user_rows")]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(SUMS[name]).alias(name)

    # The greatest text by way of a set: a plain maximum of texts would sort all rows.
    found = together.groupBy("case_id").agg(
        F.array_max(F.collect_set("case_name")).alias("case_name"), F.max("registered").alias("registered"), F.max("last_upload").alias("last_upload"),
        *(total(name) for name in SUMS))
    return found.filter("registered").select("case_id", "case_name", "files", "bytes", "rejected_files", "last_upload",
                                             "tickets", "ticket_amount", "trans_rows", "user_rows")

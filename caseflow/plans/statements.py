"""Account statements of any layout, brought into one table of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.files import base_name, case_of
from caseflow.functions.text import parse_date
from caseflow.plans.ingest import ROUTE_GENERIC, route_of
from caseflow.sinks.files import materialize, write_parquet
from caseflow.sources.uploads import UPLOAD_PATTERN, read_upload_lines

# Header names, in lower case, under which banks deliver each column.
STATEMENT_HEADERS = {
    "account_no": ("账号", "account"),
    "trade_date": ("交易日期", "day"),
    "amount": ("金额", "total.amount"),
    "remark": ("摘要, 备注",),
}
REQUIRED = ("account_no", "trade_date", "amount")


def _place(name: str) -> Column:
    """Position of a statement column in its file's header, from 1; 0 where it is missing."""
    header = F.transform("header", lambda h: F.lower(F.trim(h)))
    return F.coalesce(*(F.nullif(F.array_position(header, F.lit(h)), F.lit(0)) for h in STATEMENT_HEADERS[name]), F.lit(0))


def is_statement() -> Column:
    """Whether a line's file has an account, a day and an amount."""
    found = F.lit(True)
    for name in REQUIRED:
        found = found & (_place(name) > 0)
    return found


def typed_statements(lines: DataFrame) -> DataFrame:
    """The lines of statement files with their typed columns and ``readable``.

    Outer spaces go, surplus fields are cut, and missing or empty ones are null.  Lines of one
    file that are equal in all fields count once, under the lowest number.  A line is
    readable with an account, a real day like 2024/3/5 and a plain decimal amount.
    """
    value = F.transform(F.sequence(F.lit(1), F.size("header")), lambda i: F.nullif(F.trim(F.get("fields", i - 1)), F.lit("")))
    below = lines.filter(is_statement() & (F.col("line_no") > 1))
    once = (below.select("source_file", "header", "line_no", value.alias("values"))
            .groupBy("source_file", "header", "values").agg(F.min("line_no").alias("line_no")))
    text = {name: F.get("values", (_place(name) - 1).cast("int")) for name in STATEMENT_HEADERS}
    text["remark"] = F.when(_place("remark") > 0, text["remark"])
    day = F.when(text["trade_date"].rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"), parse_date(text["trade_date"]))
    amount = F.when(text["amount"].rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text["amount"].cast("double"))
    typed = once.select(case_of(F.col("source_file")).alias("case_id"), "source_file", "line_no",
                        text["account_no"].alias("account_no"), day.alias("trade_date"), amount.alias("amount"),
                        text["remark"].alias("remark"), F.array_join("values", ",", "").alias("text"))
    return typed.withColumn("readable", F.col("account_no").isNotNull() & F.col("trade_date").isNotNull()
                            & F.col("amount").isNotNull())


def import_statements(spark: SparkSession, root: str, target: str, pattern: str = UPLOAD_PATTERN,
                      encoding: str = "GBK") -> DataFrame:
    """Load all statements among the '.csv' uploads under ``root``; return the transactions.

    ``<target>/transactions`` receives them all, ``<target>/unreadable`` the lines that could not be
    read, with their text, and ``<target>/not_statements`` the files that lack a needed column.
    """
    target = target.rstrip("/")
    lines = materialize(read_upload_lines(spark, root, pattern, encoding), "upload-lines")
    lines = lines.filter(route_of(base_name("source_file")) == ROUTE_GENERIC)
    typed = materialize(typed_statements(lines), "statement-lines")
    write_parquet(typed.filter("readable").drop("readable", "text"), f"{target}/transactions")
    write_parquet(typed.filter("not readable").select("source_file", "line_no", "text"), f"{target}/unreadable")
    write_parquet(lines.filter((F.col("line_no") == 1) & ~is_statement()).select("source_file"), f"{target}/not_statements")
    return spark.read.parquet(f"{target}/transactions")

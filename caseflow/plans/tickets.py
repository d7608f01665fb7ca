"""Sports-ticket cleaning.

A ticket file is comma-separated text (usually GBK) with a 13-column
Chinese header.  Cleaning renames the headers, trims ASCII spaces, parses
numbers and dates, fills defaults, recodes the sport, and keeps the rows
that pass the validity rule.  The rules are data (:data:`TICKET_FIELDS`), so
the batch, file and streaming jobs share one transform, and the whole
transform is one projection plus one filter that Spark compiles into a
single stage with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import (col_of, parse_date, parse_minute, recode, to_double,
                                     to_int_truncated, trim_text)
from caseflow.operators.aggregates import StageCounter, group_summary
from caseflow.operators.filters import EmptyInputError
from caseflow.sinks.files import write_parquet_balanced, write_parquet_partitioned
from caseflow.sources.csv import scan_csv_strings

UNKNOWN = "未知"

# The ticket file layout: CSV header, output column, kind, default for null.
TICKET_FIELDS = (
    ("票号", "ticket_number", "text", None),
    ("省中心名称", "province", "text", UNKNOWN),
    ("市中心名称", "city", "text", UNKNOWN),
    ("门店编号", "store_id", "text", None),
    ("销售终端编号", "terminal_id", "text", None),
    ("销售日期", "sale_date", "date", None),
    ("销售时间", "sale_time", "minute", None),
    ("体育项目", "sport_type", "text", UNKNOWN),
    ("过关方式", "pass_type", "text", None),
    ("游戏", "game_type", "text", UNKNOWN),
    ("票面金额", "amount", "double", 0.0),
    ("投注内容", "bet_content", "text", None),
    ("倍数", "multiple", "int", 1),
)

# Sport names recoded after the default is filled; other values pass.
SPORT_CODES = {"足球": "FOOTBALL", "篮球": "BASKETBALL"}

TICKET_HEADERS = tuple(f[0] for f in TICKET_FIELDS)
DATED_COLUMNS = tuple(f[1] for f in TICKET_FIELDS)
UNDATED_COLUMNS = tuple(c for c in DATED_COLUMNS if c not in ("sale_date", "sale_time"))
PARTITION_COLUMNS = ("province", "sport_type")

_SPARK_TYPES = {"text": T.StringType(), "date": T.DateType(), "minute": T.TimestampType(),
                "double": T.DoubleType(), "int": T.IntegerType()}

CLEANED_SCHEMA = T.StructType([T.StructField(name, _SPARK_TYPES[kind], True)
                               for _, name, kind, _ in TICKET_FIELDS])

# Reasons a line is rejected, in the order the rules are checked.
REJECT_MISSING_TICKET = "missing_ticket_number"
REJECT_BAD_AMOUNT = "bad_amount"
REJECT_BAD_MULTIPLE = "bad_multiple"


def _raw(df: DataFrame, header: str, name: str) -> Column:
    return col_of(header) if header in df.columns else col_of(name)


def typed_field(raw: Column, name: str, kind: str, default) -> Column:
    """The cleaned value of one ticket field from its raw text."""
    text = trim_text(raw)
    if kind == "text":
        out = text if default is None else F.coalesce(text, F.lit(default))
        if name == "sport_type":
            out = recode(out, SPORT_CODES)
        return out
    if kind == "double":
        value = to_double(text)
        return F.when(value.isNull() | F.isnan(value), F.lit(float(default))).otherwise(value)
    if kind == "int":
        return F.coalesce(to_int_truncated(text), F.lit(int(default)))
    if kind == "date":
        return parse_date(text)
    if kind == "minute":
        return parse_minute(text)
    raise ValueError(f"unknown field kind {kind!r}")


def type_tickets(raw: DataFrame, dated: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, trim, parse and fill every ticket field in one projection.

    ``raw`` holds the fields as text under either the Chinese headers or
    the output names.  ``keep`` columns (for example the source file) are
    carried in front.  The row count does not change.
    """
    cols = [col_of(k) for k in keep]
    for header, name, kind, default in TICKET_FIELDS:
        if not dated and kind in ("date", "minute"):
            continue
        cols.append(typed_field(_raw(raw, header, name), name, kind, default).alias(name))
    return raw.select(*cols)


def is_valid() -> Column:
    """Validity rule over typed columns: a ticket number (an empty one
    counts), amount > 0 and multiple > 0."""
    return (F.col("ticket_number").isNotNull() & (F.col("amount") > 0)
            & (F.col("multiple") > 0))


def reject_reason() -> Column:
    """The first validity rule a typed row fails, or null when it is valid."""
    return (F.when(F.col("ticket_number").isNull(), F.lit(REJECT_MISSING_TICKET))
            .when(~(F.col("amount") > 0), F.lit(REJECT_BAD_AMOUNT))
            .when(~(F.col("multiple") > 0), F.lit(REJECT_BAD_MULTIPLE)))


def clean_tickets_frame(raw: DataFrame, dated: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed ticket rows that pass the validity rule; repeated lines kept."""
    return type_tickets(raw, dated, keep).filter(is_valid())


def ticket_rejects(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no"),
                   raw_columns: Sequence[str] = ("amount", "multiple")) -> DataFrame:
    """Lines that cleaning drops, with the first rule each fails.

    Output: the ``keep`` columns, ``reason``, then ``raw_<name>`` with the
    untouched input text of each of ``raw_columns``.
    """
    headers = {name: header for header, name, _, _ in TICKET_FIELDS}
    raws = [_raw(raw, headers[c], c).alias(f"__raw_{c}") for c in raw_columns]
    typed = type_tickets(raw.select("*", *raws), dated=False,
                         keep=list(keep) + [f"__raw_{c}" for c in raw_columns])
    return (typed.withColumn("reason", reject_reason())
            .filter(F.col("reason").isNotNull())
            .select(*keep, "reason", *[F.col(f"__raw_{c}").alias(f"raw_{c}") for c in raw_columns]))


def time_parse_failures(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Lines whose sale date or sale time text is present but unreadable.

    ``date_ok`` / ``time_ok`` are true when the text is null, empty after
    trimming, or parses under the cleaning rules.
    """
    raw_date = _raw(raw, "销售日期", "sale_date")
    raw_time = _raw(raw, "销售时间", "sale_time")

    def ok(text: Column, parsed: Column) -> Column:
        trimmed = trim_text(text)
        return trimmed.isNull() | (trimmed == "") | parsed.isNotNull()

    date_ok = ok(raw_date, parse_date(trim_text(raw_date)))
    time_ok = ok(raw_time, parse_minute(trim_text(raw_time)))
    return (raw.select(*[col_of(k) for k in keep], raw_date.alias("raw_date"),
                       raw_time.alias("raw_time"), date_ok.alias("date_ok"),
                       time_ok.alias("time_ok"))
            .filter(~(F.col("date_ok") & F.col("time_ok"))))


def sales_summary(clean: DataFrame, key: str) -> DataFrame:
    """count, total_amount and avg_amount of valid tickets per ``key``."""
    return group_summary(clean, key, "amount")


def restated_sales(clean: DataFrame, arrived: str = "loaded_at") -> DataFrame:
    """Sales of each sale month by the month in which their lines arrived, with running totals."""
    months = (clean.groupBy(F.trunc("sale_date", "MM").alias("sale_month"),
                            F.trunc(F.col(arrived).cast("date"), "MM").alias("loaded_month"))
              .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount")))
    so_far = (Window.partitionBy("sale_month").orderBy("loaded_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("*", F.sum("count").over(so_far).alias("count_to_date"),
                         F.sum("total_amount").over(so_far).alias("amount_to_date"))


def match_sales(clean: DataFrame) -> DataFrame:
    """Tickets and stakes per sale day and match code found in the bet texts.

    A leg names its match in its first five characters (周三037).  A ticket
    counts once, in full, under each match it names; ``single_amount`` is the part from
    tickets that name no other match.
    """
    codes = F.array_distinct(F.filter(
        F.transform(F.split("bet_content", " / "), lambda leg: F.substring(leg, 1, 5)),
        lambda code: code.rlike("^周[一二三四五六日][0-9]{3}$")))
    named = clean.select("sale_date", "amount", codes.alias("codes"))
    named = named.select("sale_date", "amount", (F.size("codes") == 1).alias("single"),
                         F.explode("codes").alias("match_code"))
    return named.groupBy("sale_date", "match_code").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("single"), F.col("amount")).otherwise(0.0)).alias("single_amount"))


def duplicate_numbers(clean: DataFrame, source: str = "source_file") -> DataFrame:
    """Ticket numbers carried by two or more valid rows.

    ``rows`` counts the rows, ``files`` the distinct source files, and
    ``identical_rows`` is true when all rows of the number are equal in
    every cleaned column.  Both come from hash aggregations on composite
    keys, (number, file) and (number, whole row), so no row set is gathered
    per number and a number carried by many rows is pre-aggregated on each
    input partition.  Whole rows are shuffled only for numbers that repeat
    (a semi-join on the repeated numbers, which adaptive execution
    broadcasts when it is small).
    """
    per_file = (clean.groupBy("ticket_number", source).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("ticket_number")
                .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"))
                .filter(F.col("rows") >= 2))
    repeated = clean.join(per_file.select("ticket_number"), "ticket_number", "left_semi")
    variants = (repeated.groupBy(*DATED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("ticket_number").agg(F.count(F.lit(1)).alias("variants")))
    return per_file.join(variants, "ticket_number").select(
        "ticket_number", F.col("rows").cast("bigint").alias("rows"),
        F.col("files").cast("bigint").alias("files"),
        (F.col("variants") == 1).alias("identical_rows"))


def distinct_terminals_estimate(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per province: exact rows, estimated distinct terminals and tickets.

    The two estimates are computed in a long layout, one HyperLogLog++
    sketch per (province, column), which keeps each aggregation buffer
    small; the per-province rows are then put side by side.
    """
    pairs = F.array(F.struct(F.lit("terminals").alias("k"), F.col("terminal_id").alias("v")),
                    F.struct(F.lit("tickets").alias("k"), F.col("ticket_number").alias("v")))
    long = (clean.select("province", F.inline(pairs))
            .groupBy("province", "k")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("v", rsd).alias("d")))
    return long.groupBy("province").agg(
        F.max(F.when(F.col("k") == "terminals", F.col("rows"))).alias("rows"),
        F.max(F.when(F.col("k") == "terminals", F.col("d"))).alias("terminals"),
        F.max(F.when(F.col("k") == "tickets", F.col("d"))).alias("tickets"),
    )


def read_ticket_files(spark: SparkSession, path: str | Sequence[str], encoding: str = "GBK",
                      with_source: bool = False) -> DataFrame:
    """Ticket CSV files as text under their Chinese header.

    A file whose header differs from the expected layout fails the read
    rather than being bound by position.
    """
    return scan_csv_strings(spark, path, TICKET_HEADERS, encoding=encoding,
                            with_source=with_source)


def read_cleaned_tickets(spark: SparkSession, path: str, province: str | None = None,
                         dataset_order: bool = False) -> DataFrame:
    """A cleaned, partitioned ticket dataset, read with its known schema.

    Cleaned province and sport are never null, so a null partition value
    can only be an empty text (Spark stores both the same way) and is read
    back as ''.  With ``province`` only that province's folders are read.
    Columns come in the cleaned order, or with ``dataset_order`` as stored:
    the data columns, then the partition columns.
    """
    schema = T.StructType([f for f in CLEANED_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
                          + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS])
    df = spark.read.schema(schema).parquet(path)
    if province is not None:
        cond = F.col("province").isNull() if province == "" else F.col("province") == F.lit(province)
        df = df.filter(cond)
    order = ([c for c in DATED_COLUMNS if c not in PARTITION_COLUMNS] + list(PARTITION_COLUMNS)
             if dataset_order else list(DATED_COLUMNS))
    restored = {c: F.when(F.col(c).isNull(), F.lit("")).otherwise(F.col(c)).alias(c)
                for c in PARTITION_COLUMNS}
    return df.select(*[restored.get(c, F.col(c)) for c in order])


@dataclass
class CleanReceipt:
    """Result of a cleaning run: where the data went and what it held."""

    data_id: str
    clean_type: str
    storage_location: str
    clean_timestamp: str
    stage_rows: dict[str, int]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.data_id, self.clean_type, self.storage_location, self.clean_timestamp)],
            "data_id string, clean_type string, storage_location string, clean_timestamp string")


def make_receipt(clean_type: str, target: str, stage_rows: dict[str, int],
                 run_id: str | None = None, run_time: _dt.datetime | None = None) -> CleanReceipt:
    """Receipt with id ``<TYPE>_<epoch ms>`` and ISO local run time."""
    when = run_time or _dt.datetime.now()
    if run_id is None:
        run_id = f"{clean_type}_{int(when.timestamp() * 1000)}"
    return CleanReceipt(run_id, clean_type, target, when.isoformat(), stage_rows)


def clean_ticket_files(spark: SparkSession, path: str | Sequence[str], target: str,
                       encoding: str = "GBK", files: int | None = None,
                       run_id: str | None = None,
                       run_time: _dt.datetime | None = None) -> CleanReceipt:
    """Clean ticket files into the 11 undated columns and write Parquet.

    The output replaces the target; with ``files`` it is spread evenly over
    that many part files (the service uses ten), otherwise adaptive
    execution sizes the files.  Repeated lines are kept and an empty result
    is allowed.  Raw, typed and valid counts come from the write itself.
    """
    counter = StageCounter()
    raw = counter.mark(read_ticket_files(spark, path, encoding), "raw")
    typed = counter.mark(type_tickets(raw, dated=False), "typed")
    valid = counter.mark(typed.filter(is_valid()), "valid")
    write_parquet_balanced(valid, target, files=files)
    counts = counter.counts()
    if counts["valid"] != spark.read.schema(valid.schema).parquet(target).count():
        # A lost stage that was computed again has been counted again.
        counts = counter.recount()
    return make_receipt("LOTTERY", target, counts, run_id, run_time)


def write_clean_tickets_dated(raw: DataFrame, target: str) -> CleanReceipt:
    """Clean raw ticket lines (Chinese headers or output names, all text)
    and write them partitioned by province and sport, replacing the whole
    target.

    Fails, before anything is written, when no valid row remains; that check
    stops at the first valid row.  Stage counts (raw, typed, valid,
    written) are observed during the write, so the data is cleaned once.
    """
    if clean_tickets_frame(raw).isEmpty():
        raise EmptyInputError("no valid ticket rows to write")
    counter = StageCounter()
    marked = counter.mark(raw, "raw")
    typed = counter.mark(type_tickets(marked), "typed")
    valid = counter.mark(typed.filter(is_valid()), "valid")
    write_parquet_partitioned(valid, target, PARTITION_COLUMNS)
    counts = counter.counts()
    counts["written"] = raw.sparkSession.read.parquet(target).count()
    if counts["valid"] != counts["written"]:
        counts |= counter.recount()
    return make_receipt("LOTTERY_DATED", target, counts)


def clean_ticket_files_dated(spark: SparkSession, path: str | Sequence[str], target: str,
                             encoding: str = "GBK") -> CleanReceipt:
    """Read 13-column GBK ticket files (all text, header checked) and write
    the valid cleaned rows partitioned by province and sport."""
    return write_clean_tickets_dated(read_ticket_files(spark, path, encoding), target)


def sales_by_sport_files(spark: SparkSession, path: str | Sequence[str],
                         encoding: str = "GBK") -> DataFrame:
    """Read ticket files, clean them (undated rules) and summarise per sport."""
    clean = clean_tickets_frame(read_ticket_files(spark, path, encoding), dated=False)
    return sales_summary(clean, "sport_type")

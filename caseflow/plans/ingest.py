"""Routing uploaded files to the ticket or the basic cleaner by name.

A file whose name contains 竞彩 is a ticket file if it has the ticket header;
otherwise a name ending in '.csv' (any case) is a generic table under its own
header; any other file has no route and is reported, not loaded.  Ticket files are
cleaned with the ticket rules and written partitioned by province and sport.
Generic files are cleaned one file at a time: lines with a missing or empty field go,
then repeated lines within the file.  All of them take one plan and one
dataset, whatever their headers: values lie there by position, divided by layout,
and ``read_layout`` gives a layout back under its own column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.files import base_name, relative_source
from caseflow.plans.tickets import PARTITION_COLUMNS, TICKET_HEADERS, clean_tickets_frame, read_ticket_files
from caseflow.sinks.files import materialize, write_parquet_partitioned
from caseflow.sources.uploads import UPLOAD_PATTERN, read_upload_lines

ROUTE_TICKETS = "tickets"
ROUTE_GENERIC = "generic"
ROUTE_NONE = "none"

# A file name containing this text is a ticket file.
TICKET_NAME_MARK = "竞彩"

# Generic lines as they are stored, whatever their layout.
LAYOUT_SCHEMA = "source_file string, header array<string>, values array<string>, layout string"


def route_of(file_name: Column) -> Column:
    """'tickets', 'generic' or 'none' for a file name."""
    return (F.when(file_name.contains(TICKET_NAME_MARK), F.lit(ROUTE_TICKETS))
            .when(F.lower(file_name).endswith(".csv"), F.lit(ROUTE_GENERIC))
            .otherwise(F.lit(ROUTE_NONE)))


def has_ticket_header() -> Column:
    """Whether a line's file has exactly the ticket header."""
    return F.col("header") == F.array(*(F.lit(h) for h in TICKET_HEADERS))


def ticket_texts(lines: DataFrame) -> DataFrame:
    """Lines below the header of files in the ticket layout, under the ticket headers, with ``source_file``."""
    below = lines.filter(has_ticket_header() & (F.col("line_no") > 1) & (F.size("fields") > 0))
    return below.select("source_file", *(F.get("fields", F.lit(i)).alias(h) for i, h in enumerate(TICKET_HEADERS)))


def routed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of uploads with their ``route``; a ticket name without the ticket header has none."""
    named = route_of(base_name("source_file"))
    return lines.withColumn("route", F.when((named == ROUTE_TICKETS) & ~has_ticket_header(), ROUTE_NONE).otherwise(named))


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines below the headers with a value in every column of their file, one copy for each file.

    Returns source_file, header and values; surplus fields are cut.
    """
    width = F.size("header")
    values = F.slice("fields", F.lit(1), width)
    filled = (width > 0) & (F.size("fields") >= width) & F.forall(values, lambda v: F.coalesce(v != "", F.lit(False)))
    return (lines.filter((F.col("line_no") > 1) & filled)
            .select("source_file", "header", values.alias("values")).dropDuplicates())


def layout_id(header: Column) -> Column:
    """A short name for a header: equal for equal names in the same order only."""
    return F.concat(F.lit("h"), F.substring(F.sha2(F.to_json(header).cast("binary"), 256), 1, 40))


def write_layouts(kept: DataFrame, target: str) -> None:
    """Write ``complete_lines`` as one Parquet dataset with a folder for each layout."""
    write_parquet_partitioned(kept.withColumn("layout", layout_id(F.col("header"))), target, ["layout"])


def read_layout(spark: SparkSession, target: str, header: Sequence[str]) -> DataFrame:
    """The lines of one layout: ``source_file`` and its columns as text, under their own names.

    Only that layout's folder is read.  A name that is empty or already taken gets its position as an ending.
    """
    names = ["source_file"]
    for position, name in enumerate(header, 1):
        taken = name == "" or name.lower() in {n.lower() for n in names}
        names.append(f"{name}_{position}" if taken else name)
    stored = spark.read.schema(LAYOUT_SCHEMA).parquet(target)
    lines = stored.filter(F.col("layout") == layout_id(F.array(*(F.lit(h) for h in header))))
    return lines.select("source_file", *(F.get("values", F.lit(i)).alias(n) for i, n in enumerate(names[1:])))


def layout_report(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """What each column of each layout received.

    One row per layout and column: files and lines of the layout, lines kept in all
    its files, and distinct values of the column among these.
    """
    layouts = lines.groupBy("header").agg(F.count_if(F.col("line_no") == 1).alias("files"),
                                          F.count_if(F.col("line_no") > 1).alias("input_rows"))
    columns = layouts.select("header", "files", "input_rows", F.posexplode("header").alias("at", "column_name"))
    # Equal values are counted before they travel, so a common value is no burden.
    counts = (kept.select("header", F.posexplode("values").alias("at", "value"))
              .groupBy("header", "at", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("header", "at").agg(F.sum("n").alias("output_rows"), F.count(F.lit(1)).alias("distinct_values")))
    none = F.lit(0).cast("bigint")
    return columns.join(counts, ["header", "at"], "left").select(
        F.array_join("header", "|").alias("layout"), (F.col("at") + 1).alias("position"), "column_name", "files",
        "input_rows", F.coalesce("output_rows", none).alias("output_rows"),
        F.coalesce("distinct_values", none).alias("distinct_values"))


def ingest_layouts(spark: SparkSession, root: str, target: str, pattern: str = UPLOAD_PATTERN,
                   encoding: str = "GBK") -> tuple[DataFrame, DataFrame]:
    """Load all generic uploads under ``root`` into ``target``, each under its own header.

    Returns the report on every column of every layout, and the files that were not
    loaded because their name has no route.
    """
    lines = materialize(read_upload_lines(spark, root, pattern, encoding), "upload-lines")
    generic = route_of(base_name("source_file")) == ROUTE_GENERIC
    loaded = lines.filter(generic)
    write_layouts(complete_lines(loaded), target)
    report = layout_report(loaded, spark.read.schema(LAYOUT_SCHEMA).parquet(target))
    return report, lines.filter(~generic & (F.col("line_no") == 1)).select("source_file")


def ticket_output(routed: DataFrame) -> DataFrame:
    """Valid cleaned rows of ticket-route files, with their source file."""
    return clean_tickets_frame(ticket_texts(routed.filter(F.col("route") == ROUTE_TICKETS)), keep=["source_file"])


def route_report(routed: DataFrame, tickets: DataFrame, generic: DataFrame) -> DataFrame:
    """One row per source file: route, input_rows, and output_rows as found in the two outputs."""
    files = routed.groupBy("source_file", "route").agg(F.count_if(F.col("line_no") > 1).alias("input_rows"))
    written = (tickets.select("source_file").unionByName(generic.select("source_file"))
               .groupBy("source_file").agg(F.count(F.lit(1)).alias("output_rows")))
    return files.join(written, "source_file", "left").select(
        "source_file", "route", "input_rows", F.coalesce("output_rows", F.lit(0).cast("bigint")).alias("output_rows"))


def write_routed(lines: DataFrame, ticket_target: str, generic_target: str) -> DataFrame:
    """Clean and write the ``lines`` of uploads by route; return the report made from what was written.

    ``lines`` is read several times, so give a written table.
    """
    routed = routed_lines(lines)
    write_parquet_partitioned(ticket_output(routed), ticket_target, PARTITION_COLUMNS)
    generic = complete_lines(routed.filter(F.col("route") == ROUTE_GENERIC))
    write_layouts(generic, generic_target)
    read = lines.sparkSession.read.schema("source_file string").parquet
    return route_report(routed, read(ticket_target), read(generic_target))


def read_uploads(spark: SparkSession, root: str, pattern: str = UPLOAD_PATTERN,
                 encoding: str = "GBK") -> DataFrame:
    """Every uploaded file under ``root`` as ticket-layout text lines with
    its ``source_file`` relative to the root."""
    lines = read_ticket_files(spark, f"{root.rstrip('/')}/{pattern}", encoding, with_source=True)
    return (lines.withColumn("source_file", relative_source(F.col("source_path"), root))
            .drop("source_path"))


def ingest_routed(spark: SparkSession, root: str, ticket_target: str, generic_target: str,
                  pattern: str = UPLOAD_PATTERN, encoding: str = "GBK") -> DataFrame:
    """Route, clean and write every uploaded file; return the per-file report.

    Both writes replace their targets.  The uploads are parsed once into a scratch
    table in the shared work folder, which both cleaners and the report read.
    """
    lines = materialize(read_upload_lines(spark, root, pattern, encoding), "upload-lines")
    return write_routed(lines, ticket_target, generic_target)

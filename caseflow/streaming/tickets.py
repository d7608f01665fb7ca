"""Incremental ticket ingestion with Structured Streaming.

Uploaded files land under an upload root.  A file stream hands them over whole,
and every micro-batch parses its own files, so each file is judged by its
header: tickets are cleaned, other files are reported and passed over.  Progress
lives in a checkpoint folder: a rerun or a restart after a stop processes only
files it has not finished, and every batch writes folders of its own, which a
repeated batch replaces, so no line counts twice.  ``availableNow`` runs process
everything that has arrived and then stop, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.files import case_of
from caseflow.plans.ingest import has_ticket_header, ticket_texts
from caseflow.plans.tickets import (DATED_COLUMNS, TICKET_HEADERS, clean_tickets_frame, is_valid,
                                    ticket_rejects, type_tickets)
from caseflow.session import prepare_session
from caseflow.sinks.files import materialize, write_parquet, write_parquet_partitioned
from caseflow.sources.csv import all_text_schema
from caseflow.sources.uploads import upload_file_stream, upload_lines


def each_upload_batch(spark: SparkSession, root: str, checkpoint: str, process: Callable[[DataFrame, int], None],
                      available_now: bool, max_files_per_trigger: int | None, timeout: float | None,
                      encoding: str = "GBK") -> StreamingQuery:
    """Give the lines of newly arrived uploads to ``process``, batch by batch.

    The lines are parsed once into a scratch table, since most jobs read them
    more than once; a file always lies whole in one batch.
    """
    prepare_session(spark)

    def parsed(files: DataFrame, batch_id: int) -> None:
        process(materialize(upload_lines(files, root, encoding), f"upload-lines-batch-{batch_id}"), batch_id)

    files = upload_file_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    return run_stream(files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(parsed),
                      available_now, timeout)


def run_stream(writer, available_now: bool, timeout: float | None = None) -> StreamingQuery:
    """Start a stream writer; with ``available_now`` process what has
    arrived, wait for the stop and raise the query's failure, if any."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def ingest_tickets_incremental(spark: SparkSession, root: str, target: str, checkpoint: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None,
                               timeout: float | None = None) -> StreamingQuery:
    """Clean each new ticket file and add its valid rows under its case.

    Output columns: case_id, source_file and the 13 cleaned columns, in
    Parquet folders per batch and case.  A batch that runs again replaces its
    own folder, so nothing is written twice.  Files with another header
    are not loaded; their names go to ``<target>_other_layouts``.
    """
    def add(lines: DataFrame, batch_id: int) -> None:
        clean = clean_tickets_frame(ticket_texts(lines), keep=["source_file"])
        clean = clean.select(case_of(F.col("source_file")).alias("case_id"), "*")
        write_parquet_partitioned(clean, _batch_folder(target, batch_id), ["case_id"])
        write_parquet(foreign_files(lines), _batch_folder(f"{target.rstrip('/')}_other_layouts", batch_id))

    return each_upload_batch(spark, root, checkpoint, add, available_now, max_files_per_trigger, timeout)


def foreign_files(lines: DataFrame) -> DataFrame:
    """The ``source_file`` of uploads that do not have the ticket header."""
    return lines.filter((F.col("line_no") == 1) & ~has_ticket_header()).select("source_file")


def _batch_folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/batch_id={batch_id}"


def read_ingested_tickets(spark: SparkSession, target: str) -> DataFrame:
    """The incrementally ingested tickets (committed batches only).

    Case ids are text: without a schema Spark would read folder names such as
    '007' as numbers.
    """
    lines = spark.createDataFrame([], T.StructType([
        *all_text_schema(TICKET_HEADERS), T.StructField("case_id", T.StringType()),
        T.StructField("source_file", T.StringType())]))
    schema = clean_tickets_frame(lines, keep=["case_id", "source_file"]).schema
    return spark.read.schema(schema).parquet(target).select("case_id", "source_file", *DATED_COLUMNS)


def stream_ticket_rejects(spark: SparkSession, root: str, target: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          timeout: float | None = None) -> StreamingQuery:
    """Quarantine rejected lines of each new ticket file.

    Each row: source_file, reason, and the raw ticket number, amount and
    multiple texts.  Files with another header hold no tickets and are passed over.
    """
    def add(lines: DataFrame, batch_id: int) -> None:
        write_parquet(ticket_rejects(ticket_texts(lines), keep=("source_file",),
                                     raw_columns=("ticket_number", "amount", "multiple")),
                      _batch_folder(target, batch_id))

    return each_upload_batch(spark, root, checkpoint, add, available_now, max_files_per_trigger, timeout)


def add_to_totals(added: DataFrame, keys: list[str], target: str, batch_id: int) -> None:
    """Add a batch's sums to the running totals before it and write them as this batch's.

    ``added`` holds the ``keys`` and numbers to sum.  Each batch builds on the folder of the
    one before and replaces its own, so a batch that runs again counts once.
    """
    if batch_id:
        earlier = added.sparkSession.read.schema(added.schema).parquet(_batch_folder(target, batch_id - 1))
        sums = [F.sum(c).alias(c) for c in added.columns if c not in keys]
        added = earlier.unionByName(added).groupBy(*keys).agg(*sums).select(*added.columns)
    write_parquet(added.coalesce(1), _batch_folder(target, batch_id))


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The running totals after the latest batch."""
    totals = spark.read.parquet(target)
    latest = totals.agg(F.max("batch_id")).first()[0]
    return totals.filter(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def _sales(lines: DataFrame, key: Column, name: str, *counts: Column) -> DataFrame:
    """Valid tickets and their amount by ``key``; lines that are no tickets add only to ``counts``."""
    typed = type_tickets(_typed_input(lines), dated=False, keep=["source_file", "ticket_file", "first"])
    valid = F.col("ticket_file") & ~F.col("first") & F.coalesce(is_valid(), F.lit(False))
    return typed.groupBy(key.alias(name)).agg(
        *counts, F.count_if(valid).alias("count"),
        F.sum(F.when(valid, F.col("amount")).otherwise(0.0)).alias("total_amount"))


def _typed_input(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", has_ticket_header().alias("ticket_file"), (F.col("line_no") == 1).alias("first"),
                        *(F.get("fields", F.lit(i)).alias(h) for i, h in enumerate(TICKET_HEADERS)))


def stream_sales_by_sport(spark: SparkSession, root: str, target: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          timeout: float | None = None) -> StreamingQuery:
    """Keep valid ticket count and total amount per sport current.

    The totals lie in ``target`` beside the progress in ``checkpoint``; keep or
    drop both together.  ``read_sales_by_sport`` gives the latest.  Files with
    another header are passed over.
    """
    def add(lines: DataFrame, batch_id: int) -> None:
        sales = _sales(lines.filter(has_ticket_header()), F.col("sport_type"), "sport_type")
        add_to_totals(sales, ["sport_type"], target, batch_id)

    return each_upload_batch(spark, root, checkpoint, add, available_now, max_files_per_trigger, timeout)


def read_sales_by_sport(spark: SparkSession, target: str) -> DataFrame:
    """Valid ticket count, total and average amount per sport after the latest batch."""
    return read_totals(spark, target).filter("count > 0").withColumn("avg_amount", F.col("total_amount") / F.col("count"))


def stream_case_sales(spark: SparkSession, root: str, target: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      timeout: float | None = None) -> StreamingQuery:
    """Keep each case's uploads and ticket sales current while files of every kind arrive.

    A file holds tickets if it has the ticket header, whatever its name.  All others are
    foreign: they are counted and listed in ``<target>_foreign_files``, and change
    no sum.  ``read_totals`` gives the latest totals; keep or drop ``target`` and
    ``checkpoint`` together.
    """
    def add(lines: DataFrame, batch_id: int) -> None:
        files = [F.count_if(F.col("first") & F.col("ticket_file")).alias("ticket_files"),
                 F.count_if(F.col("first") & ~F.col("ticket_file")).alias("foreign_files")]
        write_parquet(foreign_files(lines), _batch_folder(f"{target.rstrip('/')}_foreign_files", batch_id))
        add_to_totals(_sales(lines, case_of(F.col("source_file")), "case_id", *files), ["case_id"], target, batch_id)

    return each_upload_batch(spark, root, checkpoint, add, available_now, max_files_per_trigger, timeout)

"""Incremental routing of uploads and incremental upload audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.audit import audit_files
from caseflow.plans.ingest import write_routed
from caseflow.session import prepare_session
from caseflow.sinks.files import write_parquet
from caseflow.sources.uploads import FILES_PER_TRIGGER, MAX_FILE_AGE
from caseflow.streaming.tickets import each_upload_batch, run_stream

BATCH_COLUMN = "batch_id"


def ingest_routed_incremental(spark: SparkSession, root: str, target: str, checkpoint: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                              timeout: float | None = None) -> StreamingQuery:
    """Route each newly arrived upload and append its cleaned rows.

    Every micro-batch writes its ticket rows (partitioned by province and
    sport), its generic rows and its per-file report into folders named by
    the batch id, replacing only that batch's folders.  A batch replayed
    after a failure therefore rewrites the same rows instead of adding
    them again; the file source never hands a finished file out twice.
    A file is always processed whole within one batch, so per-file checks
    and deduplication of generic lines stay exact.
    """
    def process(lines: DataFrame, batch_id: int) -> None:
        part = f"{BATCH_COLUMN}={batch_id}"
        report = write_routed(lines, f"{target}/tickets/{part}", f"{target}/generic/{part}")
        write_parquet(report, f"{target}/report/{part}")

    return each_upload_batch(spark, root, checkpoint, process, available_now, max_files_per_trigger, timeout)


def read_routed_report(spark: SparkSession, target: str) -> DataFrame:
    """The per-file report of every processed batch."""
    return (spark.read.parquet(f"{target}/report")
            .select("source_file", "route", "input_rows", "output_rows"))


def audit_uploads_incremental(spark: SparkSession, manifest_dir: str, target: str,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                              timeout: float | None = None,
                              schema: T.StructType | str | None = None) -> StreamingQuery:
    """Audit manifest rows as they arrive (Parquet files under
    ``manifest_dir``), appending path, case_id and reject_reason.

    Without ``schema`` the manifest schema is read from the files already
    present; pass it to start the stream before the first file lands.
    """
    prepare_session(spark)
    if schema is None:
        schema = spark.read.parquet(manifest_dir).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    audited = audit_files(reader.parquet(manifest_dir))
    writer = (audited.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return run_stream(writer, available_now, timeout)


def read_audits(spark: SparkSession, target: str) -> DataFrame:
    """The audits committed so far by the incremental upload audit."""
    return spark.read.parquet(target).select("path", "case_id", F.col("reject_reason"))

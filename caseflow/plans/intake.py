"""One run that checks every upload, loads what is accepted and reports on each file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.files import base_name
from caseflow.operators.audit import audit_archives, upload_reject_reason
from caseflow.plans.ingest import ROUTE_GENERIC, ROUTE_NONE, ROUTE_TICKETS, route_of
from caseflow.plans.tickets import DATED_COLUMNS, clean_tickets_frame
from caseflow.sinks.files import materialize, write_parquet_partitioned

REJECTED, STORED = "rejected", "stored"


def judge_uploads(manifest: DataFrame, members: DataFrame) -> DataFrame:
    """path, case_id, outcome and reason of every file, before any line is read.

    Archives are judged by their members, other files by the upload rules; names in
    Chinese are allowed.  An accepted file goes to the cleaner that its name asks for.
    """
    # A pattern that every name meets: the check of single characters does not apply here.
    reason = upload_reject_reason(F.col("length"), F.col("file_name"), F.col("content_type"), name_pattern="(?s).*")
    archive = F.col("path").endswith(".zip")
    archives = audit_archives(manifest, members).select("path", F.col("reason").alias("archive_reason"))
    judged = manifest.join(archives, "path", "left").withColumn("reason", F.when(archive, F.col("archive_reason")).otherwise(reason))
    route = route_of(base_name("path"))
    outcome = (F.when(F.col("reason").isNotNull(), REJECTED).when(archive | (route == ROUTE_NONE), STORED).otherwise(route))
    return judged.select("path", "case_id", outcome.alias("outcome"), "reason")


def intake_uploads(manifest: DataFrame, members: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Load the lines of all accepted files and report on every file.

    ``lines`` are the files' raw lines with ``source_file``.  Cleaned rows go to
    ``<target>/tickets`` and ``<target>/generic``, divided by case.  Generic lines must be
    complete and count once in a file.  No line of a rejected file is loaded.
    """
    spark, target = manifest.sparkSession, target.rstrip("/")
    files = materialize(judge_uploads(manifest, members), "judged-uploads")
    routed = files.filter(F.col("outcome").isin(ROUTE_TICKETS, ROUTE_GENERIC)).select(F.col("path").alias("source_file"), "case_id", "outcome")
    loaded = lines.select("source_file", *DATED_COLUMNS).join(routed, "source_file")
    tickets = clean_tickets_frame(loaded.filter(F.col("outcome") == ROUTE_TICKETS), keep=["case_id", "source_file"])
    complete = reduce(lambda a, b: a & b, (F.coalesce(F.col(c) != "", F.lit(False)) for c in DATED_COLUMNS))
    generic = loaded.filter((F.col("outcome") == ROUTE_GENERIC) & complete).drop("outcome").dropDuplicates()
    written = []
    for name, rows in ((ROUTE_TICKETS, tickets), (ROUTE_GENERIC, generic)):
        write_parquet_partitioned(rows, f"{target}/{name}", ["case_id"])
        written.append(spark.read.schema("source_file string").parquet(f"{target}/{name}").select("source_file"))
    given = loaded.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("input_rows"))
    kept = (written[0].unionByName(written[1]).groupBy(F.col("source_file").alias("path"))
            .agg(F.count(F.lit(1)).alias("output_rows")))
    return files.join(given, "path", "left").join(kept, "path", "left").select(
        "path", "case_id", "outcome", "reason",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("input_rows", "output_rows")))

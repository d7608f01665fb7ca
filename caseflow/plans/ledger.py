"""A ledger of tickets that holds each ticket once, however often it is uploaded.

The ledger is divided into buckets by ticket.  A merge rewrites only the buckets
that its tickets belong to, each into a new folder, and then adds one file that
names the new folders to the ledger's state.  Until that file appears readers see the
ledger as it was, so an interrupted merge changes nothing.  Folders that no state
names any more stay until the deployment clears them.

    <ledger>/rows/<run>/bucket=<n>/   ticket rows
    <ledger>/state/                   which run holds each bucket, by merge
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.plans.tickets import CLEANED_SCHEMA, DATED_COLUMNS
from caseflow.sinks.files import materialize

ORIGIN_COLUMNS = ("source_file", "line_no", "loaded_at")
LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()), *CLEANED_SCHEMA.fields])
_STATE = "merge int, buckets int, bucket int, run string"

# Buckets of a new ledger; a merge rewrites whole buckets, so many small ones suit large ledgers.
BUCKETS = 16


def ticket_identity() -> Column:
    """What makes two rows the same ticket: a number of digits only, or else the line itself.

    A damaged number such as '1.23457E+19' stands for many tickets and identifies none.
    """
    number = F.col("ticket_number")
    line = F.concat_ws("\n", "source_file", F.col("line_no").cast("string"))
    return F.when(number.rlike(r"^[0-9]+\z"), number).otherwise(F.concat(F.lit("\n"), line))


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest row of each ticket: by arrival, then file name, then line.

    The ranking keeps one row for each ticket before the rows travel, so a
    ticket that is uploaded again and again is no burden.
    """
    order = Window.partitionBy("__ticket").orderBy(F.desc("loaded_at"), F.desc("source_file"), F.desc("line_no"))
    ranked = rows.withColumn("__ticket", ticket_identity()).withColumn("__turn", F.row_number().over(order))
    return ranked.filter(F.col("__turn") == 1).drop("__ticket", "__turn")


def create_ledger(spark: SparkSession, ledger: str, buckets: int = BUCKETS) -> None:
    """Make an empty ledger of ``buckets`` buckets; fails where one exists."""
    start = spark.createDataFrame([(0, buckets, None, None)], _STATE)
    start.coalesce(1).write.parquet(f"{ledger.rstrip('/')}/state")


def _state(spark: SparkSession, ledger: str) -> tuple[int, int, dict[int, str]]:
    """(merges so far, buckets, run that holds each bucket)."""
    order = Window.partitionBy("bucket").orderBy(F.desc("merge"))
    states = spark.read.schema(_STATE).parquet(f"{ledger}/state")
    latest = states.withColumn("turn", F.row_number().over(order)).filter("turn = 1").collect()
    runs = {r.bucket: r.run for r in latest if r.bucket is not None}
    return max(r.merge for r in latest), latest[0].buckets, runs


def _read_buckets(spark: SparkSession, ledger: str, runs: dict[int, str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*(f"{ledger}/rows/{run}/bucket={b}" for b, run in sorted(runs.items())))


def merge_tickets(tickets: DataFrame, ledger: str) -> None:
    """Merge cleaned ``tickets`` (with source_file, line_no, loaded_at) into the ledger.

    Each ticket is held once, in its latest version; merging in another order or merging
    again gives the same rows.  Merge one after the other, not at once.  A line of a file
    is taken to stay as it is: a corrected file needs a name of its own.
    """
    spark, ledger = tickets.sparkSession, ledger.rstrip("/")
    merges, buckets, runs = _state(spark, ledger)
    bucket = F.pmod(F.xxhash64(ticket_identity()), F.lit(buckets)).cast("int").alias("bucket")
    incoming = materialize(tickets.select(*ORIGIN_COLUMNS, *DATED_COLUMNS).select("*", bucket), "ledger-merge")
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    held = _read_buckets(spark, ledger, {b: runs[b] for b in touched if b in runs})
    merged = latest_versions(held.unionByName(incoming.drop("bucket"))).select("*", bucket)
    run = uuid.uuid4().hex
    # Ranking is the only step that moves whole rows: its tasks write straight into the buckets.
    merged.write.partitionBy("bucket").parquet(f"{ledger}/rows/{run}")
    _switch(spark, ledger, [(merges + 1, buckets, b, run) for b in touched])


def _switch(spark: SparkSession, ledger: str, rows: list[tuple]) -> None:
    """Add ``rows`` to the state: one task writes one file, so readers see all of them or none."""
    spark.createDataFrame(rows, _STATE).coalesce(1).write.mode("append").parquet(f"{ledger}/state")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All tickets of the ledger after its last finished merge."""
    ledger = ledger.rstrip("/")
    return _read_buckets(spark, ledger, _state(spark, ledger)[2])

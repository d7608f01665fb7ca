"""Loading Parquet datasets into relational database tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from caseflow.operators.aggregates import StageCounter
from caseflow.plans.tickets import clean_ticket_files_dated, read_cleaned_tickets
from caseflow.sinks.jdbc import write_jdbc
from caseflow.sources.parquet import validated_parquet


def parquet_to_jdbc(spark: SparkSession, path: str, url: str, table: str, mode: str = "overwrite",
                    properties: dict[str, str] | None = None, max_connections: int = 8) -> int:
    """Validate the Parquet dataset at ``path`` and load it into ``table``.

    Validation (path, ``_SUCCESS`` marker or ``.parquet`` file, at least one
    row) happens before the table is touched.  Returns the rows written,
    observed during the write itself.
    """
    df = validated_parquet(spark, path)
    counter = StageCounter()
    write_jdbc(counter.mark(df, "rows"), url, table, mode, properties, max_connections)
    return counter.counts()["rows"]


def tickets_to_jdbc(spark: SparkSession, ticket_files: str, dataset: str, url: str, table: str,
                    properties: dict[str, str] | None = None, max_connections: int = 8) -> int:
    """Clean ticket files into the partitioned dataset, then replace the
    table's rows with the valid cleaned tickets."""
    clean_ticket_files_dated(spark, ticket_files, dataset)
    validated_parquet(spark, dataset)
    counter = StageCounter()
    rows = counter.mark(read_cleaned_tickets(spark, dataset), "rows")
    write_jdbc(rows, url, table, "overwrite", properties, max_connections)
    return counter.counts()["rows"]

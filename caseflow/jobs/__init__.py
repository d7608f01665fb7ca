"""Ready-made jobs over a folder holding the standard tables.

Each job takes ``(spark, tables)`` where ``tables`` is a folder with one
Parquet file per table (``ticket_lines.parquet``, ``fund_transfers.parquet``
and so on) and returns the job's result as a DataFrame.
"""

"""Writers: CSV, Parquet (balanced or partitioned) and JDBC."""

from caseflow.sinks.files import (materialize, write_csv, write_csv_single, write_parquet,
                                  write_parquet_balanced, write_parquet_partitioned)
from caseflow.sinks.jdbc import write_jdbc

__all__ = [
    "materialize", "write_csv", "write_csv_single", "write_jdbc", "write_parquet", "write_parquet_balanced",
    "write_parquet_partitioned",
]

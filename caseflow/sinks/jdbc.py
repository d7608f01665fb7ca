"""Relational database sink over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

WRITE_MODES = ("overwrite", "append")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, max_connections: int = 8,
               truncate: bool = True) -> None:
    """Write ``df`` into ``table``.

    Overwrite replaces the table's rows (truncating when the database allows
    it, so the table definition survives); append adds rows.  The number of
    concurrent connections is capped by ``max_connections`` through the
    writer's ``numPartitions`` option.  Each partition commits on its own,
    so a retried append can repeat a partition's rows.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    props = dict(properties or {})
    props.setdefault("numPartitions", str(max_connections))
    if mode == "overwrite":
        props.setdefault("truncate", "true" if truncate else "false")
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)

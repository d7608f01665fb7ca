"""Row filters, projections and guards.

Filters compare bare columns with literals, so Catalyst can push them into
the Parquet scan; projections are single ``select`` calls so that they
collapse into one code-generated stage.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import col_of, nullify_tokens

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)

# Sentinel texts the generic cleaner turns into nulls (exact, case-sensitive).
SENTINEL_TOKENS = ("NULL", "N/A")


class EmptyInputError(ValueError):
    """Raised when a stage that must produce rows has none."""


def filter_threshold(df: DataFrame, threshold: float, column: str = "amount") -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``.

    Nulls never pass; NaN is larger than every number in Spark, so NaN
    passes.  Repeated rows stay repeated.
    """
    return df.filter(col_of(column) > F.lit(float(threshold)))


_BOUND = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$")


def parse_time_range(text: str) -> tuple[str, str]:
    """Split 'start,end' on the comma and trim both bounds.

    Exactly two bounds are required; each is a date ('2023-03-01', meaning
    that day's midnight) or a date and time.
    """
    if text is None:
        raise ValueError("time range is missing")
    parts = [p.strip() for p in text.split(",")]
    if len(parts) != 2:
        raise ValueError(f"time range needs exactly two bounds 'start,end': {text!r}")
    for bound in parts:
        if not _BOUND.match(bound):
            raise ValueError(f"time range bound is not a date or time: {bound!r}")
    return parts[0], parts[1]


def filter_time_range(df: DataFrame, time_range: str, column: str = "time") -> DataFrame:
    """Rows with ``start <= column <= end``, both bounds included.

    Bounds are cast to the column's own timestamp type so the comparison is
    a literal one that reaches the Parquet scan.  A text column is parsed
    as a timestamp first.
    """
    start, end = parse_time_range(time_range)
    dtype = df.schema[column].dataType
    ref = col_of(column)
    if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        ref = ref.try_cast("timestamp")
        dtype = T.TimestampType()
    if isinstance(dtype, T.DateType):
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
        ref = ref.cast("timestamp")
    else:
        lo, hi = F.lit(start).cast(dtype), F.lit(end).cast(dtype)
    return df.filter((ref >= lo) & (ref <= hi))


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Select the (source, output) pairs and rename them; other columns drop.

    A source that is missing but whose output name is present is taken
    under its output name, so already-renamed input passes unchanged.
    ``keep`` lists extra columns carried through in front.
    """
    present = set(df.columns)
    cols: list[Column] = [col_of(k) for k in keep]
    for source, target in mapping:
        if source in present:
            cols.append(col_of(source).alias(target))
        elif target in present:
            cols.append(col_of(target))
        else:
            raise ValueError(f"input has neither column {source!r} nor {target!r}")
    return df.select(*cols)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or NaN in any float column."""
    return df.na.drop(how="any")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column; a numeric fill also replaces NaN."""
    cols = []
    for field in df.schema.fields:
        ref = col_of(field.name)
        if field.name in defaults:
            value = F.lit(defaults[field.name])
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                ref = F.when(ref.isNull() | F.isnan(ref), value.cast(field.dataType)).otherwise(ref)
            else:
                ref = F.coalesce(ref, value.cast(field.dataType))
        cols.append(ref.alias(field.name))
    return df.select(*cols)


def nullify_sentinels(df: DataFrame, tokens: Sequence[str] = SENTINEL_TOKENS) -> DataFrame:
    """In every text column, exact sentinel texts become null.

    Numeric and other columns are left alone; 'null', empty and blank text
    are ordinary values.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(nullify_tokens(field.name, tokens).alias(field.name))
        else:
            cols.append(col_of(field.name))
    return df.select(*cols)


def require_rows(df: DataFrame, stage: str) -> DataFrame:
    """Fail when ``df`` has no rows; cheap because it stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"no rows at stage '{stage}'")
    return df


def register_view(df: DataFrame, name: str = "raw_data") -> DataFrame:
    """Register ``df`` as a temporary view so SQL can query it."""
    df.createOrReplaceTempView(name)
    return df


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)

"""Column expressions for cleaning text fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(name: str | Column) -> Column:
    """A column reference that tolerates dots, spaces and other characters."""
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def trim_text(c: str | Column) -> Column:
    """Strip leading and trailing ASCII spaces; tabs and U+3000 stay."""
    return F.trim(col_of(c).cast("string"), F.lit(" "))


def to_double(c: str | Column) -> Column:
    """Text as a double; unparsable text gives null instead of an error."""
    return col_of(c).try_cast("double")


def to_int_truncated(c: str | Column) -> Column:
    """Text as an int truncated toward zero ('2.7' gives 2).

    The value is read as a double first, so decimal text is accepted; NaN,
    infinities and values outside the int range give null.
    """
    return to_double(c).try_cast("int")


# Patterns the ticket files use for the sale day and the sale minute.
DATE_PATTERN = "yyyy/M/d"
MINUTE_PATTERN = "yyyy/M/d H:mm"
SECOND_PATTERN = "yyyy/M/d H:mm:ss"


def parse_date(c: str | Column, pattern: str = DATE_PATTERN) -> Column:
    """A slash-separated day, zero-padded or not; anything else is null."""
    return F.try_to_date(col_of(c), pattern)


def parse_minute(c: str | Column) -> Column:
    """A slash-separated time to the minute, with an optional seconds part.

    A seconds part is dropped (truncated to the minute); impossible days,
    hour 24 and other text give null.
    """
    ref = col_of(c)
    exact = F.try_to_timestamp(ref, F.lit(MINUTE_PATTERN))
    with_seconds = F.date_trunc(
        "minute", F.try_to_timestamp(ref, F.lit(SECOND_PATTERN)))
    return F.coalesce(exact, with_seconds)


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by the mapping; other values pass through."""
    ref = col_of(c)
    out = None
    for source, target in mapping.items():
        cond = ref == F.lit(source)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return ref if out is None else out.otherwise(ref)


def nullify_tokens(c: str | Column, tokens: Sequence[str]) -> Column:
    """Exact, case-sensitive sentinel texts become null."""
    ref = col_of(c)
    return F.when(ref.isin(list(tokens)), F.lit(None).cast("string")).otherwise(ref)


def lower_extension(name: str | Column) -> Column:
    """Text after the last dot, lower-cased; empty when there is no dot."""
    ref = col_of(name)
    return F.when(ref.contains("."), F.lower(F.substring_index(ref, ".", -1))) \
        .otherwise(F.lit(""))

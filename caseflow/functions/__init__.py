"""Column expressions used by the operators and jobs."""

from caseflow.functions.files import (base_name, coarse_file_type, dotted_extension,
                                      format_size, format_time)
from caseflow.functions.text import (col_of, lower_extension, nullify_tokens,
                                     parse_date, parse_minute, recode, to_double,
                                     to_int_truncated, trim_text)

__all__ = [
    "base_name", "coarse_file_type", "col_of", "dotted_extension", "format_size",
    "format_time", "lower_extension", "nullify_tokens", "parse_date",
    "parse_minute", "recode", "to_double", "to_int_truncated", "trim_text",
]

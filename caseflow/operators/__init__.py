"""DataFrame -> DataFrame building blocks."""

from caseflow.operators.aggregates import (StageCounter, dedupe_rows, group_summary,
                                           profile_columns, quantiles)
from caseflow.operators.audit import (audit_archives, audit_files,
                                      audit_files_archive_endpoint)
from caseflow.operators.census import case_census, case_census_all, table_census, table_counts
from caseflow.operators.filters import (EmptyInputError, drop_incomplete, fill_defaults,
                                        filter_threshold, filter_time_range, nullify_sentinels,
                                        parse_time_range, project_rename, register_view,
                                        require_rows)
from caseflow.operators.ranking import preview_rows, top_per_group

__all__ = [
    "EmptyInputError", "StageCounter", "audit_archives", "audit_files",
    "audit_files_archive_endpoint", "case_census", "case_census_all", "dedupe_rows",
    "drop_incomplete", "fill_defaults", "filter_threshold", "filter_time_range",
    "group_summary", "nullify_sentinels", "parse_time_range", "preview_rows",
    "profile_columns", "project_rename", "quantiles", "register_view", "require_rows",
    "table_census", "table_counts", "top_per_group",
]

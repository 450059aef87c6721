"""DataFrame-to-DataFrame operators."""

from tidyflow.operators.clean import (
    clean_records,
    drop_duplicates,
    lenient_int_cast,
    normalize_strings,
    normalized_records,
    nullify_sentinels,
    range_mask,
    strip_unit,
)
from tidyflow.operators.enrich import add_taxed_value, project_columns, stamp_processed_at
from tidyflow.operators.profile import (
    approx_dedup_audit,
    approx_distinct_per_column,
    dedup_audit,
    distinct_values,
    head_records,
    null_profile,
    table_summary,
)

__all__ = [
    "add_taxed_value",
    "approx_dedup_audit",
    "approx_distinct_per_column",
    "clean_records",
    "dedup_audit",
    "distinct_values",
    "drop_duplicates",
    "head_records",
    "lenient_int_cast",
    "normalize_strings",
    "normalized_records",
    "null_profile",
    "nullify_sentinels",
    "project_columns",
    "range_mask",
    "stamp_processed_at",
    "strip_unit",
    "table_summary",
]

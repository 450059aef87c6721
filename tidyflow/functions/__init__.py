"""Column-level building blocks (Spark SQL expressions only)."""

from tidyflow.functions.numbers import in_range, is_number, lenient_int, strict_double
from tidyflow.functions.text import SENTINELS, WHITESPACE_RUN, normalize_text, nullify, strip_text

__all__ = [
    "SENTINELS",
    "WHITESPACE_RUN",
    "in_range",
    "is_number",
    "lenient_int",
    "normalize_text",
    "nullify",
    "strict_double",
    "strip_text",
]

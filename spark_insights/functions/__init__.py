"""Column expressions used across the jobs. All are built-in Spark SQL functions."""

from spark_insights.functions.dates import date_parts, month_start, parse_mdy, shift_days
from spark_insights.functions.numeric import nan_to_null, round_even, row_total, safe_ratio
from spark_insights.functions.strings import (
    before_delimiter,
    extract_pattern,
    format_value,
    join_strings,
    parse_number,
    remove_literals,
    remove_pattern,
    strip_space,
    to_lower,
)

__all__ = [
    "before_delimiter", "date_parts", "extract_pattern", "format_value", "join_strings",
    "month_start", "nan_to_null", "parse_mdy", "parse_number", "remove_literals",
    "remove_pattern", "round_even", "row_total", "safe_ratio", "shift_days", "strip_space",
    "to_lower",
]

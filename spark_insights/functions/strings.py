"""String column helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode white space at either end (tabs, newlines and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: ColumnOrName) -> Column:
    """Remove Unicode white space at both ends; ``F.trim`` only removes ASCII spaces."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def to_lower(c: ColumnOrName) -> Column:
    return F.lower(_c(c))


def remove_literals(c: ColumnOrName, literals: Iterable[str], trim: bool = True) -> Column:
    """Delete every occurrence of each literal substring (case-sensitive), then trim."""
    out = _c(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    return strip_space(out) if trim else out


def remove_pattern(c: ColumnOrName, pattern: str, first_only: bool = False) -> Column:
    """Delete regex matches; ``first_only`` removes just the leftmost one."""
    if first_only:
        return F.regexp_replace(_c(c), f"^(.*?)(?:{pattern})", "$1")
    return F.regexp_replace(_c(c), pattern, "")


def extract_pattern(c: ColumnOrName, pattern: str) -> Column:
    """First regex match, or null when nothing matches (``regexp_extract`` gives '')."""
    return F.regexp_substr(_c(c), F.lit(pattern))


def before_delimiter(c: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep``, trimmed."""
    return strip_space(F.substring_index(_c(c), sep, 1))


# Plain digits with an optional decimal part, after commas are removed.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def parse_number(c: ColumnOrName) -> Column:
    """Read '1,234.5' as 1234.5; anything that is not plain digits gives null."""
    cleaned = strip_space(F.replace(_c(c), F.lit(","), F.lit("")))
    return F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast("double"))


def join_strings(*cols: ColumnOrName, sep: str = " ") -> Column:
    """Concatenate with a separator, skipping nulls."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def format_value(c: ColumnOrName, style: str) -> Column:
    """Format numbers for labels: 'money' $1,234; 'pct' 12.3%; 'millions' $1.23M; 'count' 1,234."""
    x = _c(c)
    if style == "money":
        return F.when(x.isNotNull(), F.concat(F.when(x < 0, "-$").otherwise("$"), F.format_number(F.abs(x), 0)))
    if style == "pct":
        return F.when(x.isNotNull(), F.concat(F.format_number(x * 100, 1), F.lit("%")))
    if style == "millions":
        return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x / 1e6, 2), F.lit("M")))
    if style == "count":
        return F.format_number(x, 0)
    raise ValueError(f"unknown style {style!r}")

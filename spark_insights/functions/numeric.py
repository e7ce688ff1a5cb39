"""Numeric column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn NaN into SQL null so that it cannot spread through sums and means."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, null when b is zero or null."""
    return F.try_divide(_c(a), _c(b))


def row_total(cols: Sequence[ColumnOrName]) -> Column:
    """Sum across columns of one row; one null input gives null."""
    out = None
    for c in cols:
        out = _c(c) if out is None else out + _c(c)
    return out


def round_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even."""
    return F.bround(_c(c), digits)

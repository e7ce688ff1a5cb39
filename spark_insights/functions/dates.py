"""Date helpers, chiefly the strict M/D/YY parser used by the order feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# One- or two-digit month and day, two-digit year, nothing around it.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

# Two-digit years from this value upwards belong to the 1900s (69-99 -> 19yy).
CENTURY_PIVOT = 69


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: ColumnOrName) -> Column:
    """Parse 'M/D/YY' strictly into a date; impossible dates and other text give null.

    Years 00-68 mean 20yy and 69-99 mean 19yy.
    """
    s = _c(c)
    month = F.regexp_extract(s, MDY_PATTERN, 1)
    day = F.regexp_extract(s, MDY_PATTERN, 2)
    yy = F.regexp_extract(s, MDY_PATTERN, 3)
    year = F.when(yy.try_cast("int") >= CENTURY_PIVOT, F.concat(F.lit("19"), yy)).otherwise(F.concat(F.lit("20"), yy))
    text = F.concat_ws("/", month, day, year)
    return F.when(s.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_c(c), "month")


def shift_days(c: ColumnOrName, n: int) -> Column:
    return F.date_add(_c(c), n)


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    x = _c(c)
    return {"year": F.year(x), "quarter": F.quarter(x), "month": F.month(x), "day": F.dayofmonth(x)}

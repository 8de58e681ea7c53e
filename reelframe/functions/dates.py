"""Column functions for release-date text.

Dates arrive as ``M/D/YY`` text with a two-digit year, and now and then as
year-first ``Y/M/D``. Parsing is strict and never raises: text of another shape,
or an impossible day such as ``2/30/15``, gives ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years up to this value are 20YY, later ones 19YY.
CENTURY_PIVOT = 19

_SHORT = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
_YEAR_FIRST = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"


def _ymd_to_date(year: Column, month: Column, day: Column) -> Column:
    iso = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_short_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse exactly ``M/D/YY``; YY <= pivot is 20YY, otherwise 19YY."""
    month = F.regexp_extract(text, _SHORT, 1).try_cast("int")
    day = F.regexp_extract(text, _SHORT, 2).try_cast("int")
    yy = F.regexp_extract(text, _SHORT, 3).try_cast("int")
    year = F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(text.rlike(_SHORT), _ymd_to_date(year, month, day))


def parse_mixed_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Read ``Y/M/D`` when the first field exceeds 1000, else ``M/D/YY``."""
    year = F.regexp_extract(text, _YEAR_FIRST, 1).try_cast("int")
    month = F.regexp_extract(text, _YEAR_FIRST, 2).try_cast("int")
    day = F.regexp_extract(text, _YEAR_FIRST, 3).try_cast("int")
    year_first = text.rlike(_YEAR_FIRST) & (year > 1000)
    return F.when(year_first, _ymd_to_date(year, month, day)).otherwise(
        parse_short_date(text, pivot)
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Year, weekday (Monday 0), month, ISO week, day of month and quarter."""
    return {
        "year": F.year(date),
        "weekday": F.weekday(date),
        "month": F.month(date),
        "weekofyear": F.weekofyear(date),
        "day": F.dayofmonth(date),
        "quarter": F.quarter(date),
    }

"""Day-first date parsing and derived calendar attributes.

Strings are matched with a regex and rearranged into ISO order. Spark's datetime patterns would parse every
two-digit year as 20xx, and their strictness depends on a session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column, trimmed

# Two-digit years at or above the pivot map to 19xx; lower ones map to 20xx.
CENTURY_PIVOT = "69"
# Month and day names are padded to the length of the longest ones, September and Wednesday.
NAME_WIDTH = 9

_TWO_DIGIT_YEAR_PATTERN = "[0-9]{2}"
_FOUR_DIGIT_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9]{2}"


def _reorder_to_year_first(text: Column, separators: str, year_pattern: str) -> Column:
    """Rewrite a day-first date string as ``year-month-day``, or return null if the format does not match."""
    pattern = rf"^([0-9]{{1,2}})([{separators}])([0-9]{{1,2}})\2({year_pattern})\z"
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$4-$3-$1"))


def to_short_year_date(text: ColumnOrName, separators: str = ".") -> Column:
    """Parse ``d.m.yy`` without trimming. Return null for other formats and invalid dates."""
    text = as_column(text)
    century = F.when(F.substring(text, -2, 2) >= CENTURY_PIVOT, "19").otherwise("20")
    return F.concat(
        century, _reorder_to_year_first(text, separators, _TWO_DIGIT_YEAR_PATTERN)
    ).try_cast("date")


def to_full_year_date(text: ColumnOrName, separators: str = ".") -> Column:
    """Parse ``d.m.yyyy`` without trimming. Return null for other formats, invalid dates and years before 1900."""
    return _reorder_to_year_first(
        as_column(text), separators, _FOUR_DIGIT_YEAR_PATTERN
    ).try_cast("date")


def to_loose_date(text: ColumnOrName) -> Column:
    """Trim and parse an ISO or day-first date string. Month-first formats are never inferred."""
    text = trimmed(text)
    iso_date = F.when(
        text.rlike(rf"^{_FOUR_DIGIT_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"),
        text.try_cast("date"),
    )
    return F.coalesce(
        to_short_year_date(text, "./-"), to_full_year_date(text, "./-"), iso_date
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer ``yyyyMMdd`` key to a date."""
    key = as_column(key)
    year = F.floor(key / 10000).cast("int")
    month = F.pmod(F.floor(key / 100), 100).cast("int")
    return F.make_date(year, month, F.pmod(key, 100))


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` expressions, keyed by column name."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def month_name(day: ColumnOrName) -> Column:
    """Return the English month name, right-padded with spaces."""
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")


def day_name(day: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded with spaces."""
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")

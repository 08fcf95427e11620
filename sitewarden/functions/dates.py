"""Date arithmetic that is independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range covered by the stored tables. Jobs use these as defaults but accept other dates.
PERIOD_START = date(2024, 1, 1)
REPORT_DATE = date(2026, 6, 30)


def _to_date_column(value: Column | str | date) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    """Return the signed number of days from `start` to `end`."""
    return F.datediff(_to_date_column(end), _to_date_column(start)).cast("long")


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by 1."""
    return F.year(_to_date_column(day)) * 12 + F.month(_to_date_column(day)) - 1


def date_to_month_number(day: date) -> int:
    """Convert a Python date to its `month_number`."""
    return day.year * 12 + day.month - 1


def month_number_to_date(month_num: int) -> date:
    """Convert a `month_number` to the first day of that month, as a Python date."""
    return date(month_num // 12, month_num % 12 + 1, 1)


def month_start(month_num: Column) -> Column:
    """Convert a `month_number` column to the first day of that month."""
    return F.make_date(
        F.floor(month_num / 12).cast("int"), F.pmod(month_num, 12) + 1, F.lit(1)
    )


def month_label(day: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring_index(_to_date_column(day).cast("string"), "-", 2)

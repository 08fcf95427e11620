"""Ratio expressions for the reports and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER_DECIMAL_TYPE = DecimalType(19, 0)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two integers, rounding half away from zero. Division by zero returns null.

    Uses decimal division because floating-point error can round a tie in the wrong direction.
    """
    quotient = F.try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return F.round(quotient, scale).cast(DecimalType(precision, scale))


def null_if_zero(count_col: str) -> Column:
    """Replace a zero count with null, since the dashboard treats empty counts as blank."""
    return F.when(F.col(count_col) != 0, F.col(count_col))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_thousandths(rate_col: str) -> Column:
    """Scale a three-decimal rate to an integer so that sums cannot overflow decimal precision."""
    return (F.col(rate_col) * 1000).cast("long")

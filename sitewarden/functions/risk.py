"""Risk score: up to 60 points for the share of overdue items, plus 2 points per incident.

The score is uncapped. Every function takes the names of the three count columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.functions.ratios import ratio_or_zero, rounded_ratio

OVERDUE_POINTS = 60
INCIDENT_POINTS = 2


def risk_score(overdue_col: str, items_col: str, incidents_col: str) -> Column:
    """Compute the unrounded score. If there are no items, only incidents contribute."""
    overdue_points = ratio_or_zero(OVERDUE_POINTS * F.col(overdue_col), items_col)
    return overdue_points + INCIDENT_POINTS * F.col(incidents_col)


def reported_risk_score(overdue_col: str, items_col: str, incidents_col: str) -> Column:
    """Compute the score to one decimal place for the risk report, or null if there are no items."""
    overdue_points = rounded_ratio(
        OVERDUE_POINTS * F.col(overdue_col), F.col(items_col), 12, 1
    )
    return (overdue_points + INCIDENT_POINTS * F.col(incidents_col)).cast(
        "decimal(12,1)"
    )


def risk_sort_keys(
    overdue_col: str, items_col: str, incidents_col: str
) -> list[Column]:
    """Return sort keys that order by descending score and guarantee that equal scores tie.

    Adding the two terms as doubles can make equal scores differ by floating-point error, so the
    integer and fractional parts are compared separately.
    """
    numerator = OVERDUE_POINTS * F.col(overdue_col)
    divisor = F.greatest(F.col(items_col), F.lit(1))
    remainder = numerator % divisor
    integer_part = ((numerator - remainder) / divisor).cast(
        "long"
    ) + INCIDENT_POINTS * F.col(incidents_col)
    return [integer_part.desc(), (remainder / divisor).desc()]

"""Inspection cycle rules, and the status and result codes used in reports.

Codes are matched exactly, so 'overdue' and 'Overdue ' do not match 'Overdue'. Use
`sitewarden.quality.audits.find_code_variants` to detect such variants.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.functions.dates import days_between

# Items must be inspected every 365 days, which differs from twelve months across a leap day.
CYCLE_DAYS = 365

# Equipment statuses.
COMPLIANT = "Compliant"
OVERDUE = "Overdue"

# Inspection results.
PASS = "Pass"
PASS_WITH_DEFICIENCY = "Pass with Deficiency"
FAIL = "Fail"

# Incident severities, in ascending order.
SEVERITIES = ("Low", "Medium", "High", "Critical")


def is_compliant() -> Column:
    return F.col("status") == COMPLIANT


def is_overdue() -> Column:
    return F.col("status") == OVERDUE


def is_failure() -> Column:
    return F.col("result") == FAIL


def is_deficient() -> Column:
    return F.col("deficiencies_found") > 0


def is_pass() -> Column:
    """Return whether the item passed inspection, with or without deficiencies."""
    return F.col("result").isin(PASS, PASS_WITH_DEFICIENCY)


def severity_level() -> Column:
    """Return the zero-based index of the severity in `SEVERITIES`, or -1 if unrecognized."""
    return F.array_position(F.lit(list(SEVERITIES)), F.col("severity")) - 1


def severity_name(level: Column) -> Column:
    """Return the severity name for a `severity_level`, or null if it is out of range."""
    return F.get(F.lit(list(SEVERITIES)), level.cast("int"))


def due_date(last_inspection: Column | str) -> Column:
    """Add one cycle to the last inspection date, falling back to the install date."""
    return F.date_add(F.coalesce(last_inspection, "install_date"), CYCLE_DAYS)


def status_as_of(next_due: Column, as_of: date) -> Column:
    """Derive the status from a due date. An item is still compliant on the due date itself."""
    return F.when(next_due < F.lit(as_of), OVERDUE).when(
        next_due.isNotNull(), COMPLIANT
    )


def days_overdue(as_of: date) -> Column:
    """Return the signed days past `next_due_date` for items marked overdue, and 0 otherwise."""
    return F.when(is_overdue(), days_between("next_due_date", as_of)).otherwise(0)

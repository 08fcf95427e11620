"""Base count and sum aggregations used by all reports and measures."""

from pyspark.sql import functions as F

from sitewarden import schema
from sitewarden.functions.compliance import (
    is_compliant,
    is_deficient,
    is_failure,
    is_overdue,
)
from sitewarden.functions.ratios import to_thousandths
from sitewarden.operators.rollup import Tally

SITE_COUNT = Tally("site_count", schema.SITES)

ITEM_COUNT = Tally("total_equipment", schema.EQUIPMENT)
COMPLIANT_COUNT = Tally("compliant_count", schema.EQUIPMENT, is_compliant)
OVERDUE_COUNT = Tally("overdue_count", schema.EQUIPMENT, is_overdue)

INSPECTION_COUNT = Tally("inspection_count", schema.INSPECTIONS)
FAILURE_COUNT = Tally("failed_inspections", schema.INSPECTIONS, is_failure)
DEFICIENT_COUNT = Tally("deficient_inspections", schema.INSPECTIONS, is_deficient)
DEFICIENCY_TOTAL = Tally(
    "total_deficiencies_found", schema.INSPECTIONS, lambda: F.col("deficiencies_found")
)

INCIDENT_COUNT = Tally("incident_count", schema.INCIDENTS)

SESSION_COUNT = Tally("sessions_delivered", schema.TRAINING_SESSIONS)
ATTENDEE_TOTAL = Tally(
    "total_attendees", schema.TRAINING_SESSIONS, lambda: F.col("attendee_count")
)
PASS_RATE_TOTAL = Tally(
    "pass_rate_thousandths",
    schema.TRAINING_SESSIONS,
    lambda: to_thousandths("pass_rate"),
)

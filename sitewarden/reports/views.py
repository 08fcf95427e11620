"""The six reporting views.

The views report on the tables as is: they use each item's stored status, include duplicates, and
exclude only orphan rows that do not resolve to an existing customer or technician.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import is_overdue
from sitewarden.functions.dates import days_between, month_label
from sitewarden.functions.ratios import rounded_ratio
from sitewarden.functions.risk import reported_risk_score
from sitewarden.functions.text import is_blank
from sitewarden.model import Model
from sitewarden.operators.relationships import with_dimensions
from sitewarden.operators.rollup import roll_up, with_totals
from sitewarden.schema import (
    CUSTOMERS,
    EQUIPMENT,
    INCIDENTS,
    SITES,
    TECHNICIANS,
    Attribute,
)
from sitewarden.tallies import (
    ATTENDEE_TOTAL,
    COMPLIANT_COUNT,
    DEFICIENCY_TOTAL,
    FAILURE_COUNT,
    INCIDENT_COUNT,
    INSPECTION_COUNT,
    ITEM_COUNT,
    OVERDUE_COUNT,
    PASS_RATE_TOTAL,
    SESSION_COUNT,
)

VIEW_PREFIX = "vw_"


def compliance_pct() -> Column:
    percentage = rounded_ratio(
        100 * F.col("compliant_count"), F.col("total_equipment"), 5, 1
    )
    return percentage.alias("compliance_pct")


def avg_deficiencies_per_inspection() -> Column:
    mean = rounded_ratio(
        F.col("total_deficiencies_found"), F.col("inspections_completed"), 12, 2
    )
    return mean.alias("avg_deficiencies_per_inspection")


def compliance_by_region(model: Model) -> DataFrame:
    """Count total, compliant and overdue equipment by customer region and industry."""
    counts_df = roll_up(
        model,
        [ITEM_COUNT, COMPLIANT_COUNT, OVERDUE_COUNT],
        by=[CUSTOMERS["region"], CUSTOMERS["industry"]],
    )
    return counts_df.select("*", compliance_pct())


def overdue_equipment(model: Model, as_of: date) -> DataFrame:
    """List equipment marked overdue, with its location and days overdue, for the field teams.

    `days_overdue` is 0 or negative if the item was marked overdue before its due date passed.
    """
    overdue_df = with_dimensions(
        model.where(EQUIPMENT, is_overdue()),
        EQUIPMENT,
        [SITES["site_name"], CUSTOMERS["customer_name"], CUSTOMERS["region"]],
        keep_orphans=False,
    )
    return overdue_df.select(
        "equipment_id",
        "equipment_type",
        "site_name",
        "customer_name",
        "region",
        "last_inspection_date",
        "next_due_date",
        days_between("next_due_date", as_of).alias("days_overdue"),
    )


def technician_performance(model: Model) -> DataFrame:
    """Aggregate inspections, failures and deficiencies for each technician with any inspections."""
    metrics = [
        INSPECTION_COUNT.alias("inspections_completed"),
        FAILURE_COUNT,
        DEFICIENCY_TOTAL,
    ]
    return (
        with_totals(model, TECHNICIANS, metrics)
        .where(F.col("inspections_completed") > 0)
        .select("*", avg_deficiencies_per_inspection())
        .drop("hire_date")
    )


def incident_trends(model: Model) -> DataFrame:
    """Count incidents by month, customer industry and severity. Empty groups are omitted."""
    month = Attribute(INCIDENTS, "incident_month", month_label("incident_date"))
    return roll_up(
        model, [INCIDENT_COUNT], [month, CUSTOMERS["industry"], INCIDENTS["severity"]]
    )


def customer_risk_score(model: Model) -> DataFrame:
    """Compute the risk score of each customer with a non-blank name; null without equipment."""
    totals_df = with_totals(
        model.where(CUSTOMERS, ~is_blank("customer_name")),
        CUSTOMERS,
        [OVERDUE_COUNT.alias("overdue_equipment"), ITEM_COUNT, INCIDENT_COUNT],
    )
    count_cols = ("overdue_equipment", "total_equipment", "incident_count")
    score = reported_risk_score(*count_cols).alias("risk_score")
    return totals_df.select(
        "customer_id", "customer_name", "region", "industry", *count_cols, score
    )


def training_summary(model: Model) -> DataFrame:
    """Aggregate sessions, attendees and unweighted mean pass rate by customer name and industry.

    Accounts that share a name and an industry are reported together.
    """
    totals_df = roll_up(
        model,
        [SESSION_COUNT, ATTENDEE_TOTAL, PASS_RATE_TOTAL],
        by=[CUSTOMERS["customer_name"], CUSTOMERS["industry"]],
    )
    mean = rounded_ratio(
        F.col("pass_rate_thousandths"), 10 * F.col("sessions_delivered"), 5, 1
    )
    return totals_df.withColumn("avg_pass_rate_pct", mean).drop("pass_rate_thousandths")


def build_views(model: Model, as_of: date) -> dict[str, DataFrame]:
    """Build the six views, keyed by name."""
    return {
        "compliance_by_region": compliance_by_region(model),
        "overdue_equipment": overdue_equipment(model, as_of),
        "technician_performance": technician_performance(model),
        "incident_trends": incident_trends(model),
        "customer_risk_score": customer_risk_score(model),
        "training_summary": training_summary(model),
    }


def register_views(model: Model, as_of: date) -> dict[str, DataFrame]:
    """Create or replace the six views as temp views named `vw_<name>` for SQL users.

    The views are not materialized. Defining them scans two key columns once to detect hot keys.
    """
    views = build_views(model, as_of)
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(VIEW_PREFIX + name)
    return views

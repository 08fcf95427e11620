"""Derive equipment due dates and statuses, which drift when maintained manually."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import days_overdue, due_date, status_as_of


def with_due_status(equipment: DataFrame, as_of: date) -> DataFrame:
    """Return `equipment` with `next_due_date` and `status` derived from the inspection cycle."""
    due = due_date("last_inspection_date")
    return equipment.withColumns(
        {"next_due_date": due, "status": status_as_of(due, as_of)}
    )


def recompute_due_status(equipment: DataFrame, as_of: date) -> DataFrame:
    """Recompute due date, status and days overdue, flagging items whose date or status changed."""
    due_status = F.struct("next_due_date", "status")
    return with_due_status(equipment.withColumn("stored", due_status), as_of).select(
        "equipment_id",
        "next_due_date",
        "status",
        days_overdue(as_of).alias("days_overdue"),
        (due_status != F.col("stored")).alias("changed"),
    )

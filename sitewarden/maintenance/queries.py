"""Entry points for the maintenance jobs.

Jobs never modify `data_dir`. They keep working copies in `output_dir`, so runs that share it
are incremental, and reprocessing a batch is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.dates import REPORT_DATE
from sitewarden.maintenance import changes, due_dates, history, uploads
from sitewarden.maintenance.risk_table import RiskTable
from sitewarden.model import Model
from sitewarden.schema import (
    EQUIPMENT,
    EQUIPMENT_UPDATES,
    INSPECTION_UPLOADS,
    INSPECTIONS,
)
from sitewarden.sources.parquet import read_table
from sitewarden.sources.workspace import output_folder


def equipment_due_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recompute each item's due date, status and days overdue from the 365-day cycle."""
    return due_dates.recompute_due_status(read_table(spark, data_dir, EQUIPMENT), as_of)


def equipment_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into equipment, and return the table."""
    return changes.merge_changes(
        read_table(spark, data_dir, EQUIPMENT),
        read_table(spark, data_dir, EQUIPMENT_UPDATES),
        output_folder(spark, "equipment_merge", data_dir, output_dir),
    )


def equipment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each item with its validity period, for point-in-time reporting."""
    return history.record_history(
        read_table(spark, data_dir, EQUIPMENT),
        read_table(spark, data_dir, EQUIPMENT_UPDATES),
        output_folder(spark, "equipment_history", data_dir, output_dir),
    )


def incremental_risk_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply equipment changes to the risk table and return customers whose counts changed."""
    output_dir = output_folder(spark, "incremental_risk_refresh", data_dir, output_dir)
    table = RiskTable(Model.read(spark, data_dir), output_dir)
    return table.refresh(read_table(spark, data_dir, EQUIPMENT_UPDATES))


def assign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append uploads to the inspections table with consecutive surrogate keys."""
    return uploads.append_uploads(
        read_table(spark, data_dir, INSPECTIONS),
        read_table(spark, data_dir, INSPECTION_UPLOADS),
        output_folder(spark, "assign_keys", data_dir, output_dir),
    )


def post_uploads_to_equipment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Update the dates and status of newly inspected items and return the updated rows."""
    output_dir = output_folder(spark, "post_uploads_to_equipment", data_dir, output_dir)
    table = changes.get_or_create_equipment_table(
        read_table(spark, data_dir, EQUIPMENT), output_dir
    )
    return uploads.apply_uploads_to_equipment(
        table, read_table(spark, data_dir, INSPECTION_UPLOADS), as_of
    )

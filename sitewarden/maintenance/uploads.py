"""Ingest uploaded field reports as new inspections and update the inspected equipment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.maintenance.due_dates import with_due_status
from sitewarden.operators.ordering import next_free_key, add_row_numbers
from sitewarden.schema import INSPECTION_UPLOADS, INSPECTIONS, VISIT_COLUMNS
from sitewarden.sources.versioned import AppendTable, KeyedTable
from sitewarden.sources.workspace import materialize


def is_incomplete() -> Column:
    """Return a predicate matching uploads with a null item, technician, date or result."""
    return F.greatest(*[F.col(column).isNull() for column in VISIT_COLUMNS])


def with_defaults(uploads: DataFrame) -> DataFrame:
    """Fill nulls in columns that have a default in the inspections schema."""
    return uploads.fillna(
        {f.name: f.default for f in INSPECTIONS.fields if f.default is not None}
    )


def get_or_create_inspections_table(
    snapshot: DataFrame, output_dir: str
) -> AppendTable:
    """Return the inspections table in `output_dir`, seeding it from `snapshot` on first use.

    An additional `upload_id` column identifies each row's source upload, if any.
    """
    seed_df = snapshot.select(
        *INSPECTIONS.columns, F.lit(None).cast("long").alias("upload_id")
    )
    table = AppendTable(
        snapshot.sparkSession, f"{output_dir}/{INSPECTIONS.name}", seed_df.schema
    )
    table.seed(seed_df)
    return table


def append_uploads(
    snapshot: DataFrame, uploads: DataFrame, output_dir: str
) -> DataFrame:
    """Append complete uploads with consecutive new IDs, assigned in `recorded_at` order.

    Incomplete uploads are quarantined in `refused_uploads` and do not consume an ID. Uploads
    already in either table are skipped. Returns this batch's rows from the inspections table.
    """
    inspections = get_or_create_inspections_table(snapshot, output_dir)
    quarantine = AppendTable(
        snapshot.sparkSession,
        f"{output_dir}/refused_uploads",
        INSPECTION_UPLOADS.schema,
    )
    batch = materialize(uploads.distinct())
    quarantine.append(
        batch.where(is_incomplete()).join(quarantine.read(), "upload_id", "left_anti")
    )

    existing = inspections.read()
    ingested = existing.where(F.col("upload_id").isNotNull()).join(
        batch, "upload_id", "left_semi"
    )
    pending = with_defaults(batch.where(~is_incomplete())).join(
        ingested, "upload_id", "left_anti"
    )
    first_id = next_free_key(existing, "inspection_id")
    numbered = add_row_numbers(
        pending, "inspection_id", ["recorded_at", "upload_id"], start=first_id
    )
    batch_inspections = ingested.unionByName(inspections.append(numbered))
    return batch_inspections.select(
        "inspection_id", "upload_id", *INSPECTIONS.columns[1:]
    )


def apply_uploads_to_equipment(
    equipment: KeyedTable, uploads: DataFrame, as_of: date
) -> DataFrame:
    """Update the last inspection date, due date and status of items with a newer inspection.

    Uploads dated after `as_of` are ignored. Returns the updated items.
    """
    latest_inspections = (
        uploads.where(F.col("inspection_date") <= as_of)
        .groupBy("equipment_id")
        .agg(F.max("inspection_date").alias("reported"))
    )
    stored_date = F.col("last_inspection_date")
    inspected = (
        equipment.read()
        .join(latest_inspections, "equipment_id")
        .where(stored_date.isNull() | (F.col("reported") > stored_date))
        .withColumn("last_inspection_date", F.col("reported"))
        .withColumn("previous_status", F.col("status"))
    )
    updated = materialize(with_due_status(inspected, as_of))
    equipment.upsert(updated)
    return updated.select(
        "equipment_id",
        "last_inspection_date",
        "next_due_date",
        "status",
        "previous_status",
    )

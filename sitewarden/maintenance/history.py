"""Maintain equipment history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.maintenance.changes import CHANGE_ORDER, is_delete
from sitewarden.operators.ordering import SLICE_POSITION, SLICE_ID, assign_range_slices
from sitewarden.schema import EQUIPMENT_UPDATES
from sitewarden.sources.parquet import write_result
from sitewarden.sources.versioned import AppendTable

TRACKED_COLUMNS = ("site_id", "next_due_date", "status")


def record_history(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Append new changes to `change_log` and rebuild `equipment_history` from it.

    The log allows late-arriving changes to be inserted between versions written by earlier runs.
    """
    log = AppendTable(
        snapshot.sparkSession, f"{output_dir}/change_log", EQUIPMENT_UPDATES.schema
    )
    log.append(updates.distinct().join(log.read(), "update_id", "left_anti"))
    return write_result(
        build_item_versions(snapshot, log.read()), output_dir, "equipment_history"
    )


def build_item_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD2 versions from the initial `snapshot` and subsequent, deduplicated `changes`.

    Each version is closed by the item's next change. A delete does not open a new version.
    """
    first_changes = changes.groupBy("equipment_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = snapshot.join(first_changes, "equipment_id", "left").select(
        "equipment_id",
        F.lit(1).alias("version_no"),
        *TRACKED_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
    )
    return initial_versions.unionByName(_build_change_versions(snapshot, changes))


def _build_change_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build numbered versions by range slice, so a hot key is spread across multiple tasks."""
    order = ["equipment_id", *CHANGE_ORDER]
    changes = assign_range_slices(
        changes.select(*order, "change_type", *TRACKED_COLUMNS), order
    )
    slice_keys = ["equipment_id", SLICE_ID]

    slice_stats = changes.groupBy(*slice_keys).agg(
        F.count_if(~is_delete()).alias("versions"),
        F.min("changed_at").alias("starts_at"),
    )
    initial_counts = snapshot.select("equipment_id", F.lit(1).alias("original"))
    item_window = Window.partitionBy("equipment_id").orderBy(SLICE_ID)
    offset = (
        F.coalesce("original", F.lit(0))
        + F.sum("versions").over(item_window)
        - F.col("versions")
    )
    slice_boundaries = slice_stats.join(initial_counts, "equipment_id", "left").select(
        *slice_keys,
        offset.alias("earlier_versions"),
        F.lead("starts_at").over(item_window).alias("next_piece_at"),
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy(SLICE_POSITION)
    version_no = F.col("earlier_versions") + F.count_if(~is_delete()).over(slice_window)
    versions = changes.join(slice_boundaries, slice_keys).withColumns(
        {
            "version_no": version_no.cast("int"),
            "valid_from": F.col("changed_at"),
            "valid_to": F.coalesce(
                F.lead("changed_at").over(slice_window), "next_piece_at"
            ),
        }
    )
    return versions.where(~is_delete()).select(
        "equipment_id", "version_no", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )

"""Apply the equipment change data capture (CDC) feed of inserts, updates and deletes.

Each change contains the full row, so only the latest change per item matters. Changes may be
duplicated, late or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.operators.frames import union_by_name
from sitewarden.schema import EQUIPMENT, EQUIPMENT_UPDATES
from sitewarden.sources.versioned import DELETED, KeyedTable
from sitewarden.sources.workspace import materialize

# Sort columns that put an item's changes in chronological order.
CHANGE_ORDER = ("changed_at", "update_id")


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per item, using an aggregate so hot keys are reduced map-side."""
    latest_change = F.max_by(
        F.struct(*EQUIPMENT_UPDATES.columns), F.struct(*CHANGE_ORDER)
    )
    return (
        updates.groupBy("equipment_id")
        .agg(latest_change.alias("latest"))
        .select("latest.*")
    )


def apply_changes(equipment: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `equipment` with each item's latest insert, update or delete applied."""
    latest_changes = get_latest_changes(updates)
    unchanged = equipment.join(latest_changes, EQUIPMENT.key, "left_anti")
    return unchanged.unionByName(
        latest_changes.where(~is_delete()).select(EQUIPMENT.columns)
    )


def get_or_create_equipment_table(snapshot: DataFrame, output_dir: str) -> KeyedTable:
    """Return the equipment table in `output_dir`, seeding it from `snapshot` on first use."""
    path = f"{output_dir}/{EQUIPMENT.name}"
    table = KeyedTable(snapshot.sparkSession, path, EQUIPMENT.schema, [EQUIPMENT.key])
    table.seed(snapshot)
    return table


def merge_changes(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Atomically merge the change feed into the working equipment table and return its rows.

    Changes superseded by a previous batch are skipped. The ledger is written last, so a retry
    after a failure simply reapplies the same changes.
    """
    equipment = get_or_create_equipment_table(snapshot, output_dir)
    ledger = ChangeLedger(snapshot, f"{output_dir}/merged_changes")
    new_changes = materialize(ledger.news(updates))
    equipment.upsert(new_changes.withColumn(DELETED, is_delete()))
    ledger.record(new_changes)
    return equipment.read()


class ChangeLedger:
    """Tracks the latest change applied to each item of `snapshot`, including deletes."""

    def __init__(self, snapshot: DataFrame, path: str):
        self._stored = snapshot
        self._applied = KeyedTable(
            snapshot.sparkSession, path, EQUIPMENT_UPDATES.schema, [EQUIPMENT.key]
        )

    def next_version(self) -> int:
        return self._applied.next_version()

    def news(self, updates: DataFrame) -> DataFrame:
        """Return the latest change per item, excluding those already recorded or superseded."""
        key = F.col(EQUIPMENT.key)
        order = F.struct(*CHANGE_ORDER)
        applied = self._applied.read().select(
            key.alias("known_item"), order.alias("known_order")
        )
        is_stale = (key == F.col("known_item")) & (order <= F.col("known_order"))
        return get_latest_changes(updates).join(applied, is_stale, "left_anti")

    def record(self, new_changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert changes as `version` (by default the next one) and return that version's rows."""
        return self._applied.upsert(new_changes, version)

    def corrections(self, updates: DataFrame, version: int) -> DataFrame:
        """Record new changes as `version` and return signed deltas for incremental aggregation.

        Each changed item yields its new row with `weight` 1 and its previous row with `weight` -1.
        Replaying the latest version returns the same rows.
        """
        key = EQUIPMENT.key
        applied = self._applied.read(before=version)
        new_changes = self.record(self.news(updates), version)
        previous_from_ledger = applied.join(new_changes, key, "left_semi")
        previous_from_snapshot = self._stored.join(new_changes, key, "left_semi").join(
            previous_from_ledger, key, "left_anti"
        )
        deltas = (
            (new_changes.where(~is_delete()), 1),
            (previous_from_ledger.where(~is_delete()), -1),
            (previous_from_snapshot, -1),
        )
        return union_by_name(
            df.select(*EQUIPMENT.columns, F.lit(weight).alias("weight"))
            for df, weight in deltas
        )

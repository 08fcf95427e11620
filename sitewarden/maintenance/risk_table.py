"""Incrementally refresh the materialized customer risk view from equipment changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.risk import reported_risk_score
from sitewarden.maintenance.changes import ChangeLedger
from sitewarden.model import Model
from sitewarden.operators.rollup import roll_up
from sitewarden.reports.views import customer_risk_score
from sitewarden.schema import SITES
from sitewarden.sources.versioned import KeyedTable
from sitewarden.tallies import ITEM_COUNT, OVERDUE_COUNT


class RiskTable:
    """The risk view of `model`, materialized once in `output_dir` and refreshed incrementally."""

    def __init__(self, model: Model, output_dir: str):
        view = customer_risk_score(model)
        self._model = model
        self._ledger = ChangeLedger(model.equipment, f"{output_dir}/applied_changes")
        self._scores = KeyedTable(
            model.spark,
            f"{output_dir}/customer_risk_score",
            view.schema,
            ["customer_id"],
        )
        self._scores.seed(view)

    def read(self) -> DataFrame:
        return self._scores.read()

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert customers whose counts changed and return them with their old and new scores.

        Only changed items are aggregated. Previously applied changes are skipped.
        """
        start_version = self._scores.next_version()
        if self._ledger.next_version() > start_version:
            # Recover from a run that wrote the ledger but failed before updating the scores.
            self._advance(updates.limit(0))
        self._advance(updates)

        counts = F.struct("total_equipment", "overdue_equipment")
        old_scores = self._scores.read(before=start_version).select(
            "customer_id",
            counts.alias("old_counts"),
            F.col("risk_score").alias("old_risk_score"),
        )
        changed = (
            self.read()
            .join(old_scores, "customer_id")
            .where(counts != F.col("old_counts"))
        )
        return changed.select(
            "customer_id",
            "total_equipment",
            "overdue_equipment",
            "old_risk_score",
            F.col("risk_score").alias("new_risk_score"),
        )

    def _advance(self, updates: DataFrame) -> None:
        version = self._scores.next_version()
        deltas = roll_up(
            self._model.replace(equipment=self._ledger.corrections(updates, version)),
            [
                ITEM_COUNT.weighted("weight").alias("more_items"),
                OVERDUE_COUNT.weighted("weight").alias("more_overdue"),
            ],
            by=[SITES["customer_id"]],
        ).where((F.col("more_items") != 0) | (F.col("more_overdue") != 0))
        new_counts = {
            "total_equipment": F.col("total_equipment") + F.col("more_items"),
            "overdue_equipment": F.col("overdue_equipment") + F.col("more_overdue"),
        }
        updated = self.read().join(deltas, "customer_id").withColumns(new_counts)
        score = reported_risk_score(
            "overdue_equipment", "total_equipment", "incident_count"
        )
        self._scores.upsert(updated.withColumn("risk_score", score), version)

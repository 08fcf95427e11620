"""Incremental reports. Each micro-batch is pre-aggregated and only affected rows are upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import is_failure
from sitewarden.maintenance.changes import ChangeLedger
from sitewarden.model import Model
from sitewarden.operators.rollup import roll_up
from sitewarden.reports import views
from sitewarden.schema import CUSTOMERS, EQUIPMENT, INSPECTIONS
from sitewarden.sources.versioned import DELETED, KeyedTable
from sitewarden.streaming.base import StreamJob, running_totals
from sitewarden.tallies import (
    COMPLIANT_COUNT,
    FAILURE_COUNT,
    INSPECTION_COUNT,
    ITEM_COUNT,
    OVERDUE_COUNT,
)


class LiveCompliance(StreamJob):
    """Maintains the compliance view of `model` from a stream of equipment changes."""

    materializes_batch = False

    def __init__(self, updates: DataFrame, model: Model, output_dir: str):
        super().__init__(updates, output_dir)
        view = views.compliance_by_region(model)
        self._model = model
        self._ledger = ChangeLedger(model.equipment, f"{output_dir}/applied_changes")
        self.report = KeyedTable(
            self.spark,
            f"{output_dir}/compliance_by_region",
            view.schema,
            ["region", "industry"],
        )
        self.report.seed(view)

    def apply(self, batch: DataFrame, version: int) -> None:
        deltas = roll_up(
            self._model.replace(equipment=self._ledger.corrections(batch, version)),
            [
                measure.weighted("weight")
                for measure in (ITEM_COUNT, COMPLIANT_COUNT, OVERDUE_COUNT)
            ],
            by=[CUSTOMERS["region"], CUSTOMERS["industry"]],
        )
        is_empty = (F.col("total_equipment") == 0).alias(DELETED)
        totals = running_totals(self.report, deltas, version)
        self.report.upsert(
            totals.select("*", views.compliance_pct(), is_empty), version
        )

    def result(self) -> DataFrame:
        return self.report.read()


class LiveTechnicianPerformance(StreamJob):
    """Maintains per-technician performance metrics from a stream of inspections."""

    output_mode = "update"

    def __init__(self, inspections: DataFrame, model: Model, output_dir: str):
        totals = inspections.groupBy("technician_id").agg(
            F.count("*").alias("inspections_completed"),
            F.count_if(is_failure()).alias("failed_inspections"),
            F.sum("deficiencies_found").alias("total_deficiencies_found"),
            F.max("inspection_date").alias("last_inspection_date"),
        )
        metrics = totals.select(
            *totals.columns[:-1],
            views.avg_deficiencies_per_inspection(),
            "last_inspection_date",
        )
        super().__init__(metrics, output_dir)
        self._model = model
        self.report = KeyedTable(
            self.spark,
            f"{output_dir}/technician_performance",
            metrics.schema,
            ["technician_id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        matched = batch.join(
            self._model.technicians.select("technician_id"), "technician_id"
        )
        self.report.upsert(matched, version)

    def result(self) -> DataFrame:
        return self.report.read()


class LiveIncidentTrends(StreamJob):
    """Maintains the incident trend view. Late incidents count toward the month they occurred in."""

    materializes_batch = False

    def __init__(self, incidents: DataFrame, model: Model, output_dir: str):
        super().__init__(
            incidents.select("site_id", "incident_date", "severity"), output_dir
        )
        self._model = model
        self.report = KeyedTable(
            self.spark,
            f"{output_dir}/incident_trends",
            "incident_month string, industry string, severity string, incident_count long",
            ["incident_month", "industry", "severity"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        increments = views.incident_trends(self._model.replace(incidents=batch))
        self.report.upsert(running_totals(self.report, increments, version), version)

    def result(self) -> DataFrame:
        return self.report.read()


class LiveFailRates(StreamJob):
    """Maintains the fail rate per equipment type over windows of `days` days that slide daily."""

    materializes_batch = False

    def __init__(
        self, inspections: DataFrame, model: Model, output_dir: str, days: int = 7
    ):
        results = inspections.select("equipment_id", "inspection_date", "result")
        super().__init__(results, output_dir)
        self._model, self._days = model, days
        self.report = KeyedTable(
            self.spark,
            f"{output_dir}/fail_rate_windows",
            "window_start date, equipment_type string, inspection_count long, "
            "failed_inspections long, fail_rate double",
            ["window_start", "equipment_type"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Pre-aggregate so that daily totals, rather than raw inspections, are exploded per window.
        daily = roll_up(
            self._model.replace(inspections=batch),
            [INSPECTION_COUNT, FAILURE_COUNT],
            by=[INSPECTIONS["inspection_date"], EQUIPMENT["equipment_type"]],
        )
        window_starts = F.array(
            *[F.date_sub("inspection_date", offset) for offset in range(self._days)]
        )
        increments = daily.withColumn("window_start", F.explode(window_starts)).drop(
            "inspection_date"
        )
        fail_rate = F.col("failed_inspections") / F.col("inspection_count")
        totals = running_totals(self.report, increments, version)
        self.report.upsert(totals.withColumn("fail_rate", fail_rate), version)

    def result(self) -> DataFrame:
        return self.report.read()

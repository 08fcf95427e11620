"""Streaming alerts: duplicate reports, risk threshold breaches and incidents after failures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import is_failure
from sitewarden.functions.dates import days_between
from sitewarden.functions.risk import INCIDENT_POINTS, OVERDUE_POINTS, risk_score
from sitewarden.functions.text import is_blank
from sitewarden.model import Model
from sitewarden.operators.frames import union_by_name
from sitewarden.operators.groups import top_k_per_group
from sitewarden.operators.range_join import join_within_days
from sitewarden.operators.rollup import roll_up, with_totals
from sitewarden.operators.salting import salted_join
from sitewarden.schema import CUSTOMERS, SITES, VISIT_COLUMNS
from sitewarden.sources.versioned import AppendTable, KeyedTable
from sitewarden.streaming.base import StreamJob, date_range, deduplicate_stream
from sitewarden.tallies import INCIDENT_COUNT, ITEM_COUNT, OVERDUE_COUNT


class DuplicateAlerts(StreamJob):
    """Flags field reports of the same visit with different upload IDs, ignoring redeliveries."""

    output_mode = "update"

    def __init__(self, uploads: DataFrame, output_dir: str):
        duplicates = (
            deduplicate_stream(uploads.select("upload_id", *VISIT_COLUMNS), "upload_id")
            .groupBy(*VISIT_COLUMNS)
            .agg(
                F.min("upload_id").alias("lowest_upload_id"),
                F.count("*").alias("copies"),
            )
            .where(F.col("copies") > 1)
            .select("lowest_upload_id", *VISIT_COLUMNS, "copies")
        )
        super().__init__(duplicates, output_dir)
        self.alerts = KeyedTable(
            self.spark, f"{output_dir}/alerts", duplicates.schema, VISIT_COLUMNS
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.alerts.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class RiskAlerts(StreamJob):
    """Flags customers whose risk score reaches `threshold`, with the triggering incident.

    The number of incidents required depends on the customer's equipment and is at most half the
    threshold. Late data can change which incident is the trigger, so each customer's earliest
    incidents are retained up to that limit. The rest are only counted.
    """

    def __init__(
        self, incidents: DataFrame, model: Model, output_dir: str, threshold: int = 50
    ):
        super().__init__(
            incidents.select("incident_id", "site_id", "incident_date"), output_dir
        )
        self._model = model
        self._most_needed = math.ceil(threshold / INCIDENT_POINTS)
        monitored_customers = _incidents_to_threshold(model, threshold)
        self._watched = KeyedTable(
            self.spark,
            f"{output_dir}/watched",
            monitored_customers.schema,
            ["customer_id"],
        )
        self._watched.seed(monitored_customers)
        self._progress = KeyedTable(
            self.spark,
            f"{output_dir}/progress",
            "customer_id long, incident_count long, "
            "earliest array<struct<incident_date: date, incident_id: long>>",
            ["customer_id"],
        )
        self.alerts = KeyedTable(
            self.spark,
            f"{output_dir}/alerts",
            "customer_id long, incident_id long, crossed_on date, risk_score double",
            ["customer_id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        progress = self._progress.upsert(self._progress_after(batch, version), version)
        triggering_incident = F.element_at("earliest", F.col("incidents_needed"))
        score = risk_score("overdue_count", "total_equipment", "incident_count")
        alerts = (
            progress.join(self._watched.read(), "customer_id")
            .where(F.col("incident_count") >= F.col("incidents_needed"))
            .select(
                "customer_id",
                triggering_incident["incident_id"].alias("incident_id"),
                triggering_incident["incident_date"].alias("crossed_on"),
                score.alias("risk_score"),
            )
        )
        self.alerts.upsert(alerts, version)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _progress_after(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the running count and earliest incidents for each customer in the batch."""
        sort_columns = ["incident_date", "incident_id"]
        model = self._model.replace(incidents=batch)
        batch_counts = roll_up(model, [INCIDENT_COUNT], by=[SITES["customer_id"]])
        previous = self._progress.read(before=version).join(
            batch_counts, "customer_id", "left_semi"
        )
        counts = (
            union_by_name([batch_counts, previous])
            .groupBy("customer_id")
            .agg(F.sum("incident_count").alias("incident_count"))
        )
        per_site = top_k_per_group(
            batch, ["site_id"], sort_columns, self._most_needed, rank="nth"
        )
        candidates = per_site.join(model.sites, "site_id").select(
            "customer_id", *sort_columns
        )
        candidates = candidates.unionByName(
            previous.select("customer_id", F.inline("earliest"))
        )
        earliest = (
            top_k_per_group(
                candidates, ["customer_id"], sort_columns, self._most_needed, rank="nth"
            )
            .groupBy("customer_id")
            .agg(
                F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("earliest")
            )
        )
        return counts.join(earliest, "customer_id")


def _incidents_to_threshold(model: Model, threshold: int) -> DataFrame:
    """Compute `incidents_needed` for customers below `threshold` that have a name and equipment."""
    filtered_model = model.where(CUSTOMERS, ~is_blank("customer_name"))
    item_count = F.col("total_equipment")
    # Scale points by the item count so that the comparison uses integer arithmetic.
    shortfall = threshold * item_count - OVERDUE_POINTS * F.col("overdue_count")
    incidents_needed = F.ceil(
        F.try_divide(shortfall, INCIDENT_POINTS * item_count)
    ).cast("int")
    return (
        with_totals(filtered_model, CUSTOMERS, [ITEM_COUNT, OVERDUE_COUNT])
        .where(shortfall > 0)
        .select(
            "customer_id",
            item_count,
            "overdue_count",
            incidents_needed.alias("incidents_needed"),
        )
    )


class IncidentsAfterFailures(StreamJob):
    """Joins each incident to the failed inspections at its site up to `days` days earlier.

    Either side may arrive first, so both are persisted. Each batch joins new incidents to all
    failures and new failures to previously stored incidents, producing every pair exactly once.
    """

    def __init__(
        self,
        incidents: DataFrame,
        inspections: DataFrame,
        model: Model,
        output_dir: str,
        days: int = 30,
    ):
        incidents = incidents.select("incident_id", "site_id", "incident_date")
        failures = inspections.where(is_failure()).select(
            "inspection_id", "equipment_id", "inspection_date"
        )
        super().__init__(union_by_name([incidents, failures]), output_dir)
        self._model, self._days = model, days
        self._incidents = AppendTable(
            self.spark, f"{output_dir}/incidents", incidents.schema
        )
        self._failures = AppendTable(
            self.spark,
            f"{output_dir}/failures",
            "inspection_id long, equipment_id long, site_id long, inspection_date date",
        )
        self.matches = AppendTable(
            self.spark,
            f"{output_dir}/matches",
            "incident_id long, inspection_id long, site_id long, equipment_id long, "
            "days_between long",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        equipment_sites = self._model.equipment.select(
            "equipment_id", "site_id"
        ).dropna()
        batch_failures = batch.select(
            "inspection_id", "equipment_id", "inspection_date"
        ).dropna()
        failures_with_site = salted_join(
            batch_failures, equipment_sites, ["equipment_id"]
        )
        new_failures = self._failures.append(failures_with_site, version)
        new_incidents = self._incidents.append(
            batch.dropna(subset="incident_id"), version
        )

        date_bounds = date_range(
            batch, F.coalesce("incident_date", "inspection_date"), self._days
        )
        all_failures = self._failures.read(before=version + 1)
        previous_incidents = self._incidents.read(before=version)
        join_inputs = (
            (
                all_failures.where(F.col("inspection_date").between(*date_bounds)),
                new_incidents,
            ),
            (
                new_failures,
                previous_incidents.where(F.col("incident_date").between(*date_bounds)),
            ),
        )
        pairs = union_by_name(
            join_within_days(
                left, right, "site_id", "inspection_date", "incident_date", self._days
            )
            for left, right in join_inputs
        )
        gap_days = days_between("inspection_date", "incident_date")
        self.matches.append(pairs.withColumn("days_between", gap_days), version)

    def result(self) -> DataFrame:
        return self.matches.read()

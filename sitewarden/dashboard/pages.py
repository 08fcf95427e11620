"""Datasets for the compliance, technician and risk pages.

Each takes `filters`, the page's slicer selections. Results are also precomputed for the industry
slicer: rows with an industry belong to that selection, and rows with a null industry belong to the
unsliced page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.dashboard import measures
from sitewarden.functions.dates import month_label
from sitewarden.functions.risk import risk_sort_keys
from sitewarden.model import Filters, Model
from sitewarden.operators.frames import union_by_name
from sitewarden.operators.groups import top_k
from sitewarden.operators.relationships import slice_model
from sitewarden.operators.rollup import roll_up, with_totals
from sitewarden.reports.rankings import TOP_N
from sitewarden.schema import CUSTOMERS, INCIDENTS, TECHNICIANS, Attribute
from sitewarden.tallies import INCIDENT_COUNT


def industry_slicer(industries: Sequence[str]) -> Filters:
    """Build the filter for the selected industries. An empty selection applies no filter."""
    return {CUSTOMERS: F.col("industry").isin(list(industries))} if industries else {}


def compliance_kpis(model: Model, filters: Filters | None = None) -> DataFrame:
    """Return one row with the compliance rate and overdue count for the KPI cards."""
    card_measures = [measures.COMPLIANCE_RATE, measures.OVERDUE_COUNT]
    return measures.evaluate(model, card_measures, filters=filters)


def compliance_status_by_region(
    model: Model, filters: Filters | None = None
) -> DataFrame:
    """Count compliant and overdue items per customer region for the stacked bar chart."""
    bar_measures = [measures.COMPLIANT_COUNT, measures.OVERDUE_COUNT]
    return measures.evaluate(
        model, bar_measures, by=[CUSTOMERS["region"]], filters=filters
    )


def compliance_overview(model: Model, filters: Filters | None = None) -> DataFrame:
    """Return the KPI card and bar chart data together, overall and per industry."""
    page_measures = [
        measures.COMPLIANT_COUNT,
        measures.OVERDUE_COUNT,
        measures.COMPLIANCE_RATE,
    ]
    measures_df = measures.evaluate(
        model,
        page_measures,
        by=[CUSTOMERS["industry"], CUSTOMERS["region"]],
        filters=filters,
        grains={
            "sliced bar": ["industry", "region"],
            "sliced cards": ["industry"],
            "unsliced bar": ["region"],
            "unsliced cards": [],
        },
    )
    visual = F.substring_index("grain", " ", -1).alias("visual")
    visuals_df = _drop_unmatched_slice(measures_df).select(visual, "*").drop("grain")
    # Add a placeholder row so the unsliced cards appear even when there are no items.
    placeholder_df = model.spark.range(1, numPartitions=1).select(
        F.lit("cards").alias("visual")
    )
    grouped = union_by_name([visuals_df, placeholder_df]).groupBy(
        "visual", "industry", "region"
    )
    return grouped.agg(
        *[F.max(measure.name).alias(measure.name) for measure in page_measures]
    )


def technician_workload(model: Model, filters: Filters | None = None) -> DataFrame:
    """Return each technician's inspection count and average deficiencies per inspection.

    Inspections with a missing or unknown technician are grouped under a null id and name.
    """
    measures_df = measures.evaluate(
        model,
        [measures.INSPECTIONS_COMPLETED, measures.AVG_DEFICIENCIES],
        by=[
            CUSTOMERS["industry"],
            TECHNICIANS["technician_id"],
            TECHNICIANS["full_name"],
        ],
        filters=filters,
        grains={
            "sliced": ["industry", "technician_id", "full_name"],
            "unsliced": ["technician_id", "full_name"],
        },
    )
    return _drop_unmatched_slice(measures_df).drop("grain")


def _drop_unmatched_slice(df: DataFrame) -> DataFrame:
    """Drop the null-industry slice. Rows with no matching customer count only when unsliced."""
    return df.where(
        F.col("grain").startswith("unsliced") | F.col("industry").isNotNull()
    )


def get_top_technician_ids(
    model: Model, k: int = TOP_N, filters: Filters | None = None
) -> list[int]:
    """Return the ids of the top `k` known technicians by inspection count; lower ids win ties."""
    counts_df = (
        slice_model(model, filters or {}).inspections.groupBy("technician_id").count()
    )
    matched_df = counts_df.join(model.technicians, "technician_id", "left_semi")
    return [
        row[0]
        for row in matched_df.orderBy(F.desc("count"), "technician_id")
        .limit(k)
        .collect()
    ]


def technician_drillthrough(
    model: Model, technician_ids: Sequence[int], filters: Filters | None = None
) -> DataFrame:
    """Return the inspection records of the selected technicians.

    The id filter is pushed down to both scans and bounds the size of the broadcast table.
    """
    model = slice_model(model, filters or {})
    is_selected = F.col("technician_id").isin(list(technician_ids))
    names_df = model.technicians.where(is_selected).select("technician_id", "full_name")
    records_df = model.inspections.where(is_selected).join(
        F.broadcast(names_df), "technician_id"
    )
    return records_df.select(
        "inspection_id",
        "technician_id",
        "full_name",
        "equipment_id",
        "inspection_date",
        "result",
        "deficiencies_found",
        "notes",
    )


def incidents_by_month_severity(
    model: Model, filters: Filters | None = None
) -> DataFrame:
    """Count incidents by month and severity for the trend line, including unknown sites."""
    month = Attribute(INCIDENTS, "incident_month", month_label("incident_date"))
    return roll_up(
        model, [INCIDENT_COUNT], [month, INCIDENTS["severity"]], filters=filters
    )


def top_risk_accounts(
    model: Model, k: int = TOP_N, filters: Filters | None = None
) -> DataFrame:
    """Rank the top `k` customers by risk score, including customers with blank names."""
    risk_measure = measures.RISK_SCORE
    sort_keys = [
        *risk_sort_keys("overdue_count", "total_equipment", "incident_count"),
        "customer_id",
    ]
    at_risk_df = (
        with_totals(slice_model(model, filters or {}), CUSTOMERS, risk_measure.tallies)
        .withColumn(risk_measure.name, risk_measure.formula())
        .dropna(subset=risk_measure.name)
    )
    ranked_df = top_k(at_risk_df, sort_keys, k, rank="risk_rank")
    return ranked_df.select(
        "risk_rank", "customer_id", "customer_name", risk_measure.name
    )

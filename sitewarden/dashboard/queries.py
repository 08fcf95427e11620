"""Dashboard entry points. Each reads the stored tables from `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.dashboard import measures, pages, publication
from sitewarden.functions.compliance import days_overdue
from sitewarden.functions.dates import REPORT_DATE
from sitewarden.model import Model
from sitewarden.operators import relationships
from sitewarden.operators.frames import union_with_label
from sitewarden.schema import (
    CUSTOMERS,
    EQUIPMENT,
    INSPECTIONS,
    SITES,
    TABLES,
    TECHNICIANS,
)
from sitewarden.sources.workspace import output_folder


def compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compliance rate over the cube of province, contract type and equipment type."""
    by = [SITES["province"], CUSTOMERS["contract_type"], EQUIPMENT["equipment_type"]]
    grains = {
        "+".join(grain) or "total": grain
        for size in range(len(by), -1, -1)
        for grain in combinations([attribute.name for attribute in by], size)
    }
    model = Model.read(spark, data_dir)
    return measures.evaluate(model, [measures.COMPLIANCE_RATE], by, grains=grains)


def overdue_equipment_count(
    spark: SparkSession,
    data_dir: str,
    contract_types: Sequence[str] = ("Annual", "Multi-Year"),
) -> DataFrame:
    """Count overdue items by province and type for customers with the given contract types."""
    return measures.evaluate(
        Model.read(spark, data_dir),
        [measures.OVERDUE_COUNT],
        by=[SITES["province"], EQUIPMENT["equipment_type"]],
        filters={CUSTOMERS: F.col("contract_type").isin(list(contract_types))},
    )


def avg_deficiencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average deficiencies per inspection by technician region, customer region, both and overall."""
    return measures.evaluate(
        Model.read(spark, data_dir),
        [measures.AVG_DEFICIENCIES],
        by=[
            TECHNICIANS["region"].alias("technician_region"),
            CUSTOMERS["region"].alias("customer_region"),
        ],
        grains={
            "both": ["technician_region", "customer_region"],
            "technician": ["technician_region"],
            "customer": ["customer_region"],
            "total": [],
        },
    )


def incident_rate_per_100_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per 100 sites by industry and province, by industry, and overall."""
    return measures.evaluate(
        Model.read(spark, data_dir),
        [measures.INCIDENT_RATE],
        by=[CUSTOMERS["industry"], SITES["province"]],
        grains={
            "industry+province": ["industry", "province"],
            "industry": ["industry"],
            "total": [],
        },
    )


def risk_score_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score per site, customer and region, and overall."""
    return measures.evaluate(
        Model.read(spark, data_dir),
        [measures.RISK_SCORE],
        by=[CUSTOMERS["region"], CUSTOMERS["customer_id"], SITES["site_id"]],
        grains={
            "site": ["region", "customer_id", "site_id"],
            "customer": ["region", "customer_id"],
            "region": ["region"],
            "total": [],
        },
    )


def equipment_days_overdue(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return all equipment with a `days_overdue` column, which is 0 unless marked overdue."""
    return Model.read(spark, data_dir).equipment.withColumn(
        "days_overdue", days_overdue(as_of)
    )


def compliance_kpis(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Return the compliance page's KPI card data, optionally filtered by industry."""
    return pages.compliance_kpis(
        Model.read(spark, data_dir), pages.industry_slicer(industries)
    )


def compliance_status_by_region(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Return the compliance page's bar chart data, optionally filtered by industry."""
    filters = pages.industry_slicer(industries)
    return pages.compliance_status_by_region(Model.read(spark, data_dir), filters)


def measures_by_status(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = ()
) -> DataFrame:
    """Compute the compliance, overdue and risk measures per region, by status and overall.

    A measure's own status predicate overrides the slicer's, so the overdue count is the same in
    every row of a region, and a row's compliance rate can exceed 1.
    """
    page_measures = [
        measures.OVERDUE_COUNT,
        measures.COMPLIANCE_RATE,
        measures.RISK_SCORE,
    ]
    measures_df = measures.evaluate(
        Model.read(spark, data_dir),
        [measures.ITEM_COUNT, *page_measures],
        by=[CUSTOMERS["region"], EQUIPMENT["status"]],
        grains={"sliced": ["region", "status"], "unsliced": ["region"]},
        statuses=statuses,
    )
    return measures_df.dropna(subset="item_count").drop("grain")


def compliance_overview(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Return the compliance page's KPI cards and regional bar chart, overall and per industry."""
    return pages.compliance_overview(
        Model.read(spark, data_dir), pages.industry_slicer(industries)
    )


def technician_workload(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Return the technician page's inspection and deficiency measures, overall and per industry."""
    return pages.technician_workload(
        Model.read(spark, data_dir), pages.industry_slicer(industries)
    )


def technician_drillthrough(
    spark: SparkSession,
    data_dir: str,
    technician_ids: Sequence[int] = (),
    industries: Sequence[str] = (),
) -> DataFrame:
    """Return inspection records for the given technicians (default: top ten by inspections)."""
    model = Model.read(spark, data_dir)
    filters = pages.industry_slicer(industries)
    selected_ids = technician_ids or pages.get_top_technician_ids(
        model, filters=filters
    )
    return pages.technician_drillthrough(model, selected_ids, filters)


def incidents_by_month_severity(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Count incidents by month and severity for the risk page's trend line."""
    filters = pages.industry_slicer(industries)
    return pages.incidents_by_month_severity(Model.read(spark, data_dir), filters)


def top_risk_accounts(
    spark: SparkSession, data_dir: str, industries: Sequence[str] = ()
) -> DataFrame:
    """Rank the top ten accounts by risk score for the risk page's table."""
    filters = pages.industry_slicer(industries)
    return pages.top_risk_accounts(Model.read(spark, data_dir), filters=filters)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    industries: Sequence[str] = ("Hospitals", "Schools"),
    technician_ids: Sequence[int] = (),
) -> DataFrame:
    """Publish all three pages' datasets for the given industries and return the plotted values.

    If `industries` is empty, no filter is applied. If `technician_ids` is empty, the drill-through
    uses the technician with the most inspections.
    """
    output_dir = output_folder(spark, "publish_dashboard", data_dir, output_dir)
    model = Model.read(spark, data_dir)
    filters = pages.industry_slicer(industries)
    datasets = publication.publish(model, output_dir, filters, technician_ids)
    return publication.plotted_values(datasets)


def with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize inspections with their equipment, site, customer and technician attributes."""
    attributes = [
        EQUIPMENT["equipment_type"],
        SITES["site_name"],
        SITES["province"],
        CUSTOMERS["customer_name"],
        CUSTOMERS["industry"],
        CUSTOMERS["region"].alias("customer_region"),
        TECHNICIANS["full_name"].alias("technician_name"),
        TECHNICIANS["region"].alias("technician_region"),
    ]
    wide_df = relationships.with_dimensions(
        Model.read(spark, data_dir), INSPECTIONS, attributes
    )
    return wide_df.drop("equipment_id", "technician_id", "notes")


def slice_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    industries: Sequence[str] = ("Hospitals", "Schools"),
) -> DataFrame:
    """Apply the industry slicer, write all seven tables and return the keys of the written rows."""
    filters = pages.industry_slicer(industries)
    sliced_model = relationships.slice_model(Model.read(spark, data_dir), filters)
    written_model = sliced_model.write(
        output_folder(spark, "slice_model", data_dir, output_dir)
    )
    keys_by_table = {
        t.name: written_model[t].select(F.col(t.key).alias("row_id")) for t in TABLES
    }
    return union_with_label("table_name", keys_by_table)

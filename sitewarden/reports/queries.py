"""Entry points for the reports. Each reads the stored tables from `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.dates import REPORT_DATE
from sitewarden.model import Model
from sitewarden.reports import durable, rankings, views
from sitewarden.sources.workspace import output_folder

_INDUSTRY_SUMMARY_SQL = """
SELECT industry,
       sum(items) AS total_equipment,
       sum(overdue) AS overdue_count,
       sum(incidents) AS incident_count,
       sum(sessions) AS sessions_delivered,
       sum(scored) AS scored_customers
FROM (
    SELECT industry, total_equipment, overdue_count, 0, 0, 0 FROM vw_compliance_by_region
    UNION ALL SELECT industry, 0, 0, incident_count, 0, 0 FROM vw_incident_trends
    UNION ALL SELECT industry, 0, 0, 0, sessions_delivered, 0 FROM vw_training_summary
    UNION ALL SELECT industry, 0, 0, 0, 0, 1 FROM vw_customer_risk_score
) AS figures (industry, items, overdue, incidents, sessions, scored)
GROUP BY industry
"""


def compliance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment compliance by customer region and industry."""
    return views.compliance_by_region(Model.read(spark, data_dir))


def overdue_equipment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the field teams' work list: overdue equipment with site, customer and days overdue."""
    return views.overdue_equipment(Model.read(spark, data_dir), as_of)


def technician_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspection, failure and deficiency counts per technician."""
    return views.technician_performance(Model.read(spark, data_dir))


def incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by month, customer industry and severity."""
    return views.incident_trends(Model.read(spark, data_dir))


def customer_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each named customer's risk from its overdue equipment ratio and its incidents."""
    return views.customer_risk_score(Model.read(spark, data_dir))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training sessions, attendees and mean pass rate by customer name and industry."""
    return views.training_summary(Model.read(spark, data_dir))


def top_overdue_equipment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten equipment items that have been overdue the longest."""
    return rankings.top_overdue_equipment(overdue_equipment(spark, data_dir, as_of))


def top_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten technicians with the most inspections."""
    return rankings.top_technicians(technician_performance(spark, data_dir))


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten named customers with the highest reported risk score."""
    return rankings.top_risk_customers(customer_risk_score(spark, data_dir))


def register_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Register the six `vw_*` views for SQL users and query them for totals per industry."""
    views.register_views(Model.read(spark, data_dir), as_of)
    return spark.sql(_INDUSTRY_SUMMARY_SQL)


def publish_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six view definitions to `output_dir` for later sessions and return them."""
    output_dir = output_folder(spark, "publish_views", data_dir, output_dir)
    durable.publish_views(spark, data_dir, output_dir)
    return durable.read_view_definitions(spark, output_dir)


def query_views(
    spark: SparkSession, views_dir: str, sql: str, as_of: date | None = None
) -> DataFrame:
    """Run SQL against the `vw_*` views published in `views_dir`. `as_of` defaults to today."""
    durable.load_views(spark, views_dir, as_of)
    return spark.sql(sql)

"""Analytics entry points. Each reads its input tables from `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.analytics import (
    accounts,
    backlog,
    backtest,
    notes,
    reliability,
    timeline,
    training,
    trends,
)
from sitewarden.functions.dates import PERIOD_START, REPORT_DATE
from sitewarden.model import Model


def overdue_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count overdue items in each aging bucket, by region and equipment type."""
    return backlog.overdue_aging(Model.read(spark, data_dir), as_of)


def approx_overdue_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate p50, p90 and p99 days overdue by region and industry."""
    return backlog.compute_overdue_quantiles(Model.read(spark, data_dir), as_of)


def missed_items(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find overdue items that were not inspected during a site visit."""
    return backlog.missed_items(Model.read(spark, data_dir), as_of)


def upcoming_due_workload(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the coming year's workload per technician, by region and month."""
    return backlog.upcoming_due_workload(Model.read(spark, data_dir), as_of)


def overdue_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign overdue sites to each region's technicians, balancing workloads."""
    return backlog.assign_overdue_sites(Model.read(spark, data_dir))


def inspection_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure adherence to the 365-day inspection cycle, by contract type and equipment type."""
    return reliability.inspection_intervals(Model.read(spark, data_dir))


def failure_episodes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Track each failed item until its next passing inspection or the report date."""
    return reliability.failure_episodes(Model.read(spark, data_dir).inspections, as_of)


def failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival probability per equipment type, by days since first inspection."""
    return reliability.failure_survival(Model.read(spark, data_dir))


def approx_inspection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items and sites inspected per month and province, with subtotals."""
    return reliability.estimate_inspection_coverage(Model.read(spark, data_dir))


def frequent_deficiency_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent inspection notes."""
    return notes.top_k_notes(Model.read(spark, data_dir).inspections)


def compliance_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconstruct compliance by region at the last 18 month ends from inspection history."""
    return timeline.compliance_history(Model.read(spark, data_dir), as_of)


def compliance_at_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the site's equipment as of each incident date."""
    return timeline.compliance_at_incident(Model.read(spark, data_dir))


def top_risk_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk sites in each province to prioritize field visits."""
    return accounts.top_risk_sites(Model.read(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compliance, inspection, incident and training metrics for each customer."""
    return accounts.customer_scorecard(Model.read(spark, data_dir))


def composite_risk_score(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score customers from 0 to 100 by overdue rate, deficiency rate and recent incidents."""
    return accounts.composite_risk_score(Model.read(spark, data_dir), as_of)


def incident_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly incidents, trailing 12-month totals and year-over-year change."""
    return trends.incident_rolling_trend(Model.read(spark, data_dir))


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more incidents at a site, with gaps of at most a week."""
    return trends.incident_bursts(Model.read(spark, data_dir).incidents)


def technician_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare technicians' yearly volume and fail rate within region and certification level."""
    return trends.technician_peer_ranking(Model.read(spark, data_dir))


def training_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of each industry's customers that took each course in the past year."""
    return training.training_coverage(Model.read(spark, data_dir), as_of)


def training_incident_effect(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    since: date = PERIOD_START,
) -> DataFrame:
    """Compare customers' incident counts in the 90 days before and after training sessions."""
    return training.training_incident_effect(Model.read(spark, data_dir), since, as_of)


def risk_score_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 12, 31),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Group customers into risk deciles as of `cutoff` and count subsequent incidents."""
    return backtest.risk_score_backtest(Model.read(spark, data_dir), cutoff, as_of)

"""Entry points for the ML models. Each reads the stored tables from `data_dir`.

Predictive models train only on data before `cutoff` and return their predictions for the later
period alongside the actual values. Forecasts start with the month that contains `cutoff`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.draws import DEFAULT_SEED
from sitewarden.learning import forecasts, segments, severity, strictness, topics
from sitewarden.model import Model

DEFAULT_CUTOFF = date(2026, 1, 1)


def technician_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each technician's effect on deficiencies found, controlling for the equipment."""
    return strictness.estimate_technician_strictness(Model.read(spark, data_dir))


def site_incident_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each site's incidents for the next six months, to complement the risk score."""
    return forecasts.forecast_by_site(Model.read(spark, data_dir), cutoff)


def incident_trend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Extrapolate each industry's incident trend line by six months."""
    return forecasts.forecast_by_industry(Model.read(spark, data_dir), cutoff)


def incident_severity_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each incident's severity from its type and root cause."""
    return severity.predict_severities(Model.read(spark, data_dir).incidents, cutoff)


def customer_risk_segments(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers into five segments by size, overdue share, deficiencies and incidents."""
    return segments.segment_customers(Model.read(spark, data_dir), seed=seed)


def deficiency_note_topics(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Extract recurring defect topics from inspection notes, with shares by equipment type."""
    return topics.extract_note_topics(Model.read(spark, data_dir), seed=seed)

"""Top-N rankings of the views. Ties are broken by ascending key, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_N = 10


def top_overdue_equipment(overdue_equipment: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the `k` equipment items that have been overdue the longest."""
    return overdue_equipment.orderBy(F.desc("days_overdue"), "equipment_id").limit(k)


def top_technicians(technician_performance: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the `k` technicians with the most inspections."""
    return technician_performance.orderBy(
        F.desc("inspections_completed"), "technician_id"
    ).limit(k)


def top_risk_customers(customer_risk_score: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the `k` customers with the highest reported risk score, with null scores last."""
    return customer_risk_score.orderBy(
        F.desc_nulls_last("risk_score"), "customer_id"
    ).limit(k)

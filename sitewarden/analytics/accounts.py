"""Customer and site metrics that combine multiple fact tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.dashboard.measures import RISK_SCORE
from sitewarden.functions.compliance import CYCLE_DAYS
from sitewarden.functions.ratios import ratio_or_zero
from sitewarden.functions.risk import risk_sort_keys
from sitewarden.model import Model
from sitewarden.operators.groups import top_k_per_group
from sitewarden.operators.rollup import with_totals
from sitewarden.reports.rankings import TOP_N
from sitewarden.schema import CUSTOMERS, INCIDENTS, INSPECTIONS, SITES

# Maximum points each component contributes to the composite score.
COMPOSITE_POINTS = {"overdue_rate": 40, "deficiency_rate": 30, "incident_pressure": 30}


def top_risk_sites(model: Model, k: int = TOP_N) -> DataFrame:
    """Return the top `k` sites in each province, ranked by risk score."""
    scored_sites = (
        with_totals(model, SITES, RISK_SCORE.tallies)
        .withColumn("risk_score", RISK_SCORE.formula())
        .dropna(subset="risk_score")
    )
    sort_keys = [
        *risk_sort_keys("overdue_count", "total_equipment", "incident_count"),
        "site_id",
    ]
    return top_k_per_group(
        scored_sites, ["province"], sort_keys, k, rank="risk_rank"
    ).select(
        "province",
        "risk_rank",
        "site_id",
        "total_equipment",
        F.col("overdue_count").alias("overdue_equipment"),
        "incident_count",
        "risk_score",
    )


def customer_scorecard(model: Model) -> DataFrame:
    """Return compliance, inspection, incident and training metrics for each customer."""
    output_tallies = [
        tallies.SITE_COUNT,
        tallies.ITEM_COUNT,
        tallies.OVERDUE_COUNT,
        tallies.INSPECTION_COUNT,
        tallies.INCIDENT_COUNT,
        tallies.SESSION_COUNT,
    ]
    numerators = [
        tallies.COMPLIANT_COUNT,
        tallies.DEFICIENCY_TOTAL,
        tallies.PASS_RATE_TOTAL,
    ]
    pass_rate = F.try_divide(
        "pass_rate_thousandths", 1000 * F.col("sessions_delivered")
    )
    return with_totals(model, CUSTOMERS, output_tallies + numerators).select(
        "customer_id",
        *[tally.name for tally in output_tallies],
        F.try_divide("compliant_count", "total_equipment").alias("compliance_rate"),
        F.try_divide("total_deficiencies_found", "inspection_count").alias(
            "avg_deficiencies"
        ),
        F.try_divide(100 * F.col("incident_count"), "site_count").alias(
            "incident_rate"
        ),
        pass_rate.alias("avg_pass_rate"),
    )


def composite_risk_score(
    model: Model, as_of: date, lookback_days: int = CYCLE_DAYS
) -> DataFrame:
    """Compute a 0-100 risk score and its three components for each customer.

    The reported risk score grows with customer size and counts all past incidents. This score is
    comparable across customer sizes. Each component is between 0 and 1, or 0 if there is no data:

    - `overdue_rate`: the share of items that are overdue;
    - `deficiency_rate`: the share of inspections up to `as_of` that found a deficiency;
    - `incident_pressure`: r / (1 + r) for r incidents per site in the last `lookback_days`.
    """
    start_date = as_of - timedelta(days=lookback_days - 1)
    model = model.where(INCIDENTS, F.col("incident_date").between(start_date, as_of))
    model = model.where(INSPECTIONS, F.col("inspection_date") <= as_of)
    totals = with_totals(
        model,
        CUSTOMERS,
        [
            tallies.SITE_COUNT,
            tallies.ITEM_COUNT,
            tallies.OVERDUE_COUNT,
            tallies.INSPECTION_COUNT,
            tallies.DEFICIENT_COUNT,
            tallies.INCIDENT_COUNT.alias("recent_incidents"),
        ],
    )
    recent = F.col("recent_incidents")
    components = totals.select(
        "customer_id",
        "customer_name",
        "site_count",
        "total_equipment",
        "inspection_count",
        "recent_incidents",
        ratio_or_zero("overdue_count", "total_equipment").alias("overdue_rate"),
        ratio_or_zero("deficient_inspections", "inspection_count").alias(
            "deficiency_rate"
        ),
        ratio_or_zero(recent, recent + F.col("site_count")).alias("incident_pressure"),
    )
    score = sum(
        weight * F.col(component) for component, weight in COMPOSITE_POINTS.items()
    )
    return components.withColumn("composite_risk_score", score)

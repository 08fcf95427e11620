"""Backtesting of historical risk scores against subsequent incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.functions.risk import reported_risk_score
from sitewarden.functions.text import is_blank
from sitewarden.maintenance.due_dates import with_due_status
from sitewarden.model import Model
from sitewarden.operators.ordering import add_row_numbers
from sitewarden.operators.rollup import Tally, with_totals
from sitewarden.schema import CUSTOMERS, INCIDENTS
from sitewarden.sources.workspace import materialize


def risk_score_backtest(model: Model, cutoff: date, end_date: date) -> DataFrame:
    """Group customers into risk deciles as of `cutoff` and count later incidents up to `end_date`.

    Statuses are rebuilt from inspections up to the cutoff to avoid leaking future data into the
    scores. Decile 1 has the highest risk, and ties are broken by ascending customer id.
    """
    day = F.col("incident_date")
    metrics = [
        tallies.OVERDUE_COUNT,
        tallies.ITEM_COUNT,
        Tally("earlier_incidents", INCIDENTS, lambda: day <= cutoff),
        Tally("later_incidents", INCIDENTS, lambda: (day > cutoff) & (day <= end_date)),
        tallies.SITE_COUNT,
    ]
    snapshot = model.replace(equipment=_equipment_as_of(model, cutoff))
    totals = with_totals(
        snapshot.where(CUSTOMERS, ~is_blank("customer_name")), CUSTOMERS, metrics
    )
    score = reported_risk_score("overdue_count", "total_equipment", "earlier_incidents")
    scored = totals.where("total_equipment > 0").select(
        "customer_id", score.alias("score"), "site_count", "later_incidents"
    )
    sort_keys = [F.desc("score"), "customer_id"]
    ranked = add_row_numbers(
        materialize(scored), "position", sort_keys, start=0, size="customers"
    )
    return (
        ranked.groupBy(F.expr("int(10 * position DIV customers) + 1").alias("decile"))
        .agg(
            F.count("*").alias("customer_count"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.sum("site_count").alias("site_count"),
            F.sum("later_incidents").alias("later_incidents"),
        )
        .withColumn(
            "incident_rate", 100 * F.col("later_incidents") / F.col("site_count")
        )
    )


def _equipment_as_of(model: Model, as_of: date) -> DataFrame:
    """Return items installed by `as_of`, with point-in-time status derived from inspections."""
    latest_inspections = (
        model.inspections.where(F.col("inspection_date") <= as_of)
        .groupBy("equipment_id")
        .agg(F.max("inspection_date").alias("last_inspection_date"))
    )
    installed = model.equipment.where(F.col("install_date") <= as_of).drop(
        "last_inspection_date"
    )
    return with_due_status(
        installed.join(latest_inspections, "equipment_id", "left"), as_of
    )

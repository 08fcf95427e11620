"""Overdue inspection backlog, upcoming workload and technician assignment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.compliance import CYCLE_DAYS, due_date, is_overdue
from sitewarden.functions.dates import days_between, month_label
from sitewarden.model import Model
from sitewarden.operators.frames import alias_columns
from sitewarden.operators.ordering import add_row_numbers
from sitewarden.operators.relationships import with_dimensions
from sitewarden.operators.rollup import Tally, roll_up
from sitewarden.operators.salting import salted_join
from sitewarden.schema import CUSTOMERS, EQUIPMENT, SITES, Attribute
from sitewarden.sources.workspace import materialize
from sitewarden.tallies import ITEM_COUNT

_QUANTILE_PROBABILITIES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def overdue_aging(model: Model, as_of: date) -> DataFrame:
    """Count overdue items in each aging bucket, by region and equipment type."""
    days_overdue = days_between("next_due_date", as_of)
    bucket_counts = {
        "overdue_count": F.count("*"),
        "days_to_30": F.count_if(days_overdue <= 30),
        "days_31_to_90": F.count_if(days_overdue.between(31, 90)),
        "days_91_to_365": F.count_if(days_overdue.between(91, 365)),
        "days_over_365": F.count_if(days_overdue > 365),
    }
    per_site = (
        model.equipment.where(is_overdue())
        .groupBy("site_id", "equipment_type")
        .agg(
            *alias_columns(bucket_counts), F.max(days_overdue).alias("max_days_overdue")
        )
    )
    return roll_up(
        model.replace(equipment=per_site),
        [
            *[Tally.of(EQUIPMENT, bucket) for bucket in bucket_counts],
            Tally.of(EQUIPMENT, "max_days_overdue", combine=F.max),
            Tally("site_count", EQUIPMENT),
        ],
        by=[CUSTOMERS["region"], EQUIPMENT["equipment_type"]],
    )


def compute_overdue_quantiles(model: Model, as_of: date) -> DataFrame:
    """Estimate p50, p90 and p99 days overdue by region and industry, using mergeable sketches."""
    items = with_dimensions(
        model.where(EQUIPMENT, is_overdue()),
        EQUIPMENT,
        [CUSTOMERS["region"], CUSTOMERS["industry"]],
        keep_orphans=False,
    )
    days_overdue = days_between("next_due_date", as_of)
    quantiles = F.percentile_approx(
        days_overdue, list(_QUANTILE_PROBABILITIES.values()), _QUANTILE_ACCURACY
    )
    return items.groupBy("region", "industry").agg(
        F.count("*").alias("overdue_count"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(_QUANTILE_PROBABILITIES)
        ],
    )


def missed_items(model: Model, as_of: date) -> DataFrame:
    """Find items left uninspected even though their site was visited after their due date.

    Due dates are derived from inspections up to `as_of`, not from the manually maintained columns.
    """
    latest_inspections = (
        model.inspections.where(F.col("inspection_date") <= as_of)
        .groupBy("equipment_id")
        .agg(F.max("inspection_date").alias("last_inspected"))
    )
    items = materialize(
        model.equipment.dropna(subset="site_id")
        .join(latest_inspections, "equipment_id", "left")
        .select(
            "equipment_id",
            "site_id",
            "equipment_type",
            "last_inspected",
            due_date("last_inspected").alias("due_on"),
        )
    )
    latest_visits = items.groupBy("site_id").agg(
        F.max("last_inspected").alias("last_site_visit")
    )
    return (
        salted_join(items, latest_visits, ["site_id"])
        .where(F.col("last_site_visit") > F.col("due_on"))
        .select(*items.columns, "last_site_visit")
    )


def upcoming_due_workload(model: Model, as_of: date) -> DataFrame:
    """Count items and sites due in the next cycle by region and month, with load per technician."""
    due_soon = F.col("next_due_date").between(as_of, as_of + timedelta(days=CYCLE_DAYS))
    per_site = (
        model.equipment.where(due_soon)
        .groupBy("site_id", month_label("next_due_date").alias("due_month"))
        .agg(F.count("*").alias("items_due"))
    )
    workload = roll_up(
        model.replace(equipment=per_site),
        [Tally.of(EQUIPMENT, "items_due"), Tally("sites_due", EQUIPMENT)],
        by=[CUSTOMERS["region"], Attribute(EQUIPMENT, "due_month", "due_month")],
    )
    return (
        workload.join(_technician_counts(model), "region", "left")
        .fillna(0, "technician_count")
        .withColumn(
            "items_per_technician", F.try_divide("items_due", "technician_count")
        )
    )


def assign_overdue_sites(model: Model) -> DataFrame:
    """Assign each site with overdue items to a technician in its region, balancing workloads.

    Sites are assigned in snake order by descending overdue count, so workloads differ by at most
    the largest site's count. `technician_id` is null for regions without technicians.
    """
    sites = roll_up(
        model.where(EQUIPMENT, is_overdue()),
        [ITEM_COUNT.alias("overdue_items")],
        by=[SITES["site_id"], CUSTOMERS["region"]],
    )
    sort_keys = [F.desc("overdue_items"), "site_id"]
    ranked_sites = add_row_numbers(sites, "turn", sort_keys, within=["region"], start=0)
    technicians = model.technicians.select("region", "technician_id")
    roster = add_row_numbers(
        technicians, "seat", ["technician_id"], within=["region"], start=0
    )
    return (
        salted_join(ranked_sites, _technician_counts(model), ["region"], "left")
        .withColumn(
            "seat", _snake_order_index(F.col("turn"), F.col("technician_count"))
        )
        .join(roster, ["region", "seat"], "left")
        .select("site_id", "region", "overdue_items", "technician_id")
    )


def _snake_order_index(position: Column, num_slots: Column) -> Column:
    """Map a position to a slot in snake order, e.g. 0, 1, 2, 2, 1, 0, 0, 1, ... for three slots."""
    offset = position % (2 * num_slots)
    return F.least(offset, 2 * num_slots - 1 - offset)


def _technician_counts(model: Model) -> DataFrame:
    return model.technicians.groupBy("region").agg(
        F.count("*").alias("technician_count")
    )

"""Point-in-time equipment state, reconstructed from installs and inspections.

To avoid joining every item to every query date, each item's history is converted to +1/-1 deltas on
the few dates it enters or leaves the installed, overdue or failed state. A cumulative sum of the
deltas then gives the count on any date, by site or by region.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.analytics.reliability import daily_inspection_results
from sitewarden.functions.compliance import CYCLE_DAYS
from sitewarden.functions.dates import month_number, date_to_month_number, month_start
from sitewarden.model import Model
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.frames import explode_rows, union_by_name
from sitewarden.operators.rollup import Tally, roll_up
from sitewarden.operators.salting import salted_join
from sitewarden.schema import CUSTOMERS, EQUIPMENT, Attribute
from sitewarden.sources.workspace import materialize

STATES = ("items_installed", "items_overdue", "items_failed")


def build_state_deltas(model: Model) -> DataFrame:
    """Emit a +1 or -1 delta row for each `day` an item enters or leaves one of `STATES`."""
    item_window = Window.partitionBy("equipment_id").orderBy("inspection_date")
    daily_results = daily_inspection_results(model.inspections).withColumns(
        {
            "previous_date": F.lag("inspection_date").over(item_window),
            "next_date": F.lead("inspection_date").over(item_window),
        }
    )
    installed_on = F.col("install_date")
    inspected_on = F.col("inspection_date")
    is_first_row = F.col("previous_date").isNull()
    next_date = F.col("next_date")
    intervals = model.equipment.join(daily_results, "equipment_id", "left").select(
        "site_id",
        explode_rows(
            _state_interval(
                "items_installed", is_first_row, installed_on, F.lit(None).cast("date")
            ),
            _state_interval(
                "items_overdue",
                is_first_row,
                _first_overdue_date(installed_on),
                inspected_on,
            ),
            _state_interval(
                "items_overdue",
                inspected_on.isNotNull(),
                _first_overdue_date(inspected_on),
                next_date,
            ),
            _state_interval("items_failed", F.col("failed"), inspected_on, next_date),
        ),
    )
    start, end = F.col("start"), F.col("end")
    deltas = intervals.where(start.isNotNull() & (end.isNull() | (start < end))).select(
        "site_id",
        "state",
        explode_rows({"day": start, "step": F.lit(1)}, {"day": end, "step": F.lit(-1)}),
    )
    state_cols = [
        F.when(F.col("state") == s, F.col("step")).otherwise(0).alias(s) for s in STATES
    ]
    return deltas.dropna(subset="day").select("site_id", "day", *state_cols)


def _first_overdue_date(cycle_start: Column) -> Column:
    """Return the first overdue date for a cycle that begins on `cycle_start`."""
    return F.date_add(cycle_start, CYCLE_DAYS + 1)


def _state_interval(
    state: str, condition: Column, start: Column, end: Column
) -> dict[str, Column]:
    """Build a [start, end) interval, clamped to the install date. A null `end` is open-ended."""
    start = F.when(condition, F.greatest(start, F.col("install_date")))
    return {"state": F.lit(state), "start": start, "end": end}


def compliance_history(model: Model, as_of: date, months: int = 18) -> DataFrame:
    """Count installed and overdue items by region at the last `months` month ends up to `as_of`."""
    last_month = date_to_month_number(as_of + timedelta(days=1)) - 1
    month = F.greatest(month_number("day"), F.lit(last_month - months + 1))
    deltas = roll_up(
        model.replace(equipment=build_state_deltas(model).where(month <= last_month)),
        [Tally.of(EQUIPMENT, "items_installed"), Tally.of(EQUIPMENT, "items_overdue")],
        by=[CUSTOMERS["region"], Attribute(EQUIPMENT, "since", month)],
    )
    exploded_deltas = deltas.withColumn(
        "month", F.explode(F.sequence("since", F.lit(last_month)))
    )
    month_end = F.last_day(month_start(F.col("month"))).alias("month_end")
    total = F.sum("items_installed")
    overdue = F.sum("items_overdue")
    return exploded_deltas.groupBy(month_end, "region").agg(
        total.alias("total_equipment"),
        overdue.alias("overdue_count"),
        ((total - overdue) / total).alias("compliance_rate"),
    )


def compliance_at_incident(model: Model) -> DataFrame:
    """Count a site's installed, overdue and failed items as of each incident at a known site."""
    keys = ["site_id", "day"]
    incidents = model.incidents.withColumnRenamed("incident_date", "day")
    query_dates = incidents.select(*keys, F.lit(True).alias("asked"))
    events = union_by_name([materialize(build_state_deltas(model)), query_dates])
    aggregations = {"asked": F.bool_or, **dict.fromkeys(STATES, F.sum)}
    deltas = aggregate_skewed_groups(events, keys, aggregations, spread_by=["site_id"])
    site_window = Window.partitionBy("site_id").orderBy("day")
    counts = (
        deltas.withColumns(
            {s: F.coalesce(F.sum(s).over(site_window), F.lit(0)) for s in STATES}
        )
        .where("asked")
        .join(model.sites, "site_id", "left_semi")
    )
    return salted_join(incidents, counts, keys).select("incident_id", *STATES)

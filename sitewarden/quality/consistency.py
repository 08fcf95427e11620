"""Consistency checks for records that are individually valid but contradict each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.compliance import (
    FAIL,
    PASS,
    PASS_WITH_DEFICIENCY,
    due_date,
    status_as_of,
)
from sitewarden.functions.dates import days_between
from sitewarden.model import Model
from sitewarden.operators.ordering import add_row_numbers, running_max
from sitewarden.operators.relationships import with_dimensions
from sitewarden.operators.salting import SaltedJoin
from sitewarden.schema import EQUIPMENT, INSPECTIONS, TECHNICIANS

_NEIGHBOURS = 20
_BLOCK_ENTRIES = 2048


def inspection_conflicts(model: Model) -> DataFrame:
    """Return inconsistent inspections, with a boolean flag for each conflict type.

    An inspection is flagged if it predates the equipment's install date or the technician's hire
    date, has a deficiency count that contradicts its result, or conflicts with another result for
    the same equipment and date.
    """
    join_keys = ["equipment_id", "inspection_date"]
    result_conflicts = (
        model.inspections.groupBy(*join_keys)
        .agg((F.min("result") != F.max("result")).alias("disputed"))
        .where("disputed")
    )
    date_fields = [EQUIPMENT["install_date"], TECHNICIANS["hire_date"]]
    join = SaltedJoin(model.inspections, join_keys)
    enriched = join(
        with_dimensions(model, INSPECTIONS, date_fields), result_conflicts, "left"
    )

    result = F.col("result")
    deficiency_count = F.col("deficiencies_found")
    flags = {
        "before_install": F.col("inspection_date") < F.col("install_date"),
        "before_hire": F.col("inspection_date") < F.col("hire_date"),
        "count_mismatch": F.when(result == PASS, deficiency_count != 0).when(
            result.isin(PASS_WITH_DEFICIENCY, FAIL), deficiency_count < 1
        ),
        "result_conflict": F.col("disputed"),
    }
    flag_columns = [
        F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()
    ]
    return enriched.select("inspection_id", *flag_columns).where(F.greatest(*flags))


def last_inspection_reconciliation(model: Model, as_of: date) -> DataFrame:
    """Return equipment whose manually maintained last inspection date differs from its history."""
    latest_inspections = (
        model.inspections.where(F.col("inspection_date") <= as_of)
        .groupBy("equipment_id")
        .agg(F.max("inspection_date").alias("history_date"))
    )
    return (
        model.equipment.join(latest_inspections, "equipment_id", "left")
        .where(~F.col("last_inspection_date").eqNullSafe(F.col("history_date")))
        .select(
            "equipment_id",
            F.col("last_inspection_date").alias("stored_date"),
            "history_date",
            F.col("status").alias("stored_status"),
            status_as_of(due_date("history_date"), as_of).alias("history_status"),
        )
    )


def late_entries(inspections: DataFrame, grace_days: int = 7) -> DataFrame:
    """Count the inspections entered more than `grace_days` late, per technician id.

    Entry dates are not stored, but ids increase in entry order, which gives two lower bounds.
    The first is the rolling median date of the current row and the 20 preceding rows. The second
    relies on entry dates never decreasing: a date reached by 11 rows in a window applies to all
    later ids, so a backlog of any length is detected. Both are robust to a few mistyped dates.
    """
    numbered = add_row_numbers(
        inspections.select("inspection_id", "technician_id", "inspection_date"),
        "place",
        ["inspection_id"],
    )
    # The window is partitioned by block, so copy each block's last rows into the next as overlap.
    own_block, last_block = (
        F.floor((F.col("place") + offset) / _BLOCK_ENTRIES)
        for offset in (0, _NEIGHBOURS)
    )
    blocks = numbered.withColumn("block", F.explode(F.sequence(own_block, last_block)))
    trailing_window = (
        Window.partitionBy("block").orderBy("place").rowsBetween(-_NEIGHBOURS, 0)
    )
    sorted_dates = F.sort_array(F.collect_list("inspection_date").over(trailing_window))
    lower_median = F.get("dates", F.shiftright(F.size("dates") - 1, 1))
    # Equals the median for a full window. A partial window's median could be one mistyped date.
    confirmed_date = F.get("dates", F.size("dates") - 1 - _NEIGHBOURS // 2)
    medians = (
        blocks.withColumn("dates", sorted_dates)
        .where(F.col("block") == own_block)
        .withColumns({"median": lower_median, "confirmed": confirmed_date})
        .select("place", "technician_id", "inspection_date", "median", "confirmed")
    )
    estimated_entry_date = F.greatest("median", "latest_confirmed")
    delay_days = F.greatest(
        days_between("inspection_date", estimated_entry_date), F.lit(0)
    )
    return (
        running_max(medians, "latest_confirmed", "confirmed", ["place"])
        .groupBy("technician_id")
        .agg(
            F.count("*").alias("inspection_count"),
            F.count_if(delay_days > grace_days).alias("late_entries"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )

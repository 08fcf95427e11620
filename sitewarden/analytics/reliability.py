"""Inspection interval, failure and coverage metrics derived from inspection history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.compliance import CYCLE_DAYS, is_failure, is_pass
from sitewarden.functions.dates import days_between, month_label
from sitewarden.functions.sketches import (
    distinct_sketch,
    estimate_distinct_from_sketches,
)
from sitewarden.model import Model
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.groups import aggregate_grouping_sets
from sitewarden.operators.relationships import with_dimensions
from sitewarden.schema import CUSTOMERS, EQUIPMENT, INSPECTIONS, SITES


def daily_inspection_results(inspections: DataFrame) -> DataFrame:
    """Aggregate to one row per item and date, flagging whether any inspection `failed` or `passed`.

    The daily grain bounds the rows per item, so a per-item window is safe even on skewed input.
    The result is already partitioned by item, so that window needs no extra shuffle.
    """
    flagged = inspections.withColumns({"failed": is_failure(), "passed": is_pass()})
    aggregations = {"failed": F.bool_or, "passed": F.bool_or}
    return aggregate_skewed_groups(
        flagged,
        ["equipment_id", "inspection_date"],
        aggregations,
        spread_by=["equipment_id"],
    )


def inspection_intervals(model: Model) -> DataFrame:
    """Summarize days between an item's consecutive inspections, by contract and equipment type.

    Intervals are whole days, so their histogram is small and gives the exact median.
    """
    item_window = Window.partitionBy("equipment_id").orderBy("inspection_date")
    gap = days_between(F.lag("inspection_date").over(item_window), "inspection_date")
    intervals = daily_inspection_results(model.inspections).select(
        "equipment_id", gap.alias("days")
    )
    keys = ["contract_type", "equipment_type"]
    items = with_dimensions(
        model, EQUIPMENT, [CUSTOMERS["contract_type"]], keep_orphans=False
    )
    # Join dimensions first: pre-aggregating by item or site *and* interval barely reduces rows.
    enriched = intervals.dropna(subset="days").join(items, "equipment_id")
    histogram = enriched.groupBy(*keys, "days").agg(F.count("*").alias("intervals"))

    window = Window.partitionBy(*keys)
    days = F.col("days")
    count = F.col("intervals")
    median_offset = 2 * F.sum(count).over(window.orderBy(days)) - F.sum(count).over(
        window
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, days))
    upper_median = F.min(F.when(F.col("past_middle") > 0, days))
    return (
        histogram.withColumn("past_middle", median_offset)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("interval_count"),
            F.sum(F.when(days > CYCLE_DAYS, count).otherwise(0)).alias("late_count"),
            (F.sum(days * count) / F.sum(count)).alias("mean_days"),
            ((lower_median + upper_median) / 2).alias("median_days"),
            F.max(days).alias("max_days"),
        )
    )


def failure_episodes(inspections: DataFrame, as_of: date) -> DataFrame:
    """Group each item's consecutive failures into episodes, with the next passing date, if any.

    A day with both a failure and a pass counts as failed. A day with neither is ignored.
    """
    daily_results = daily_inspection_results(
        inspections.where(F.col("inspection_date") <= as_of)
    )
    reverse_window = Window.partitionBy("equipment_id").orderBy(
        F.desc("inspection_date")
    )
    passed_on = F.when(F.col("passed") & ~F.col("failed"), F.col("inspection_date"))
    episodes = (
        daily_results.withColumn("resolved_on", F.min(passed_on).over(reverse_window))
        .where("failed")
        .groupBy("equipment_id", "resolved_on")
        .agg(
            F.min("inspection_date").alias("failed_on"),
            F.count("*").alias("failing_days"),
        )
    )
    days_open = days_between("failed_on", F.coalesce("resolved_on", F.lit(as_of)))
    return episodes.select(
        "equipment_id",
        "failed_on",
        "failing_days",
        "resolved_on",
        days_open.alias("days_open"),
    )


def failure_survival(model: Model) -> DataFrame:
    """Compute Kaplan-Meier curves per item type for days from first inspection to first failure.

    An item that never failed is right-censored at its latest inspection.
    """
    first_failure = F.min(F.when(is_failure(), F.col("inspection_date")))
    observation_end = F.coalesce(first_failure, F.max("inspection_date"))
    items = model.inspections.groupBy("equipment_id").agg(
        days_between(F.min("inspection_date"), observation_end).alias("duration_days"),
        first_failure.isNotNull().alias("failed"),
    )
    event_table = (
        items.join(model.equipment, "equipment_id")
        .groupBy("equipment_type", "duration_days")
        .agg(F.count("*").alias("exits"), F.count_if("failed").alias("failures"))
    )
    type_window = Window.partitionBy("equipment_type")
    at_risk = F.sum("exits").over(type_window.orderBy(F.desc("duration_days")))
    step_survival = (F.col("at_risk") - F.col("failures")) / F.col("at_risk")
    return (
        event_table.select(
            "equipment_type", "duration_days", at_risk.alias("at_risk"), "failures"
        )
        .where(F.col("failures") > 0)
        .withColumn(
            "survival",
            F.product(step_survival).over(type_window.orderBy("duration_days")),
        )
    )


def estimate_inspection_coverage(model: Model) -> DataFrame:
    """Estimate distinct items and sites inspected per month and province, with subtotals.

    Sketches are built from rows only at the finest grain, then merged for the subtotals.
    """
    enriched = with_dimensions(
        model,
        INSPECTIONS,
        [EQUIPMENT["site_id"], SITES["province"]],
        keep_orphans=False,
    )
    month = month_label("inspection_date").alias("inspection_month")
    sketches = enriched.groupBy(month, "province").agg(
        F.count("*").alias("inspections"),
        distinct_sketch(F.col("equipment_id")).alias("items"),
        distinct_sketch(F.col("site_id")).alias("sites"),
    )
    return aggregate_grouping_sets(
        sketches,
        {
            "month+province": ["inspection_month", "province"],
            "month": ["inspection_month"],
            "province": ["province"],
            "total": [],
        },
        F.sum("inspections").alias("inspection_count"),
        estimate_distinct_from_sketches("items").alias("distinct_items"),
        estimate_distinct_from_sketches("sites").alias("distinct_sites"),
    )

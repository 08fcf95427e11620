"""Incident trends, burst detection and technician peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.compliance import severity_level, severity_name
from sitewarden.functions.dates import (
    days_between,
    month_label,
    month_number,
    month_start,
)
from sitewarden.model import Model
from sitewarden.operators.groups import join_groups
from sitewarden.operators.rollup import roll_up
from sitewarden.schema import CUSTOMERS, INCIDENTS, INSPECTIONS, TECHNICIANS, Attribute
from sitewarden.sources.workspace import materialize
from sitewarden.tallies import FAILURE_COUNT, INCIDENT_COUNT, INSPECTION_COUNT


def incident_rolling_trend(model: Model) -> DataFrame:
    """Count monthly incidents by industry and severity, with 12-month totals and YoY change.

    Each series is zero-filled from the earliest to the latest incident month across all series.
    """
    series_keys = ["industry", "severity"]
    month = Attribute(INCIDENTS, "month", month_number("incident_date"))
    counts = materialize(
        roll_up(
            model,
            [INCIDENT_COUNT],
            [month, CUSTOMERS["industry"], INCIDENTS["severity"]],
        )
    )
    first_month, last_month = (
        counts.agg(F.min("month"), F.max("month")).fillna(0).first()
    )
    month_spine = F.explode(F.sequence(F.lit(first_month), F.lit(last_month))).alias(
        "month"
    )
    all_series = counts.select(*series_keys).distinct()
    zero_counts = all_series.select("*", month_spine, F.lit(0).alias("incident_count"))
    filled_counts = (
        counts.unionByName(zero_counts)
        .groupBy(*series_keys, "month")
        .agg(F.sum("incident_count").alias("incident_count"))
    )
    window = Window.partitionBy(*series_keys).orderBy("month")
    count = F.col("incident_count")
    return filled_counts.select(
        month_label(month_start(F.col("month"))).alias("incident_month"),
        *series_keys,
        count,
        F.sum(count).over(window.rowsBetween(-11, 0)).alias("trailing_12_months"),
        (count - F.lag(count, 12).over(window)).alias("year_change"),
    )


def incident_bursts(
    incidents: DataFrame, max_gap_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Find bursts of at least `min_count` incidents at a site, with gaps of at most `max_gap_days`.

    A burst usually indicates a single unresolved root cause. Incidents are pre-aggregated, so the
    window processes one row per site and day.
    """
    day = F.col("incident_date")
    daily_counts = incidents.groupBy("site_id", day).agg(
        F.count("*").alias("incidents"), F.max(severity_level()).alias("level")
    )
    site_window = Window.partitionBy("site_id").orderBy(day)
    exceeds_max_gap = days_between(F.lag(day).over(site_window), day) > max_gap_days
    return (
        daily_counts.withColumn("follows_a_lull", exceeds_max_gap)
        .withColumn("run", F.count_if("follows_a_lull").over(site_window))
        .groupBy("site_id", "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("incidents").alias("incident_count"),
            severity_name(F.max("level")).alias("worst_severity"),
        )
        .where(F.col("incident_count") >= min_count)
        .drop("run")
    )


def technician_peer_ranking(model: Model) -> DataFrame:
    """Compare technicians' yearly volume and fail rate within region and certification level.

    Ranks are computed from a histogram of volumes. A peer group with n inspections has fewer than
    sqrt(2n) distinct volumes, so window partitions stay small regardless of technician count.
    """
    yearly_totals = roll_up(
        model,
        [INSPECTION_COUNT.alias("inspections_completed"), FAILURE_COUNT],
        by=[
            TECHNICIANS["technician_id"],
            TECHNICIANS["region"],
            TECHNICIANS["certification_level"],
            Attribute(INSPECTIONS, "inspection_year", F.year("inspection_date")),
        ],
    )
    peer_keys = ["region", "certification_level", "inspection_year"]
    volume = F.col("inspections_completed")
    failed = F.col("failed_inspections")
    peer_window = Window.partitionBy(*peer_keys)
    frequency = F.col("holders")
    histogram = (
        yearly_totals.groupBy(*peer_keys, volume)
        .agg(F.count("*").alias("holders"), F.sum(failed).alias("failures"))
        .select(
            *peer_keys,
            volume,
            (
                F.sum(frequency).over(peer_window.orderBy(volume.desc())) - frequency
            ).alias("busier"),
            F.sum(frequency * volume).over(peer_window).alias("group_inspections"),
            F.sum("failures").over(peer_window).alias("group_failures"),
        )
    )
    peer_rate = F.try_divide(
        F.col("group_failures") - failed, F.col("group_inspections") - volume
    )
    return join_groups(
        yearly_totals, histogram, [*peer_keys, "inspections_completed"]
    ).select(
        "technician_id",
        "inspection_year",
        volume,
        (F.col("busier") + 1).cast("int").alias("volume_rank"),
        (failed / volume).alias("fail_rate"),
        peer_rate.alias("peer_fail_rate"),
    )

"""Training coverage and incident counts before and after training."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.ratios import to_thousandths
from sitewarden.model import Model
from sitewarden.operators.frames import union_by_name
from sitewarden.operators.ordering import cross_join_values
from sitewarden.operators.rollup import Tally, roll_up
from sitewarden.schema import CUSTOMERS, INCIDENTS, SITES, TRAINING_SESSIONS, Attribute
from sitewarden.tallies import INCIDENT_COUNT


def training_coverage(model: Model, as_of: date) -> DataFrame:
    """Compute the share of customers trained in the year up to `as_of`, by industry and course.

    Every industry is cross joined with every course ever held, so coverage gaps appear as zeros.
    """
    day = F.col("session_date")
    attendees = F.col("attendee_count").cast("long")
    per_customer = (
        model.training_sessions.where(
            (day > F.add_months(F.lit(as_of), -12)) & (day <= as_of)
        )
        .groupBy("customer_id", "training_type")
        .agg(
            F.sum(attendees).alias("total_attendees"),
            F.sum(attendees * to_thousandths("pass_rate")).alias("passed_thousandths"),
        )
    )
    metrics = [
        Tally("trained_customers", TRAINING_SESSIONS),
        Tally.of(TRAINING_SESSIONS, "total_attendees"),
        Tally.of(TRAINING_SESSIONS, "passed_thousandths"),
    ]
    course_totals = roll_up(
        model.replace(training_sessions=per_customer),
        metrics,
        by=[CUSTOMERS["industry"], TRAINING_SESSIONS["training_type"]],
    )
    industry_courses = cross_join_values(
        model.customers.groupBy("industry").agg(F.count("*").alias("customer_count")),
        model.training_sessions.select("training_type").distinct(),
    )
    pass_rate = F.try_divide("passed_thousandths", 1000 * F.col("total_attendees"))
    return (
        industry_courses.join(course_totals, ["industry", "training_type"], "left")
        .fillna(0, [tally.name for tally in metrics])
        .select(
            "industry",
            "training_type",
            "customer_count",
            "trained_customers",
            (F.col("trained_customers") / F.col("customer_count")).alias("coverage"),
            "total_attendees",
            pass_rate.alias("weighted_pass_rate"),
        )
    )


def training_incident_effect(
    model: Model, start: date, end: date, days: int = 90
) -> DataFrame:
    """Count customer incidents in the `days` before and after each session, by industry and course.

    Only sessions with both windows between `start` and `end` are included. To avoid a range join,
    sessions and incidents are aggregated to daily counts per customer and unioned, then incidents
    are summed over a sliding window.
    """
    window_size = timedelta(days=days)
    sessions = (
        model.training_sessions.where(
            F.col("session_date").between(start + window_size, end - window_size)
        )
        .groupBy(
            "customer_id", F.unix_date("session_date").alias("day"), "training_type"
        )
        .agg(F.count("*").alias("session_count"))
    )
    incidents = roll_up(
        model,
        [INCIDENT_COUNT],
        by=[
            SITES["customer_id"],
            Attribute(INCIDENTS, "day", F.unix_date("incident_date")),
        ],
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    windows = {
        "incidents_before": customer_window.rangeBetween(-days, -1),
        "incidents_after": customer_window.rangeBetween(1, days),
    }
    windowed_counts = union_by_name([sessions, incidents]).withColumns(
        {
            name: F.col("session_count") * F.sum("incident_count").over(window)
            for name, window in windows.items()
        }
    )
    totals = roll_up(
        model.replace(training_sessions=windowed_counts.dropna(subset="session_count")),
        [Tally.of(TRAINING_SESSIONS, name) for name in ("session_count", *windows)],
        by=[CUSTOMERS["industry"], TRAINING_SESSIONS["training_type"]],
    )
    return totals.withColumn(
        "after_ratio", F.try_divide("incidents_after", "incidents_before")
    )

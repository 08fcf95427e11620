"""Entry points for the streaming jobs.

Each job streams a table's files from `data_dir`, writes its tables to `output_dir` and resumes
from the checkpoint there. By default it processes all available data and returns the result. Pass
a trigger interval as `every`, such as '1 minute', to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.model import Model
from sitewarden.schema import (
    EQUIPMENT_UPDATES,
    INCIDENTS,
    INSPECTION_UPLOADS,
    INSPECTIONS,
)
from sitewarden.sources.csv_files import stream_lines
from sitewarden.sources.parquet import stream_table
from sitewarden.sources.workspace import output_folder
from sitewarden.streaming import alerts, ingest, reports, sessions


def stream_incident_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each incident CSV file that arrives in `data_dir`, quarantining invalid lines."""
    output_dir = output_folder(spark, "stream_incident_files", data_dir, output_dir)
    return ingest.IncidentFileIngest(stream_lines(spark, data_dir), output_dir).run(
        every
    )


def stream_upload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate each field report once, appending valid reports and quarantining the rest."""
    output_dir = output_folder(spark, "stream_upload_ingest", data_dir, output_dir)
    uploads = stream_table(spark, data_dir, INSPECTION_UPLOADS)
    return ingest.UploadIngest(uploads, Model.read(spark, data_dir), output_dir).run(
        every
    )


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag duplicate field reports, regardless of how far apart they arrive."""
    output_dir = output_folder(spark, "stream_duplicate_alerts", data_dir, output_dir)
    uploads = stream_table(spark, data_dir, INSPECTION_UPLOADS)
    return alerts.DuplicateAlerts(uploads, output_dir).run(every)


def stream_compliance_by_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the compliance report as equipment is inserted, updated, moved and deleted."""
    output_dir = output_folder(
        spark, "stream_compliance_by_region", data_dir, output_dir
    )
    updates = stream_table(spark, data_dir, EQUIPMENT_UPDATES)
    return reports.LiveCompliance(updates, Model.read(spark, data_dir), output_dir).run(
        every
    )


def stream_technician_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each technician's performance metrics as inspections arrive."""
    output_dir = output_folder(
        spark, "stream_technician_performance", data_dir, output_dir
    )
    inspections = stream_table(spark, data_dir, INSPECTIONS)
    model = Model.read(spark, data_dir)
    return reports.LiveTechnicianPerformance(inspections, model, output_dir).run(every)


def stream_incident_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update monthly incident counts by industry and severity, including late-arriving data."""
    output_dir = output_folder(spark, "stream_incident_trends", data_dir, output_dir)
    incidents = stream_table(spark, data_dir, INCIDENTS)
    return reports.LiveIncidentTrends(
        incidents, Model.read(spark, data_dir), output_dir
    ).run(every)


def stream_fail_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the fail rate of each equipment type over sliding seven-day windows."""
    output_dir = output_folder(spark, "stream_fail_rate_windows", data_dir, output_dir)
    inspections = stream_table(spark, data_dir, INSPECTIONS)
    return reports.LiveFailRates(
        inspections, Model.read(spark, data_dir), output_dir
    ).run(every)


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when incidents push a customer's risk score to 50 or more."""
    output_dir = output_folder(spark, "stream_risk_alerts", data_dir, output_dir)
    incidents = stream_table(spark, data_dir, INCIDENTS)
    return alerts.RiskAlerts(incidents, Model.read(spark, data_dir), output_dir).run(
        every
    )


def stream_incidents_after_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join incidents to failed inspections at the same site in the preceding 30 days."""
    job = alerts.IncidentsAfterFailures(
        stream_table(spark, data_dir, INCIDENTS),
        stream_table(spark, data_dir, INSPECTIONS),
        Model.read(spark, data_dir),
        output_folder(spark, "stream_incidents_after_failures", data_dir, output_dir),
    )
    return job.run(every)


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each technician's field reports into sessions with gaps of at most an hour."""
    output_dir = output_folder(spark, "stream_work_sessions", data_dir, output_dir)
    uploads = stream_table(spark, data_dir, INSPECTION_UPLOADS)
    return sessions.WorkSessions(uploads, output_dir).run(every)

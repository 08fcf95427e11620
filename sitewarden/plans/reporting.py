"""Handing the reports over: as stored aggregates, as CSV, and as one checked run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Model
from sitewarden.operators.frames import count_rows, union_with_label
from sitewarden.quality.checks import SUITE
from sitewarden.reports import rankings
from sitewarden.reports.views import VIEW_PREFIX, build_views, register_views
from sitewarden.schema import TABLES, Table
from sitewarden.session import run_concurrently
from sitewarden.sources.csv_files import read_csv, write_csv
from sitewarden.sources.parquet import write_result

# For each view, the column whose sum ties it back to the tables.
CONTROL_COLUMNS = {
    "compliance_by_region": "total_equipment",
    "overdue_equipment": "days_overdue",
    "technician_performance": "total_deficiencies_found",
    "incident_trends": "incident_count",
    "customer_risk_score": "total_equipment",
    "training_summary": "total_attendees",
}

# The views that have a top-ten list.
_RANKINGS = {
    "overdue_equipment": rankings.top_overdue_equipment,
    "technician_performance": rankings.top_technicians,
    "customer_risk_score": rankings.top_risk_customers,
}


def materialize_views(model: Model, output_dir: str, as_of: date) -> DataFrame:
    """Replace the stored copy of each view, and return its row count and control total."""
    views = build_views(model, as_of)

    def store(name: str) -> tuple[str, DataFrame]:
        written = write_result(views[name], output_dir, VIEW_PREFIX + name)
        control_total = _sum_of(F.col(CONTROL_COLUMNS[name])).alias("control_total")
        return name, written.agg(F.count("*").alias("row_count"), control_total)

    return union_with_label(
        "view_name", dict(run_concurrently(model.spark, store, views))
    )


def export_csv(model: Model, output_dir: str, as_of: date) -> DataFrame:
    """Replace a CSV folder for every table and view, and measure the tables as they read back.

    Rows, nulls, empty texts and characters are what a careless CSV export loses.
    """
    frames = {table.name: model[table].select(table.columns) for table in TABLES}
    frames |= {
        VIEW_PREFIX + name: view for name, view in build_views(model, as_of).items()
    }

    def export(name: str) -> tuple[str, DataFrame]:
        path = write_csv(frames[name], output_dir, name)
        return name, read_csv(model.spark, path, frames[name].schema)

    read_back = dict(run_concurrently(model.spark, export, frames))
    return union_with_label(
        "table_name",
        {t.name: _compute_content_stats(read_back[t.name], t) for t in TABLES},
    )


def _compute_content_stats(rows: DataFrame, table: Table) -> DataFrame:
    lengths = [F.length(field.name) for field in table.fields if field.is_text]
    return rows.agg(
        F.count("*").alias("row_count"),
        _sum_of(*[F.col(column).isNull() for column in table.columns]).alias(
            "null_fields"
        ),
        _sum_of(*[length == 0 for length in lengths]).alias("empty_texts"),
        _sum_of(*lengths).alias("text_chars"),
    )


def _sum_of(*amounts: Column) -> Column:
    return sum(F.coalesce(F.sum(amount.cast("long")), F.lit(0)) for amount in amounts)


def validate_and_report(model: Model, output_dir: str, as_of: date) -> DataFrame:
    """Check the tables, then define and export the views and their top-ten lists.

    Findings are written first, as `checks`, and remove nothing from the reports. Each view is
    computed once and stored as Parquet, from which its export, its list and its row count are
    taken. The `run_report` is written last and returned.
    """
    issues = {check.name: check.count(model).toDF("amount") for check in SUITE}
    findings = write_result(union_with_label("name", issues), output_dir, "checks")
    views = register_views(model, as_of)

    def export(name: str) -> tuple[str, DataFrame]:
        stored = write_result(views[name], output_dir, VIEW_PREFIX + name)
        write_csv(stored, output_dir, VIEW_PREFIX + name)
        if top_ten := _RANKINGS.get(name):
            write_csv(top_ten(stored), output_dir, top_ten.__name__)
        return name, count_rows(stored, "amount")

    sizes = union_with_label("name", dict(run_concurrently(model.spark, export, views)))
    report = union_with_label("stage", {"check": findings, "view": sizes})
    return write_result(report, output_dir, "run_report")

"""Entry points for the batch jobs.

Each job reads from `data_dir` and writes to `output_dir`, which defaults to a new directory under
the cluster's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.dates import REPORT_DATE
from sitewarden.model import Model
from sitewarden.operators.frames import count_rows, union_with_label
from sitewarden.plans import (
    closing,
    consolidation,
    csv_ingest,
    loading,
    publishing,
    reporting,
)
from sitewarden.schema import (
    CSV_LINES,
    EQUIPMENT_UPDATES,
    INSPECTION_UPLOADS,
    INSPECTIONS,
    TABLES_BY_NAME,
    TRAINING_SESSIONS,
)
from sitewarden.session import shuffle_partitions
from sitewarden.sources import csv_files, csv_folders, csv_records
from sitewarden.sources.parquet import (
    read_on_all_cores,
    read_table,
    write_result,
    write_table,
)
from sitewarden.sources.workspace import output_folder


def model_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the seven tables with recomputed due dates and statuses, and return row counts."""
    output_dir = output_folder(spark, "model_rebuild", data_dir, output_dir)
    return loading.row_counts(
        loading.rebuild_tables(Model.read(spark, data_dir), output_dir, as_of)
    )


def table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = INSPECTIONS.name,
    append: bool = False,
) -> DataFrame:
    """Overwrite or append to a table in `output_dir` from `data_dir`, and return its row count."""
    output_dir = output_folder(spark, "table_load", data_dir, output_dir)
    source_df = read_table(spark, data_dir, TABLES_BY_NAME[table])
    written_df = write_table(
        source_df, output_dir, TABLES_BY_NAME[table], append=append
    )
    return union_with_label("table_name", {table: count_rows(written_df, "row_count")})


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return loading.row_counts(Model.read(spark, data_dir)).select(
        "table_name", "row_count"
    )


def bucketed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the large tables by join key and use them to compute activity counts per site.

    `buckets` defaults to the session's shuffle partition count.
    """
    output_dir = output_folder(spark, "bucketed_load", data_dir, output_dir)
    buckets = buckets or shuffle_partitions(spark)
    bucketed_tables = loading.bucket_by_join_keys(
        Model.read(spark, data_dir), output_dir, buckets
    )
    return loading.site_activity(bucketed_tables)


def csv_full_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into seven typed tables and return line reconciliation counts."""
    output_dir = output_folder(spark, "csv_full_load", data_dir, output_dir)
    return csv_ingest.load_export(
        read_on_all_cores(spark, data_dir, CSV_LINES), output_dir
    )


def load_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files in `data_dir` that are named after their tables, as in `csv_full_load`.

    Columns are matched by each file's header, and quoted values may span lines. Files without a
    valid header are skipped and listed in the `refused_files` table.
    """
    output_dir = output_folder(spark, "load_csv_folder", data_dir, output_dir)
    export = csv_folders.read_export(spark, data_dir)
    write_result(export.refused_files, output_dir, "refused_files")
    return csv_ingest.load_export(export.records, output_dir, keep_text=False)


def branch_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored tables merged with a branch office's export, and return the key map."""
    output_dir = output_folder(spark, "branch_consolidation", data_dir, output_dir)
    export_df = read_on_all_cores(spark, data_dir, CSV_LINES)
    return consolidation.merge_branch(
        Model.read(spark, data_dir), export_df, output_dir
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Apply the month's equipment updates and inspection uploads; publish tables, checks and views.

    Updates and uploads are read from `deliveries_dir`, which defaults to `data_dir`.
    """
    output_dir = output_folder(spark, "month_end_close", data_dir, output_dir)
    updates_df, uploads_df = (
        read_table(spark, deliveries_dir or data_dir, source_table)
        for source_table in (EQUIPMENT_UPDATES, INSPECTION_UPLOADS)
    )
    return closing.close_month(
        Model.read(spark, data_dir), updates_df, uploads_df, output_dir, as_of
    )


def csv_scan(
    spark: SparkSession, data_dir: str, table: str = TRAINING_SESSIONS.name
) -> DataFrame:
    """Return one table's well-formed, typed records from the CSV export without writing them."""
    table_schema = TABLES_BY_NAME[table]
    lines_df = csv_records.data_lines(
        read_table(spark, data_dir, CSV_LINES), table_schema
    )
    return (
        csv_records.parse_lines(lines_df, table_schema)
        .where("fault IS NULL")
        .select(table_schema.columns)
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's inspection records to their schema types and flag invalid fields."""
    lines_df = csv_records.data_lines(
        read_table(spark, data_dir, CSV_LINES), INSPECTIONS
    )
    records_df = csv_records.split_lines(lines_df, INSPECTIONS).where("is_record")
    return csv_records.conform_types(
        records_df.select("line_id", *INSPECTIONS.columns), INSPECTIONS
    )


def load_equipment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load the equipment CSVs in `data_dir` into a typed dashboard table, adding days overdue."""
    output_dir = output_folder(spark, "load_equipment_files", data_dir, output_dir)
    return csv_ingest.load_equipment_files(
        csv_files.read_lines(spark, data_dir), output_dir, as_of
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export and compute the five key measures by industry."""
    output_dir = output_folder(spark, "dashboard_refresh", data_dir, output_dir)
    return csv_ingest.refresh_dashboard(
        read_on_all_cores(spark, data_dir, CSV_LINES), output_dir
    )


def materialize_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Materialize the six views as dashboard tables, with a control total for each."""
    output_dir = output_folder(spark, "materialize_views", data_dir, output_dir)
    return reporting.materialize_views(Model.read(spark, data_dir), output_dir, as_of)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Export all tables and views as CSV folders, then read the tables back to compute metrics."""
    output_dir = output_folder(spark, "csv_export", data_dir, output_dir)
    return reporting.export_csv(Model.read(spark, data_dir), output_dir, as_of)


def validate_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run the full reporting pipeline: five checks, six exported views and three top-ten lists."""
    output_dir = output_folder(spark, "validate_and_report", data_dir, output_dir)
    return reporting.validate_and_report(Model.read(spark, data_dir), output_dir, as_of)


def validated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their descendants, and publish the remaining consistent data."""
    output_dir = output_folder(spark, "validated_publish", data_dir, output_dir)
    return publishing.publish(Model.read(spark, data_dir), output_dir)

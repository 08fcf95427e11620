"""Entry points for the data quality jobs. Each reads the stored tables from `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.dates import REPORT_DATE
from sitewarden.functions.draws import DEFAULT_SEED
from sitewarden.model import Model
from sitewarden.quality import (
    audits,
    checks,
    consistency,
    duplicates,
    profile,
    repairs,
    sampling,
)
from sitewarden.schema import CSV_LINES
from sitewarden.sources.parquet import read_table
from sitewarden.sources.workspace import output_folder


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five pre-reporting data quality checks and return their issue counts."""
    return checks.count_issues(Model.read(spark, data_dir))


def dq_orphaned_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment rows whose site id is null or has no matching site."""
    return checks.count_issues(Model.read(spark, data_dir), [checks.ORPHANED_EQUIPMENT])


def dq_missing_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose name is null, empty or only spaces."""
    return checks.count_issues(Model.read(spark, data_dir), [checks.MISSING_NAMES])


def dq_duplicate_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits with duplicate inspection records."""
    return checks.count_issues(
        Model.read(spark, data_dir), [checks.DUPLICATE_INSPECTIONS]
    )


def dq_illogical_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment rows whose next due date precedes their install date."""
    return checks.count_issues(
        Model.read(spark, data_dir), [checks.ILLOGICAL_DUE_DATES]
    )


def dq_invalid_technician(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections whose technician id is null or has no matching technician."""
    return checks.count_issues(Model.read(spark, data_dir), [checks.INVALID_TECHNICIAN])


def dq_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail each of the five checks, so that they can be fixed."""
    return checks.list_violations(Model.read(spark, data_dir))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the seven primary keys as if the incoming CSV export were appended."""
    return audits.check_primary_keys(
        Model.read(spark, data_dir), read_table(spark, data_dir, CSV_LINES)
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations for each of the model's six relationships."""
    return audits.check_foreign_keys(Model.read(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and maximum-length violations for every column."""
    return audits.columns(Model.read(spark, data_dir))


def audit_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that reports group incorrectly because of case or surrounding spaces."""
    return audits.find_code_variants(Model.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts and ranges for every column."""
    return profile.column_profile(Model.read(spark, data_dir))


def inspection_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspections with install date, hire date, deficiency count or result conflicts."""
    return consistency.inspection_conflicts(Model.read(spark, data_dir))


def last_inspection_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find equipment whose stored last inspection differs from history and recompute its status."""
    return consistency.last_inspection_reconciliation(
        Model.read(spark, data_dir), as_of
    )


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's number of late-entered inspections and longest entry delay."""
    return consistency.late_entries(Model.read(spark, data_dir).inspections)


def dedupe_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated inspections and return the duplicate groups."""
    output_dir = output_folder(spark, "dedupe_inspections", data_dir, output_dir)
    return duplicates.dedupe_inspections(
        Model.read(spark, data_dir).inspections, output_dir
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer accounts by fuzzy name matching."""
    return duplicates.cluster_duplicate_customers(Model.read(spark, data_dir).customers)


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with duplicate accounts merged into the first; return closed accounts."""
    output_dir = output_folder(spark, "merge_duplicate_customers", data_dir, output_dir)
    return repairs.merge_duplicate_customers(Model.read(spark, data_dir), output_dir)


def repair_code_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with all codes in their canonical spelling, so rows group correctly."""
    output_dir = output_folder(spark, "repair_code_spellings", data_dir, output_dir)
    return repairs.repair_code_spellings(Model.read(spark, data_dir), output_dir)


def inspection_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible 2% audit sample of inspections, stratified by technician and result."""
    return sampling.audit_sample(Model.read(spark, data_dir).inspections, seed=seed)

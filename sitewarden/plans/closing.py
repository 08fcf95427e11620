"""Month-end close: apply equipment updates and inspection uploads, then run checks and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.maintenance.changes import apply_changes
from sitewarden.maintenance.due_dates import with_due_status
from sitewarden.maintenance.uploads import is_incomplete, with_defaults
from sitewarden.model import Model
from sitewarden.operators.ordering import next_free_key, add_row_numbers
from sitewarden.operators.rollup import roll_up
from sitewarden.operators.salting import SaltedJoin
from sitewarden.quality.checks import count_issues
from sitewarden.reports.views import VIEW_PREFIX, build_views
from sitewarden.schema import CUSTOMERS, INSPECTIONS, VISIT_COLUMNS
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_result
from sitewarden.sources.releases import new_release
from sitewarden.sources.workspace import materialize

# Valid but duplicate reports: they count toward the last inspection date but are not appended.
_ALREADY_STORED = "already_stored"
_SAVED_TWICE = "saved_twice"


def close_month(
    model: Model,
    updates_df: DataFrame,
    uploads_df: DataFrame,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Publish the seven tables, `checks` and the six views as one release, and return a summary.

    Equipment updates are applied first, so a report may reference equipment added this month.
    Reports that are not appended go to the release's quarantine with a reason. The close is
    idempotent: rerunning it on the new tables with the same inputs changes nothing.
    """
    spark = model.spark
    first_id = next_free_key(model.inspections, INSPECTIONS.key)
    updated_model = model.replace(
        equipment=materialize(apply_changes(model.equipment, updates_df))
    )
    reports_df = materialize(_validate_reports(updated_model, uploads_df, as_of))
    new_reports_df = with_defaults(reports_df.where(F.isnull("reason")))
    new_inspections_df = add_row_numbers(
        new_reports_df, INSPECTIONS.key, ["recorded_at", "upload_id"], start=first_id
    )
    closed_model = updated_model.replace(
        equipment=with_due_status(
            _update_last_inspection_dates(updated_model.equipment, reports_df), as_of
        ),
        inspections=model.inspections.union(
            new_inspections_df.select(INSPECTIONS.columns)
        ),
    )
    with new_release(spark, output_dir) as release:
        written_model = closed_model.write(release.published)
        write_result(
            reports_df.dropna(subset="reason"), release.quarantine, "inspection_uploads"
        )
        results = {
            VIEW_PREFIX + name: view
            for name, view in build_views(written_model, as_of).items()
        }
        results["checks"] = count_issues(written_model)
        run_concurrently(
            spark, lambda n: write_result(results[n], release.published, n), results
        )

    measures = [
        tallies.ITEM_COUNT,
        tallies.OVERDUE_COUNT,
        tallies.INSPECTION_COUNT.alias("appended_inspections"),
        tallies.DEFICIENCY_TOTAL.alias("deficiencies_found"),
    ]
    summary_model = written_model.where(INSPECTIONS, F.col(INSPECTIONS.key) >= first_id)
    return roll_up(
        summary_model,
        measures,
        [CUSTOMERS["region"], CUSTOMERS["industry"]],
        keep_orphans=True,
    )


def _validate_reports(model: Model, uploads_df: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate the reports and add a rejection `reason`, which is null for those to append."""
    reports_df = materialize(uploads_df.distinct())
    visit_keys = list(VISIT_COLUMNS)
    visits_df = materialize(
        reports_df.groupBy(visit_keys).agg(F.min("upload_id").alias("first_upload"))
    )
    existing_df = model.inspections.select(
        *visit_keys, F.lit(True).alias("is_stored")
    ).distinct()
    lookups = [
        (
            ["equipment_id"],
            model.equipment.select("equipment_id", F.lit(True).alias("has_item")),
        ),
        (
            ["technician_id"],
            model.technicians.select("technician_id", F.lit(True).alias("known")),
        ),
        (visit_keys, visits_df.join(existing_df, visit_keys, "left")),
    ]
    enriched_df = reports_df
    for keys, lookup_df in lookups:
        enriched_df = SaltedJoin(reports_df, keys)(enriched_df, lookup_df, "left")
    reason = (
        F.when(is_incomplete(), "missing_field")
        .when(F.isnull("has_item"), "unknown_equipment")
        .when(F.isnull("known"), "unknown_technician")
        .when(F.col("inspection_date") > as_of, "future_date")
        .when(F.col("is_stored"), _ALREADY_STORED)
        .when(F.col("upload_id") > F.col("first_upload"), _SAVED_TWICE)
    )
    return enriched_df.select(*reports_df.columns, reason.alias("reason"))


def _update_last_inspection_dates(
    equipment_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    valid_df = reports_df.where(
        F.isnull("reason") | F.col("reason").isin(_ALREADY_STORED, _SAVED_TWICE)
    )
    latest_df = valid_df.groupBy("equipment_id").agg(
        F.max("inspection_date").alias("reported")
    )
    last_inspection = F.greatest("last_inspection_date", "reported")
    joined_df = equipment_df.join(latest_df, "equipment_id", "left")
    return joined_df.withColumn("last_inspection_date", last_inspection)

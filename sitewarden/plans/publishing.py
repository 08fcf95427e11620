"""Publish a consistent model, quarantining invalid rows and their descendants.

A release becomes current only after it passes all five data quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden import schema
from sitewarden.model import Model
from sitewarden.operators.frames import union_by_name, union_with_label
from sitewarden.operators.salting import SaltedJoin
from sitewarden.quality import checks
from sitewarden.schema import Table
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_result, write_table
from sitewarden.sources.releases import Release, ReleaseRejectedError, new_release

LOST_PARENT = "lost_parent"


def publish(model: Model, output_dir: str) -> DataFrame:
    """Write and promote a new release, and return published and quarantined counts per table."""
    spark, summaries = model.spark, []
    with new_release(spark, output_dir) as release:
        for level in schema.DEPENDENCY_LEVELS:
            summaries += run_concurrently(
                spark, lambda t: (t.name, _publish_table(model, t, release)), level
            )
        issue_counts_df = checks.count_issues(Model.read(spark, release.published))
        if issues := dict(issue_counts_df.where(F.col("issues_found") > 0).collect()):
            raise ReleaseRejectedError(
                f"{release.published} was not published: {issues}"
            )
    return union_with_label("table_name", dict(summaries))


def _publish_table(model: Model, table: Table, release: Release) -> DataFrame:
    published_model = Model.read(model.spark, release.published)
    df = _with_own_fault(model, table)
    for parent in table.parents:
        parent_keys_df = published_model[parent].select(
            parent.key, F.lit(True).alias("has_parent")
        )
        orphan_reason = F.when(
            F.col("has_parent").isNull(), f"{LOST_PARENT}:{parent.name}"
        )
        df = SaltedJoin(model[table], [parent.key])(df, parent_keys_df, "left")
        df = df.select(
            *table.columns, F.coalesce("reason", orphan_reason).alias("reason")
        )

    reason = F.col("reason")
    quarantine_df = write_result(
        df.where(reason.isNotNull()), release.quarantine, table.name
    )
    valid_df = model[table].join(quarantine_df, table.key, "left_anti")
    published_df = write_table(valid_df, release.published, table)
    return union_by_name([published_df, quarantine_df]).agg(
        F.count("*").alias("input_rows"),
        F.count_if(~reason.startswith(LOST_PARENT)).alias("own_fault_rows"),
        F.count_if(reason.startswith(LOST_PARENT)).alias("lost_parent_rows"),
        F.count_if(reason.isNull()).alias("published_rows"),
    )


def _with_own_fault(model: Model, table: Table) -> DataFrame:
    """Add a `reason` column naming the check each row fails, or null. Parents are not checked."""
    df = model[table]
    if table is schema.INSPECTIONS:
        check = checks.DUPLICATE_INSPECTIONS
        df = check.with_groups(model, "left")
        reason = F.when(F.col(table.key) > F.col("lowest_id"), check.name)
    else:
        row_checks = [
            c
            for c in checks.SUITE
            if isinstance(c, checks.RowCheck) and c.table is table
        ]
        reason = F.coalesce(
            *[F.when(c.is_faulty(), c.name) for c in row_checks], F.lit(None)
        )
    return df.select(*table.columns, reason.cast("string").alias("reason"))

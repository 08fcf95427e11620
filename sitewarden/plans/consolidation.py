"""Merge a branch office's export into the stored model, remapping its branch-local keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Model
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.frames import union_by_name, union_with_label
from sitewarden.operators.ordering import next_free_key, add_row_numbers
from sitewarden.operators.salting import SaltedJoin
from sitewarden.plans.csv_ingest import ValidatedExport, to_quarantine_rows
from sitewarden.schema import DEPENDENCY_LEVELS, TABLES, TECHNICIANS, Table
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_result
from sitewarden.sources.releases import ReleaseRejectedError, new_release
from sitewarden.sources.workspace import materialize

REJECTED = "refused"

_NEW_KEY_PREFIX = "new_"


def merge_branch(model: Model, export_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the existing and branch rows as one release, and return its `key_map`.

    A record is rejected if it lacks a required value or references a record that was not accepted.
    Accepted records get the next available keys, ordered by their original keys. Every run starts
    from the stored tables, so reruns do not create duplicates.
    """
    spark = model.spark
    validated_export = ValidatedExport(export_df)
    accepted_dfs = {}
    rejected_dfs = [validated_export.rejected()]

    def stage_table(table: Table) -> None:
        checked_df = materialize(
            _validate_records(validated_export.records(table), table, accepted_dfs)
        )
        rejected_dfs.append(to_quarantine_rows(checked_df, REJECTED, F.col("fault")))
        valid_df = checked_df.where(F.isnull("fault")).drop("line_text")
        first_key = next_free_key(model[table], table.key)
        accepted_dfs[table] = add_row_numbers(
            valid_df, _NEW_KEY_PREFIX + table.key, [table.key], start=first_key
        )

    for level in DEPENDENCY_LEVELS:
        run_concurrently(spark, stage_table, level)
    branch_model = Model(spark, lambda table: _remap_keys(accepted_dfs[table], table))
    with new_release(spark, output_dir) as release:
        merged_model = Model(spark, lambda t: model[t].union(branch_model[t])).write(
            release.published
        )
        write_result(union_by_name(rejected_dfs), release.quarantine, "csv_lines")
        keys_df = union_with_label(
            "table_name", {t.name: _keys(accepted_dfs[t], t) for t in TABLES}
        )
        key_map_df = write_result(keys_df, release.published, "key_map")
        _validate_key_integrity(merged_model, key_map_df)
    return key_map_df


def _validate_records(
    records_df: DataFrame, table: Table, accepted_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Fill in defaults, look up the new parent keys and record any validation error in `fault`."""
    df = records_df.fillna(
        {f.name: f.default for f in table.fields if f.default is not None}
    )
    errors = [
        F.when(F.isnull(f.name), f"empty: {f.name}") for f in table.fields if f.required
    ]
    for parent in table.parents:
        new_keys_df = accepted_dfs[parent].select(
            parent.key, _NEW_KEY_PREFIX + parent.key
        )
        df = SaltedJoin(records_df, [parent.key])(df, new_keys_df, "left")
        errors.append(
            F.when(
                F.isnull(_NEW_KEY_PREFIX + parent.key),
                f"no accepted record: {parent.key}",
            )
        )
    return df.withColumn("fault", F.coalesce(*errors))


def _remap_keys(records_df: DataFrame, table: Table) -> DataFrame:
    new_keys = {t.key: F.col(_NEW_KEY_PREFIX + t.key) for t in (table, *table.parents)}
    return records_df.withColumns(new_keys).select(table.columns)


def _keys(records_df: DataFrame, table: Table) -> DataFrame:
    foreign_keys = dict.fromkeys(
        ["new_parent_id", "new_technician_id"], F.lit(None).cast("long")
    )
    for parent in table.parents:
        name = "new_technician_id" if parent is TECHNICIANS else "new_parent_id"
        foreign_keys[name] = F.col(_NEW_KEY_PREFIX + parent.key)
    primary_keys = {
        "branch_id": F.col(table.key),
        "new_id": F.col(_NEW_KEY_PREFIX + table.key),
    }
    return records_df.select(
        [key.alias(name) for name, key in (primary_keys | foreign_keys).items()]
    )


def _validate_key_integrity(model: Model, key_map_df: DataFrame) -> None:
    """Reject the release if a table has duplicate keys or a new row has an invalid foreign key."""
    # New keys are greater than all existing keys, so the minimum marks where the new rows start.
    min_new_keys = dict(key_map_df.groupBy("table_name").min("new_id").collect())
    inserted_dfs = {
        table: model[table].where(F.col(table.key) >= min_new_keys[table.name])
        for table in TABLES
        if table.name in min_new_keys
    }
    violation_counts = run_concurrently(
        model.spark,
        lambda t: _count_key_violations(model[t], t, inserted_dfs).first(),
        TABLES,
    )
    if issues := {
        violation: count
        for row in violation_counts
        for violation, count in row.asDict().items()
        if count
    }:
        raise ReleaseRejectedError(f"the combined tables were not published: {issues}")


def _count_key_violations(
    df: DataFrame, table: Table, inserted_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Return one row counting the table's duplicate-key rows and its orphaned new child rows."""
    child_dfs = {
        child.name: inserted_dfs[child]
        for child in inserted_dfs
        if table in child.parents
    }
    sources = {"holders": df, **child_dfs}
    keys_df = union_by_name(
        source_df.select(table.key, F.lit(1).alias(name))
        for name, source_df in sources.items()
    )
    key_count = F.col("holders")
    violations = {f"repeated {table.key}": F.when(key_count > 1, key_count)}
    is_orphan = key_count.isNull() | F.isnull(table.key)
    for child in child_dfs:
        violations[f"unknown {table.key} in {child}"] = F.when(is_orphan, F.col(child))
    counts_df = aggregate_skewed_groups(
        keys_df, [table.key], dict.fromkeys(sources, F.sum)
    )
    return counts_df.agg(
        *[F.sum(count).alias(violation) for violation, count in violations.items()]
    )

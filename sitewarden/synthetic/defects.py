"""Inject known defects into table copies to verify that the data quality checks detect them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Model
from sitewarden.operators.frames import count_rows, union_by_name, union_with_label
from sitewarden.operators.ordering import add_row_numbers
from sitewarden.quality import checks
from sitewarden.schema import CUSTOMERS, EQUIPMENT, INSPECTIONS, SITES, Table
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_table

_MAX_KEY = 2**63 - 1


def inject_orphans(
    model: Model, table: Table, parent: Table, condition: Column
) -> DataFrame:
    """Set the foreign key of matching rows to a key that does not exist in `parent`."""
    unused_key = _find_unused_key_range(model[parent], parent.key, F.lit(1))
    return model[table].withColumn(
        parent.key, F.when(condition, unused_key).otherwise(F.col(parent.key))
    )


def inject_blanks(
    model: Model, table: Table, column: str, condition: Column
) -> DataFrame:
    """Append a copy of each matching row with a new key and an empty string in `column`."""
    df = model[table]
    return df.unionByName(
        _copy_with_new_keys(df, table.key, condition).withColumn(column, F.lit(""))
    )


def inject_duplicates(model: Model, table: Table, condition: Column) -> DataFrame:
    """Append a copy of each matching row with a new key."""
    return model[table].unionByName(
        _copy_with_new_keys(model[table], table.key, condition)
    )


def _copy_with_new_keys(df: DataFrame, key: str, condition: Column) -> DataFrame:
    first_key = _find_unused_key_range(df, key, F.count_if(condition))
    return add_row_numbers(df.where(condition), key, [key], start=first_key)


def _find_unused_key_range(df: DataFrame, key: str, count_expr: Column) -> int:
    """Return the first of `count_expr` consecutive unused keys.

    The range lies above the maximum key, or below the minimum if that would overflow.
    """
    min_key, max_key, num_keys = (
        df.agg(F.min(key), F.max(key), count_expr).fillna(0).first()
    )
    return max_key + 1 if max_key + num_keys < _MAX_KEY else min_key - num_keys


def defect_drill(model: Model, output_dir: str, key_interval: int = 100) -> DataFrame:
    """Write copies with orphans, blank names and duplicates, and count issues before and after.

    A defect is injected for each row whose key is a multiple of `key_interval`. Injecting into an
    existing orphan or duplicate group does not increase the issue count.
    """

    def is_selected(table: Table) -> Column:
        return F.col(table.key) % key_interval == 0

    injectors = {
        EQUIPMENT: lambda: inject_orphans(
            model, EQUIPMENT, SITES, is_selected(EQUIPMENT)
        ),
        CUSTOMERS: lambda: inject_blanks(
            model, CUSTOMERS, "customer_name", is_selected(CUSTOMERS)
        ),
        INSPECTIONS: lambda: inject_duplicates(
            model, INSPECTIONS, is_selected(INSPECTIONS)
        ),
    }
    corrupted_tables = run_concurrently(
        model.spark,
        lambda t: (t.name, write_table(injectors[t](), output_dir, t)),
        injectors,
    )
    corrupted_model = model.replace(**dict(corrupted_tables))

    target_checks = (
        checks.ORPHANED_EQUIPMENT,
        checks.MISSING_NAMES,
        checks.DUPLICATE_INSPECTIONS,
    )
    injected_counts = {
        c.title: count_rows(model[c.table].where(is_selected(c.table)), "rows")
        for c in target_checks
    }
    metrics = {
        "planted": union_with_label("check_name", injected_counts),
        "issues_before": checks.count_issues(model, target_checks),
        "issues_after": checks.count_issues(corrupted_model, target_checks),
    }
    return (
        union_by_name(
            counts.toDF("check_name", name) for name, counts in metrics.items()
        )
        .groupBy("check_name")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )

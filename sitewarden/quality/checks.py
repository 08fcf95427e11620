"""The five data quality checks run before reporting. They report issues without modifying data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.text import is_blank
from sitewarden.model import Model
from sitewarden.operators.combining import duplicate_groups
from sitewarden.operators.frames import count_rows, union_with_label
from sitewarden.operators.relationships import find_orphans
from sitewarden.operators.salting import SizedShuffleJoin
from sitewarden.schema import (
    CUSTOMERS,
    EQUIPMENT,
    INSPECTIONS,
    SITES,
    TECHNICIANS,
    VISIT_COLUMNS,
    Table,
)


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one table, with a machine-readable `name` and a display `title`."""

    name: str
    title: str
    table: Table

    @abstractmethod
    def violations(self, model: Model) -> DataFrame:
        """Return the rows that violate the rule."""

    def count(self, model: Model) -> DataFrame:
        """Return a single row with the issue count in `issues_found`."""
        return count_rows(self.violations(model), "issues_found")


@dataclass(frozen=True)
class RowCheck(Check):
    """Finds invalid rows using a row-level predicate."""

    is_faulty: Callable[[], Column]

    def violations(self, model: Model) -> DataFrame:
        return model[self.table].where(self.is_faulty())


@dataclass(frozen=True)
class ParentCheck(Check):
    """Finds rows whose foreign key is null or has no match in `parent`."""

    parent: Table

    def violations(self, model: Model) -> DataFrame:
        return find_orphans(model, self.table, self.parent)

    def count(self, model: Model) -> DataFrame:
        rows_per_key = model[self.table].groupBy(self.parent.key).count()
        issue_count = F.coalesce(F.sum("count"), F.lit(0)).alias("issues_found")
        return rows_per_key.join(model[self.parent], self.parent.key, "left_anti").agg(
            issue_count
        )


@dataclass(frozen=True)
class DuplicateCheck(Check):
    """Finds duplicates on `columns`. Each duplicate group is one issue, regardless of its size."""

    columns: tuple[str, ...]

    def groups(self, model: Model) -> DataFrame:
        return duplicate_groups(model[self.table], self.columns, self.table.key)

    def with_groups(self, model: Model, how: str) -> DataFrame:
        """Join the table's rows to their duplicate groups."""
        df = model[self.table]
        groups = self.groups(model).hint("shuffle_hash")
        return SizedShuffleJoin(df, self.columns, match_nulls=True)(df, groups, how)

    def violations(self, model: Model) -> DataFrame:
        return self.with_groups(model, "left_semi")

    def count(self, model: Model) -> DataFrame:
        return count_rows(self.groups(model), "issues_found")


ORPHANED_EQUIPMENT = ParentCheck(
    "orphaned_equipment", "Orphaned Equipment (broken FK)", EQUIPMENT, SITES
)
MISSING_NAMES = RowCheck(
    "missing_names",
    "Customers Missing Name",
    CUSTOMERS,
    lambda: is_blank("customer_name"),
)
DUPLICATE_INSPECTIONS = DuplicateCheck(
    "duplicate_inspections", "Duplicate Inspections", INSPECTIONS, VISIT_COLUMNS
)
ILLOGICAL_DUE_DATES = RowCheck(
    "illogical_due_dates",
    "Illogical Due Dates",
    EQUIPMENT,
    lambda: F.col("next_due_date") < F.col("install_date"),
)
INVALID_TECHNICIAN = ParentCheck(
    "invalid_technician",
    "Inspections With Invalid Technician",
    INSPECTIONS,
    TECHNICIANS,
)

SUITE = (
    ORPHANED_EQUIPMENT,
    MISSING_NAMES,
    DUPLICATE_INSPECTIONS,
    ILLOGICAL_DUE_DATES,
    INVALID_TECHNICIAN,
)


def count_issues(model: Model, checks: Sequence[Check] = SUITE) -> DataFrame:
    """Return one row per check with its issue count, including checks with no issues."""
    return union_with_label(
        "check_name", {check.title: check.count(model) for check in checks}
    )


def list_violations(model: Model, checks: Sequence[Check] = SUITE) -> DataFrame:
    """Return the table name and primary key of every invalid row, once per failed check."""
    violations = {
        check.title: check.violations(model).select(
            F.lit(check.table.name).alias("table_name"),
            F.col(check.table.key).alias("row_id"),
        )
        for check in checks
    }
    return union_with_label("check_name", violations)

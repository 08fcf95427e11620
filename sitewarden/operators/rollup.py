"""Aggregate fact tables by attributes of their ancestor tables.

Measures are rolled up one relationship at a time and aggregated by parent key *before* each
join. Map-side aggregation therefore reduces a site, customer or technician with a third of all
rows to just a few. Facts that share a parent are unioned and aggregated rather than joined, which
avoids fan-out and joins each parent only once.

Pre-aggregation barely helps when grouping by technician *and* by an ancestor of equipment. In that
case the equipment attributes are looked up first and added to the inspections in one salted join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Filters, Model
from sitewarden.operators.frames import union_by_name
from sitewarden.operators.groups import GroupingSets, aggregate_grouping_sets
from sitewarden.operators.relationships import slice_model, with_dimensions
from sitewarden.operators.salting import SaltedJoin
from sitewarden.schema import TABLES, Attribute, Table

# Distinguishes the key of a parent that is not yet joined from an attribute with the same name.
_JOIN_KEY_PREFIX = "_link_"
_INHERITED_PREFIX = "_brought_"


@dataclass(frozen=True)
class Tally:
    """An integer measure over a table: a per-row value (default 1) and an aggregate function."""

    name: str
    table: Table
    amount: Callable[[], Column] = lambda: F.lit(1)
    combine: Callable[[str], Column] = F.sum

    @classmethod
    def of(
        cls, table: Table, column: str, combine: Callable[[str], Column] = F.sum
    ) -> Tally:
        """Create a measure that aggregates `column` and is named after it."""
        return cls(column, table, lambda: F.col(column), combine)

    def alias(self, name: str) -> Tally:
        return replace(self, name=name)

    def weighted(self, weight_col: str) -> Tally:
        """Return this measure weighted by `weight_col`. A weight of -1 retracts a row."""
        return replace(
            self, amount=lambda: self.amount().cast("long") * F.col(weight_col)
        )


def roll_up(
    model: Model,
    measures: Sequence[Tally],
    by: Sequence[Attribute] = (),
    *,
    filters: Filters | None = None,
    grains: GroupingSets | None = None,
    keep_orphans: bool = False,
) -> DataFrame:
    """Aggregate the measures for each non-empty `by` group. A measure with no rows is 0.

    Args:
        filters: One predicate per table. Filters cascade to descendant tables, dropping rows
            with no matching ancestor row, but never affect ancestor or sibling tables.
        grains: Named grouping sets over the `by` names. Each is aggregated separately and
            labelled in a `grain` column; attributes outside the set are null.
        keep_orphans: Group rows with a missing parent under null attributes instead of
            dropping them.
    """
    filters = filters or {}
    for attribute in by:
        _require_ancestor(measures, attribute.table)
    if cross_parent_attrs := _get_cross_parent_attributes(measures[0].table, by):
        model, filters = slice_model(model, filters), {}
        model, by = _denormalize_attributes(
            model, measures[0].table, by, cross_parent_attrs, keep_orphans
        )
    for table, condition in filters.items():
        model = model.where(table, condition)

    path = _path(measures, [*(attribute.table for attribute in by), *filters])
    required_parents = _path(measures, list(filters)) if keep_orphans else path
    measure_dfs = _select_measure_values(model, measures, by, path)
    for parent in path:
        lookup_df = model[parent].select(
            _parent_join_key(parent), *_carried(parent, by, path)
        )
        how = "inner" if parent in required_parents else "left"
        measure_dfs = _roll_up_to_parent(
            measure_dfs, measures, lookup_df, how, _plan_salted_join(model, parent, by)
        )

    group_cols = [attribute.name for attribute in by]
    agg_exprs = [
        F.coalesce(m.combine(m.name), F.lit(0)).alias(m.name) for m in measures
    ]
    if grains is None:
        return union_by_name(measure_dfs).groupBy(*group_cols).agg(*agg_exprs)
    return aggregate_grouping_sets(union_by_name(measure_dfs), grains, *agg_exprs)


def with_totals(model: Model, table: Table, measures: Sequence[Tally]) -> DataFrame:
    """Return every row of `table` with measures aggregated over its descendants, or 0 if none."""
    _require_ancestor(measures, table)
    path = _path(measures, [table])
    measure_dfs = _select_measure_values(model, measures, (), path)
    for parent in path[:-1]:
        lookup_df = model[parent].select(
            _parent_join_key(parent), *_carried(parent, (), path)
        )
        measure_dfs = _roll_up_to_parent(measure_dfs, measures, lookup_df, "inner")
    totals_df = _aggregate_measures(measure_dfs, measures).withColumnRenamed(
        _JOIN_KEY_PREFIX + table.key, table.key
    )
    return (
        model[table]
        .join(totals_df, table.key, "left")
        .fillna(0, [m.name for m in measures])
    )


def _require_ancestor(measures: Sequence[Tally], table: Table) -> None:
    for measure in measures:
        if not measure.table.reaches(table):
            raise ValueError(
                f"{measure.name}: {measure.table.name} does not lead to {table.name}"
            )


def _get_cross_parent_attributes(
    fact: Table, by: Sequence[Attribute]
) -> list[Attribute]:
    """Return the parent attributes if `by` spans several parents, skipping any grouped by key."""
    attrs_by_parent = {p: [a for a in by if p.reaches(a.table)] for p in fact.parents}
    if sum(map(bool, attrs_by_parent.values())) < 2:
        return []
    grouped_by_key = {attribute.table for attribute in by if attribute.is_key}
    return [
        a
        for parent, attributes in attrs_by_parent.items()
        if parent not in grouped_by_key
        for a in attributes
    ]


def _denormalize_attributes(
    model: Model,
    fact: Table,
    by: Sequence[Attribute],
    inherited_attrs: Sequence[Attribute],
    keep_orphans: bool,
) -> tuple[Model, list[Attribute]]:
    """Join the inherited attributes onto the fact table and return the updated model and `by`."""
    aliased_attrs = [
        attribute.alias(_INHERITED_PREFIX + attribute.name)
        for attribute in inherited_attrs
    ]
    denormalized_df = with_dimensions(
        model, fact, aliased_attrs, keep_orphans=keep_orphans
    )
    by = [
        (
            Attribute(fact, a.name, _INHERITED_PREFIX + a.name)
            if a in inherited_attrs
            else a
        )
        for a in by
    ]
    return model.replace(**{fact.name: denormalized_df}), by


def _path(measures: Sequence[Tally], targets: Sequence[Table]) -> list[Table]:
    """Return the ancestor tables on the path from the facts to the targets, in join order."""
    direct_parents = [
        parent for measure in measures for parent in measure.table.parents
    ]
    return [
        table
        for table in reversed(TABLES)
        if any(p.reaches(table) for p in direct_parents)
        and any(map(table.reaches, targets))
    ]


def _parent_join_key(parent: Table) -> Column:
    return F.col(parent.key).alias(_JOIN_KEY_PREFIX + parent.key)


def _carried(
    table: Table, by: Sequence[Attribute], path: Sequence[Table]
) -> list[Column]:
    """Return a table's grouping columns: its `by` attributes and its foreign keys along `path`."""
    attribute_cols = [attribute.column for attribute in by if attribute.table is table]
    return attribute_cols + [
        _parent_join_key(parent) for parent in table.parents if parent in path
    ]


def _select_measure_values(
    model: Model,
    measures: Sequence[Tally],
    by: Sequence[Attribute],
    path: Sequence[Table],
) -> list[DataFrame]:
    """Select the grouping columns and per-row measure values from each fact table."""
    return [
        model[fact].select(
            *_carried(fact, by, path),
            *[
                m.amount().cast("long").alias(m.name)
                for m in measures
                if m.table is fact
            ],
        )
        for fact in dict.fromkeys(measure.table for measure in measures)
    ]


def _aggregate_measures(
    measure_dfs: Sequence[DataFrame], measures: Sequence[Tally]
) -> DataFrame:
    df = union_by_name(measure_dfs)
    present_measures = {
        measure.name: measure for measure in measures if measure.name in df.columns
    }
    group_cols = [column for column in df.columns if column not in present_measures]
    return df.groupBy(*group_cols).agg(
        *[m.combine(name).alias(name) for name, m in present_measures.items()]
    )


def _plan_salted_join(
    model: Model, parent: Table, by: Sequence[Attribute]
) -> SaltedJoin | None:
    """Return a salted join if `by` includes a child's key, since pre-aggregation leaves skew."""
    for attribute in by:
        child = attribute.table
        if attribute.is_key and parent in child.parents:
            child_df = model[child].select(attribute.column, _parent_join_key(parent))
            return SaltedJoin(child_df, child_df.columns[1:])
    return None


def _roll_up_to_parent(
    measure_dfs: Sequence[DataFrame],
    measures: Sequence[Tally],
    lookup_df: DataFrame,
    how: str,
    salted_join: SaltedJoin | None = None,
) -> list[DataFrame]:
    """Aggregate and join the DataFrames that contain the join key, `lookup_df`'s first column."""
    # Union facts only if their remaining join keys match; otherwise a later join could drop rows.
    dfs_by_join_keys = defaultdict(list)
    for df in measure_dfs:
        dfs_by_join_keys[
            frozenset(c for c in df.columns if c.startswith(_JOIN_KEY_PREFIX))
        ].append(df)

    join_key, result_dfs = lookup_df.columns[0], []
    for join_keys, dfs in dfs_by_join_keys.items():
        if join_key in join_keys:
            totals_df = _aggregate_measures(dfs, measures)
            joined_df = (
                salted_join(totals_df, lookup_df, how)
                if salted_join
                else totals_df.join(lookup_df, join_key, how)
            )
            dfs = [joined_df.drop(join_key)]
        result_dfs += dfs
    return result_dfs

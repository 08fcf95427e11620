"""Join dimension attributes and propagate filters along the model's foreign key relationships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitewarden.model import Filters, Model
from sitewarden.operators.salting import SaltedJoin, salted_join
from sitewarden.schema import Attribute, Table


def with_dimensions(
    model: Model,
    table: Table,
    attributes: Sequence[Attribute],
    *,
    keep_orphans: bool = True,
) -> DataFrame:
    """Enrich `table` with attributes from its ancestors, joining only the required tables.

    Ancestors are joined to each other first, so the largest table is shuffled once per direct
    parent. Rows with an unmatched foreign key get nulls for the affected attributes, or are
    dropped if `keep_orphans` is false.
    """
    for attribute in attributes:
        if not any(parent.reaches(attribute.table) for parent in table.parents):
            raise ValueError(
                f"{attribute.table.name} is not an ancestor of {table.name}"
            )

    df = model[table]
    for parent in table.parents:
        parent_cols = [a.column for a in attributes if a.table is parent]
        inherited = [
            a for a in attributes if a.table is not parent and parent.reaches(a.table)
        ]
        if parent_cols or inherited:
            lookup = with_dimensions(
                model, parent, inherited, keep_orphans=keep_orphans
            )
            lookup = lookup.select(
                parent.key, *parent_cols, *[a.name for a in inherited]
            )
            join = SaltedJoin(model[table], [parent.key])
            df = join(df, lookup, "left" if keep_orphans else "inner")
    return df.select(
        *model[table].columns, *[attribute.name for attribute in attributes]
    )


def slice_model(model: Model, filters: Filters) -> Model:
    """Filter the given tables and propagate the filters to all their descendants.

    Filters propagate from parent to child only, dropping rows without a matching parent.
    Tables with no filtered ancestor keep their orphan rows.
    """

    def load_filtered_table(table: Table) -> DataFrame:
        df = model[table].where(filters[table]) if table in filters else model[table]
        for parent in table.parents:
            if any(map(parent.reaches, filters)):
                join = SaltedJoin(model[table], [parent.key])
                df = join(df, filtered_model[parent].select(parent.key), "left_semi")
        return df.select(model[table].columns)

    filtered_model = Model(model.spark, load_filtered_table)
    return filtered_model


def find_orphans(model: Model, table: Table, parent: Table) -> DataFrame:
    """Return the rows of `table` whose foreign key to `parent` is null or unmatched."""
    df = model[table]
    return salted_join(df, model[parent].select(parent.key), [parent.key], "left_anti")

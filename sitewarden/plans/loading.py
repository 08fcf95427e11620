"""Table loads: full rebuilds and bucketing for fast joins."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.compliance import is_overdue
from sitewarden.maintenance.due_dates import with_due_status
from sitewarden.model import Model
from sitewarden.operators.frames import count_rows, explode_rows, union_with_label
from sitewarden.schema import (
    EQUIPMENT,
    INCIDENTS,
    INSPECTIONS,
    SITES,
    TABLES,
    Field,
    Table,
)
from sitewarden.session import run_concurrently
from sitewarden.sources.bucketed import BucketedTable, read_bucketed, write_bucketed

# The most frequently used join key of each large table.
JOIN_KEYS = {
    SITES: "site_id",
    EQUIPMENT: "site_id",
    INCIDENTS: "site_id",
    INSPECTIONS: "equipment_id",
}


def rebuild_tables(model: Model, output_dir: str, as_of: date) -> Model:
    """Overwrite the seven tables with all rows of `model`, recomputing due dates and statuses."""
    return model.replace(equipment=with_due_status(model.equipment, as_of)).write(
        output_dir
    )


def row_counts(model: Model) -> DataFrame:
    """Return each table's row count, plus the overdue count for equipment."""
    counts = {table.name: count_rows(model[table], "row_count") for table in TABLES}
    counts[EQUIPMENT.name] = model.equipment.agg(
        F.count("*").alias("row_count"), F.count_if(is_overdue()).alias("overdue_rows")
    )
    return union_with_label("table_name", counts)


def compute_column_checksums(model: Model) -> DataFrame:
    """Return each column's non-null count and exact sum, for reconciling two copies of the data.

    Dates are summed as days since the Unix epoch, and strings as their lengths in code points.
    """

    def build_checksum_exprs(field: Field) -> dict[str, Column]:
        to_numeric = (
            F.length if field.is_text else F.unix_date if field.is_date else F.col
        )
        total = F.coalesce(
            F.sum(to_numeric(field.name).cast("decimal(28,3)")), F.lit(0)
        )
        return {
            "column_name": F.lit(field.name),
            "value_count": F.count(field.name),
            "control_total": total.cast("decimal(38,3)"),
        }

    checksums = {
        t.name: model[t].select(explode_rows(*map(build_checksum_exprs, t.fields)))
        for t in TABLES
    }
    return union_with_label("table_name", checksums)


def bucket_by_join_keys(
    model: Model, output_dir: str, num_buckets: int
) -> dict[Table, BucketedTable]:
    """Write the large tables bucketed by join key, with the same bucket count, and return them."""

    def bucket_table(table: Table) -> tuple[Table, BucketedTable]:
        join_key = JOIN_KEYS[table]
        return table, write_bucketed(
            model[table], output_dir, table.name, join_key, num_buckets
        )

    return dict(run_concurrently(model.spark, bucket_table, JOIN_KEYS))


def read_bucketed_tables(
    spark: SparkSession, data_dir: str
) -> dict[Table, BucketedTable]:
    """Read the tables written by `bucket_by_join_keys`, including in a later session."""
    return {table: read_bucketed(spark, data_dir, table.name) for table in JOIN_KEYS}


def site_activity(tables: Mapping[Table, BucketedTable]) -> DataFrame:
    """Return the equipment, inspection and incident counts for every site."""
    equipment_df = tables[EQUIPMENT].rows.select("equipment_id", "site_id")
    equipment_by_site = _with_child_count(
        equipment_df, tables[INSPECTIONS], "inspections"
    ).groupBy("site_id")
    inspection_counts_df = equipment_by_site.agg(
        F.sum("inspections").alias("inspection_count")
    )
    sites_df = _with_child_count(
        tables[SITES].rows.select("site_id"), tables[EQUIPMENT], "total_equipment"
    )
    sites_df = sites_df.join(inspection_counts_df, "site_id", "left").fillna(
        0, "inspection_count"
    )
    return _with_child_count(sites_df, tables[INCIDENTS], "incident_count")


def _with_child_count(
    parent_df: DataFrame, child_table: BucketedTable, output_col: str
) -> DataFrame:
    """Add each parent's child row count. Only the hot keys' partial counts are shuffled."""
    splits = {"_ordinary": child_table.ordinary, "_hot": child_table.hot}
    for count_col, split_df in splits.items():
        counts_df = split_df.groupBy(child_table.key).agg(F.count("*").alias(count_col))
        parent_df = parent_df.join(counts_df, child_table.key, "left")
    return parent_df.withColumn(output_col, F.coalesce(*splits, F.lit(0))).drop(*splits)

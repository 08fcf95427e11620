"""Consecutive row numbering that scales to groups of any size.

Rows are range-partitioned on both the group keys and the sort keys, so a skewed group is split
into slices according to its size. Only one summary row per slice and group goes through a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.operators.groups import join_groups
from sitewarden.sources.workspace import materialize

SLICE_ID = "_slice"
SLICE_POSITION = "_place"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` into evenly sized slices sorted by `order_by`, which must have no ties.

    `SLICE_ID` increases across slices, and `SLICE_POSITION` increments by 1 within a slice. Range
    boundaries are sampled, so the result is materialized to keep them the same for all readers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_ID: F.spark_partition_id(),
                SLICE_POSITION: F.monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, beginning at `start` in each `within` group.

    `order_by` must have no ties within a group. If `size` is given, a column of that name
    holds the group's row count.
    """
    sliced = assign_range_slices(df, [*within, *order_by])
    slice_stats = sliced.groupBy(*within, SLICE_ID).agg(
        F.count("*").alias("_rows"), F.min(SLICE_POSITION).alias("_first_place")
    )
    group_window = Window.partitionBy(*within)
    preceding_count = F.sum("_rows").over(group_window.orderBy(SLICE_ID)) - F.col(
        "_rows"
    )
    size_cols = [F.sum("_rows").over(group_window).alias(size)] if size else []
    offsets = slice_stats.select(
        *within,
        SLICE_ID,
        (preceding_count - F.col("_first_place")).alias("_shift"),
        *size_cols,
    )
    return (
        join_groups(sliced, materialize(offsets), [*within, SLICE_ID])
        .withColumn(output_col, F.col(SLICE_POSITION) + F.col("_shift") + start)
        .drop(SLICE_ID, SLICE_POSITION, "_shift")
    )


def running_max(
    df: DataFrame, output_col: str, value_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the running maximum of `value_col` as `output_col`. `order_by` must have no ties."""
    sliced = assign_range_slices(df, order_by)
    slice_maxima = sliced.groupBy(SLICE_ID).agg(F.max(value_col).alias("_peak"))
    preceding_window = Window.orderBy(SLICE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = slice_maxima.select(
        SLICE_ID, F.max("_peak").over(preceding_window).alias("_carried")
    )
    slice_running_max = F.max(value_col).over(
        Window.partitionBy(SLICE_ID).orderBy(SLICE_POSITION)
    )
    return (
        sliced.join(materialize(prefix_maxima), SLICE_ID)
        .withColumn(output_col, F.greatest(slice_running_max, "_carried"))
        .drop(SLICE_ID, SLICE_POSITION, "_carried")
    )


def cross_join_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join `df` with already distinct `values` to fill missing combinations in a report.

    Uses an equi-join on the values' row numbers, so neither side has to fit on one executor.
    """
    numbered = add_row_numbers(values, "_value_no", values.columns)
    # Start at 0, which matches no row, so the sequence does not descend when `values` is empty.
    row_numbers = F.sequence(F.lit(0), F.lit(numbered.count()))
    replicated = df.withColumn("_value_no", F.explode(row_numbers))
    return replicated.join(numbered, "_value_no").drop("_value_no")


def next_free_key(df: DataFrame, key: str) -> int:
    """Return the maximum `key` plus 1, or 1 if `df` is empty."""
    max_key = df.agg(F.max(key)).first()[0]
    return 1 if max_key is None else max_key + 1

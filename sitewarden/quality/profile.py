"""Column profiling: summary statistics for sanity-checking a data load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.sketches import (
    distinct_sketch,
    estimate_distinct_from_sketches,
)
from sitewarden.model import Model
from sitewarden.operators.frames import union_with_label
from sitewarden.schema import TABLES, Field, Table

# Pre-merge sketches into this many groups so no single task has to merge one per input split.
_MERGE_GROUPS = 256


def column_profile(model: Model) -> DataFrame:
    """Return row, null and approximate distinct counts, date range and max length per column."""
    partials = union_with_label(
        "table_name", {t.name: _partial_profiles(model, t) for t in TABLES}
    )
    # Sketches ignore the empty string, so add it to the distinct count when present.
    has_empty_string = F.coalesce((F.min("shortest_text") == 0).cast("long"), F.lit(0))
    return partials.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - F.col("value_count")).alias("null_count"),
        (estimate_distinct_from_sketches("sketch") + has_empty_string).alias(
            "distinct_count"
        ),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("longest_text").alias("longest_text"),
    )


def _partial_profiles(model: Model, table: Table) -> DataFrame:
    """Return stats per column and merge group. An extra empty group covers empty tables."""
    df = model[table]
    stats = F.array(*[_column_stats(field) for field in table.fields]).alias("figures")
    grouped = df.withColumn("share", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "share"
    )
    partials = grouped.agg(stats).drop("share").unionByName(df.limit(0).agg(stats))
    return partials.select(F.inline("figures"))


def _column_stats(field: Field) -> Column:
    value = F.col(field.name)
    date_value = value if field.is_date else F.lit(None).cast("date")
    length = F.length(value) if field.is_text else F.lit(None).cast("int")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        distinct_sketch(value, field.data_type).alias("sketch"),
        F.min(date_value).alias("min_date"),
        F.max(date_value).alias("max_date"),
        F.min(length).alias("shortest_text"),
        F.max(length).alias("longest_text"),
    )

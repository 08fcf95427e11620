"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ROWS_PER_TASK = 500_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, prepending a column `label` that names each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator expression that expands each input row into `rows` in a single pass."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(name))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count that uses every core and lets each partition fit in memory.

    Spark sizes partitions by compressed bytes, which packs too many narrow rows into each. This
    triggers a row count instead, so `df` should be materialized.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, -(-df.count() // _ROWS_PER_TASK))

"""Helpers for seeded data generation. Values are generated on the executors by hashing row keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.draws import SeededSampler
from sitewarden.operators.ordering import add_row_numbers
from sitewarden.session import shuffle_partitions
from sitewarden.sources.workspace import materialize

ColumnRules = Callable[[SeededSampler], Mapping[str, Column]]

_POOL_ROWS_PER_PARTITION = 8


def generate_table(
    spark: SparkSession, key: str, num_rows: int, build_columns: ColumnRules, seed: int
) -> DataFrame:
    """Generate a table with keys from 1 to `num_rows` and the columns from `build_columns`."""
    return (
        spark.range(1, num_rows + 1)
        .toDF(key)
        .withColumns(dict(build_columns(SeededSampler(seed, [key]))))
    )


def generate_children(
    parent_df: DataFrame,
    key: str,
    child_count: Callable[[SeededSampler], Column],
    build_columns: ColumnRules,
    seed: int,
) -> DataFrame:
    """Generate a random number of rows per parent, with consecutive keys from 1 in parent order.

    The first column of `parent_df` must be its key. Parent columns are retained and available to
    `build_columns`.
    """
    parent_key = parent_df.columns[0]
    exploded_df = (
        parent_df.withColumn(
            "_children", child_count(SeededSampler(seed, [parent_key]))
        )
        .where(F.col("_children") > 0)
        .select(
            *parent_df.columns,
            F.explode(F.sequence(F.lit(1), "_children")).alias("_slot"),
        )
    )
    child_df = add_row_numbers(exploded_df, key, [parent_key, "_slot"]).drop("_slot")
    return child_df.withColumns(dict(build_columns(SeededSampler(seed, [key]))))


def join_random_rows(
    df: DataFrame, key: str, pool_df: DataFrame, seed: int
) -> DataFrame:
    """Join each row to a uniformly sampled row of `pool_df`.

    An empty pool yields no rows. A small pool is replicated until it has several join keys per
    shuffle partition, which avoids skew when Spark does not broadcast it.
    """
    indexed_pool_df = materialize(add_row_numbers(pool_df, "_ticket", pool_df.columns))
    pool_size = max(indexed_pool_df.count(), 1)
    num_replicas = -(
        -_POOL_ROWS_PER_PARTITION
        * shuffle_partitions(pool_df.sparkSession)
        // pool_size
    )
    replica_keys = F.explode(
        F.sequence("_ticket", F.lit(pool_size * num_replicas), F.lit(pool_size))
    )
    join_key = SeededSampler(seed, [key]).integer(
        ",".join(pool_df.columns), 1, pool_size * num_replicas
    )
    keyed_df = df.withColumn("_ticket", join_key)
    return keyed_df.join(
        indexed_pool_df.withColumn("_ticket", replica_keys), "_ticket"
    ).drop("_ticket")

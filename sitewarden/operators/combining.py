"""High-cardinality aggregation, where there are nearly as many groups as rows.

A plain `groupBy` builds a hash table per input split for partial aggregation, which barely
reduces such data. These operators repartition first, with a partition count based on row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.operators.frames import estimate_partition_count
from sitewarden.operators.salting import find_hot_keys


def aggregate_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a materialized `df` by `keys`, pre-aggregating hot keys before the shuffle.

    Args:
        aggregations: Aggregate function for each value column. Each must support re-aggregating
            its own partial results, as `sum`, `min` and `bool_or` do.
        spread_by: Keys to partition by, defaulting to all of `keys`. A downstream window or join
            on these needs no further shuffle.
    """
    spread_by = spread_by or keys
    num_partitions = estimate_partition_count(df)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    df = df.select(*keys, *aggregations)
    key_hash = F.xxhash64(*spread_by)
    if hot_hashes := list(find_hot_keys(df.select(key_hash), num_partitions)):
        pre_aggregated = (
            df.where(key_hash.isin(hot_hashes)).groupBy(*keys).agg(*agg_exprs)
        )
        df = df.where(~key_hash.isin(hot_hashes)).union(pre_aggregated)
    return df.repartition(num_partitions, *spread_by).groupBy(*keys).agg(*agg_exprs)


def duplicate_groups(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return duplicated `keys` with their row count (`copies`) and minimum ID (`lowest_id`)."""
    agg_input = df.withColumns({"copies": F.lit(1), "lowest_id": F.col(id_col)})
    groups = aggregate_skewed_groups(
        agg_input, keys, {"copies": F.sum, "lowest_id": F.min}
    )
    return groups.where(F.col("copies") > 1)

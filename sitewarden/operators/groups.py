"""Per-group operators that avoid a window over the whole group.

A window shuffles all rows of a group to one task. These operators aggregate instead, which
reduces hot keys map-side, and join the result back where row-level output is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GroupingSets = Mapping[str, Sequence[str]]


def aggregate_grouping_sets(
    rows: DataFrame, grains: GroupingSets, *aggregates: Column
) -> DataFrame:
    """Aggregate by multiple named grouping sets in a single pass.

    The first column, `grain`, names the grouping set. Grouping columns not in that set are null.
    """
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    labels = []
    for name, grain in grains.items():
        grouping_id = sum(
            2**bit for bit, c in enumerate(reversed(columns)) if c not in grain
        )
        labels.append(F.when(F.grouping_id() == grouping_id, name))
    grouped = rows.groupingSets([list(grain) for grain in grains.values()], *columns)
    result = grouped.agg(*aggregates, F.coalesce(*labels).alias("grain"))
    return result.select("grain", *result.columns[:-1])


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame with one row per group, using null-safe equality on `keys`.

    Unlike a plain join on top of the aggregate that produced `groups`, this reshuffles both
    sides, which lets adaptive query execution split skewed partitions. Use `SaltedJoin` instead
    if one group may hold a large share of a fact table.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def top_k(
    rows: DataFrame, order_by: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the top `k` rows with a leading 1-based `rank`. Only these are ranked in one task."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1 in the column `rank`.

    For `k` up to 1,000 Spark also applies the limit before the shuffle (`WindowGroupLimit`),
    so each map task emits at most `k` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= k)

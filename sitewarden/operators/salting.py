"""Salted joins that distribute the rows of a hot key across many tasks.

Row-level joins cannot reduce skew by pre-aggregating. Adaptive query execution splits some skewed
partitions, but it depends on the session configuration and detects skew by size in bytes, so it
can miss duplicate rows, which compress very well. A salted join has neither limitation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.operators.frames import estimate_partition_count
from sitewarden.operators.groups import join_groups
from sitewarden.session import shuffle_partitions
from sitewarden.sources.filesystem import input_files_hash

_SALT = "_lane"

# Sample fraction and thresholds for hot key detection. A key is hot if it would fill the given
# fraction of an average partition and occurs often enough to rule out sampling noise.
_PROBED_SHARE = 0.01
_HOT_KEY_PARTITION_FRACTION = 0.25
_FEWEST_SIGHTINGS = 20

_SALTS_PER_PARTITION = 8
_PROBE_CACHE_SIZE = 256


def find_hot_keys(
    key_df: DataFrame, num_partitions: int | None = None
) -> dict[Hashable, float]:
    """Map each hot key in a single-column DataFrame to its estimated fraction of the rows.

    Returns at most four keys per partition. `num_partitions` defaults to the session's shuffle
    partition count. Results are cached, so the same files are sampled only once.
    """
    spark = key_df.sparkSession
    cache_key = spark, key_df.semanticHash(), input_files_hash(key_df)
    return _probe(
        _SkewProbe(
            key_df,
            cache_key,
            num_partitions or shuffle_partitions(spark),
            _PROBED_SHARE,
        )
    )


class SaltedJoin:
    """A reusable salted join on `keys` for rows of `table`, whose first column is the row ID.

    Rows with a hot key are hashed into salt buckets, and the matching lookup row is replicated
    for each bucket. The choice of hot keys affects only load balancing, never the result. Detecting
    them scans the key columns of `table` once, so it should already be materialized.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ):
        self._row_id = table.columns[0]
        self._match_nulls = match_nulls
        self._keys = {key: table.schema[key].dataType for key in keys}
        # Hot key hashes by salt count, which scales with key frequency. Rounding up to a power of
        # two limits the CASE branches and keeps the replicated rows below 2 * total_salts.
        self._hot = defaultdict(list)
        total_salts = _SALTS_PER_PARTITION * shuffle_partitions(table.sparkSession)
        for key_hash, fraction in find_hot_keys(table.select(self._digest())).items():
            self._hot[2 ** math.ceil(math.log2(total_salts * fraction))].append(
                key_hash
            )

    def __call__(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from the table to `lookup_df` (inner, left, left semi or left anti)."""
        if not self._hot:
            return self._join(df, lookup_df, list(self._keys), how)

        cases = [
            F.when(self._digest().isin(hashes), num_salts)
            for num_salts, hashes in self._hot.items()
        ]
        num_salts = F.coalesce(*cases, F.lit(1))
        row_salt = F.pmod(F.hash(self._row_id), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        df = df.withColumn(_SALT, row_salt)
        lookup_df = lookup_df.withColumn(_SALT, all_salts)
        return self._join(df, lookup_df, [*self._keys, _SALT], how).drop(_SALT)

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        join_fn = join_groups if self._match_nulls else type(df).join
        return join_fn(df, lookup_df, keys, how)

    def _digest(self) -> Column:
        # Cast so that equal keys hash the same on both sides, even if one is int and one is long.
        return F.xxhash64(
            *[F.col(key).try_cast(dtype) for key, dtype in self._keys.items()]
        )


class SizedShuffleJoin(SaltedJoin):
    """A `SaltedJoin` for a lookup that grows with the table and has the same key types.

    Both sides are always repartitioned, with a partition count based on the table's row count.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ):
        super().__init__(table, keys, match_nulls=match_nulls)
        self._tasks = estimate_partition_count(table)

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if not self._match_nulls:
            df, lookup_df = (
                side.repartition(self._tasks, *keys) for side in (df, lookup_df)
            )
            return df.join(lookup_df, keys, how)
        # Struct equality is null-safe per field. Joining on `<=>` would trigger another shuffle.
        aliases = {key: f"_group_{key}" for key in keys}
        left_key = F.struct(*keys)
        right_key = F.struct(*[F.col(aliases[key]).alias(key) for key in keys])
        lookup_df = lookup_df.withColumnsRenamed(aliases).repartition(
            self._tasks, right_key
        )
        joined_df = df.repartition(self._tasks, left_key).join(
            lookup_df, left_key == right_key, how
        )
        return joined_df.drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Apply a one-off `SaltedJoin` to a materialized DataFrame whose first column is the row ID."""
    return SaltedJoin(df, keys, match_nulls=match_nulls)(df, lookup_df, how)


@dataclass(frozen=True)
class _SkewProbe:
    column: DataFrame = field(compare=False)
    source: Hashable
    partitions: int
    share: float


@lru_cache(_PROBE_CACHE_SIZE)
def _probe(probe: _SkewProbe) -> dict[Hashable, float]:
    sample_df = probe.column.toDF("value").sample(probe.share, seed=0)
    counts_df = sample_df.rollup("value").agg(
        F.count("*").alias("seen"), F.grouping_id().alias("all")
    )
    max_hot_keys = int(probe.partitions / _HOT_KEY_PARTITION_FRACTION)
    # The first row is the rollup's grand total, i.e. the sample size.
    rows = (
        counts_df.orderBy(F.desc("all"), F.desc("seen"))
        .limit(1 + max_hot_keys)
        .collect()
    )
    return {
        value: count / rows[0].seen
        for value, count, _ in rows[1:]
        if count >= max(_FEWEST_SIGHTINGS, rows[0].seen / max_hot_keys)
    }

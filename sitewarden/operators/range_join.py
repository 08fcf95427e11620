"""Range join that matches events to subsequent events within a given number of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.dates import days_between
from sitewarden.operators.salting import salted_join
from sitewarden.session import shuffle_partitions

_PERIOD = "_period"
_EARLIER = "_earlier_block"
_LATER = "_later_block"


def join_within_days(
    earlier: DataFrame,
    later: DataFrame,
    join_key: str,
    earlier_date_col: str,
    later_date_col: str,
    days: int,
    rows_per_block: int = 1000,
) -> DataFrame:
    """Join rows on `join_key` where the later date is 0 to `days` days after the earlier date.

    The first column of each side must be its row ID.

    Dates are binned and the bin is added to the join key, so only nearby rows are compared. If a
    key is hot within a bin, each side is also split into blocks of about `rows_per_block` rows,
    and each pair of blocks gets its own join key. This distributes a hot key's matches across
    the cluster, while other keys have a single block and need no block replication.
    """
    start_day = F.unix_date(earlier_date_col)
    bins = F.sequence(
        F.floor(start_day / (days + 1)), F.floor((start_day + days) / (days + 1))
    )
    sides = {
        _EARLIER: earlier.withColumn(_PERIOD, F.explode(bins)),
        _LATER: later.withColumn(
            _PERIOD, F.floor(F.unix_date(later_date_col) / (days + 1))
        ),
    }
    bin_keys = [join_key, _PERIOD]
    earlier_block_counts, later_block_counts = (
        df.groupBy(*bin_keys).agg(
            F.ceil(F.count("*") / rows_per_block).alias(block_col)
        )
        for block_col, df in sides.items()
    )
    block_counts = earlier_block_counts.join(later_block_counts, bin_keys)
    # The join output is much larger than its input, so Spark must not coalesce these partitions.
    num_partitions = shuffle_partitions(earlier.sparkSession)

    def partition_by_block_pair(block_col: str, other_block_col: str) -> DataFrame:
        df = sides[block_col]
        block_id = F.pmod(F.xxhash64(df.columns[0]), F.col(block_col)) + 1
        return (
            salted_join(df, block_counts, bin_keys)
            .withColumn(block_col, block_id)
            .withColumn(
                other_block_col, F.explode(F.sequence(F.lit(1), other_block_col))
            )
            .repartition(num_partitions, *bin_keys, _EARLIER, _LATER)
        )

    pairs = partition_by_block_pair(_EARLIER, _LATER).join(
        partition_by_block_pair(_LATER, _EARLIER), [*bin_keys, *sides]
    )
    is_in_range = days_between(earlier_date_col, later_date_col).between(0, days)
    return pairs.where(is_in_range).drop(_PERIOD, *sides)

"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

# 2**15 registers take at most 32 KiB and have a relative standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def distinct_sketch(value: Column, data_type: DataType | None = None) -> Column:
    """Aggregate values into an HLL sketch. `data_type` is required for dates and decimals."""
    if isinstance(data_type, DateType):
        value = F.unix_date(value)
    elif isinstance(data_type, DecimalType):
        value = value.cast("string")
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def estimate_distinct_from_sketches(sketch_col: str) -> Column:
    """Return an aggregate that merges a group's sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
    )

"""Deterministic random values from a seed and row key, independent of partitioning and retries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededSampler:
    """Samples values for rows identified by `row_key`. Different labels sample independently."""

    seed: int
    row_key: Sequence[str]

    def bits(self, label: str) -> Column:
        """Sample a uniform 64-bit integer."""
        return F.xxhash64(
            F.lit("/".join([str(self.seed), *self.row_key, label])), *self.row_key
        )

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def day(self, label: str, start: date, end: date) -> Column:
        """Sample a date uniformly from `start` to `end`, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(label, 0, (end - start).days).cast("int")
        )

    def chance(self, label: str, percent: int) -> Column:
        """Sample a boolean that is true with probability `percent` / 100."""
        return self.integer(label, 1, 100) <= percent

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Sample one of `values` uniformly."""
        return F.lit(list(values))[self.integer(label, 0, len(values) - 1).cast("int")]

    def weighted(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        sample = self.integer(label, 1, sum(weights.values()))
        upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
        return F.coalesce(
            *[F.when(sample <= bound, value) for value, bound in upper_bounds]
        )

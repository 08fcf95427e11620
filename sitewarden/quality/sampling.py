"""Stratified sampling of inspections for quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.draws import DEFAULT_SEED, SeededSampler
from sitewarden.operators.ordering import add_row_numbers


def audit_sample(
    inspections: DataFrame, one_in_n: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `ceil(stratum_size / one_in_n)` inspections per technician and result.

    Each stratum is sorted by a seeded hash and its first rows are selected, so the sample is
    uniform, without replacement, and independent of input order and partitioning.
    """
    stratum_keys = ["technician_id", "result"]
    sort_key = SeededSampler(seed, ["inspection_id"]).bits("audit").alias("ticket")
    ranked = add_row_numbers(
        inspections.select(*stratum_keys, "inspection_id", sort_key),
        "position",
        ["ticket", "inspection_id"],
        within=stratum_keys,
        start=0,
        size="stratum_size",
    )
    sampled = ranked.where(F.col("position") * one_in_n < F.col("stratum_size"))
    numbered = add_row_numbers(
        sampled.drop("ticket", "position"),
        "draw_no",
        ["inspection_id"],
        within=stratum_keys,
    )
    return numbered.select(*stratum_keys, "draw_no", "inspection_id", "stratum_size")

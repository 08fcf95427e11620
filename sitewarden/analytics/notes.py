"""Frequency analysis of technicians' inspection notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.text import folded_note
from sitewarden.operators.groups import top_k
from sitewarden.reports.rankings import TOP_N


def top_k_notes(inspections: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the `k` most frequent notes after normalizing case and whitespace.

    Counts are exact. Common notes are combined map-side before the shuffle and rare ones partition
    evenly, whereas per-task frequent-item sketches would all have to be merged in a single task.
    """
    counts = (
        inspections.where(F.col("notes").isNotNull())
        .groupBy(folded_note("notes").alias("note"))
        .agg(F.count("*").alias("note_count"))
        .where(F.col("note") != "")
    )
    return top_k(counts, [F.desc("note_count"), "note"], k, rank="note_rank")

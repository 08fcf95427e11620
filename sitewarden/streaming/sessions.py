"""Streaming sessionization of each technician's field reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.compliance import is_failure
from sitewarden.operators.frames import union_by_name
from sitewarden.sources.versioned import DELETED, KeyedTable
from sitewarden.streaming.base import StreamJob, deduplicate_stream

_SESSION_KEY = ["technician_id", "session_start"]


class WorkSessions(StreamJob):
    """Groups reports into sessions separated by more than `gap` of inactivity.

    Spark's `session_window` sorts all of a technician's reports in one task and, without a
    watermark, rewrites every session in every batch. This job instead pre-aggregates reports into
    one interval per tumbling window, then merges the intervals with the stored sessions.
    A late interval may extend or bridge existing sessions.
    """

    def __init__(
        self, uploads: DataFrame, output_dir: str, gap: timedelta = timedelta(hours=1)
    ):
        reports = uploads.select("upload_id", "technician_id", "recorded_at", "result")
        super().__init__(
            deduplicate_stream(reports.dropna(subset="technician_id"), "upload_id"),
            output_dir,
        )
        self._gap = gap
        self.sessions = KeyedTable(
            self.spark,
            f"{output_dir}/sessions",
            "technician_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
            "report_count long, failed_count long",
            _SESSION_KEY,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # A window is no longer than the gap, so all of its reports belong to the same session.
        tumbling_window = F.window(
            "recorded_at", f"{int(self._gap.total_seconds())} seconds"
        )
        new_intervals = batch.groupBy("technician_id", tumbling_window).agg(
            F.min("recorded_at").alias("session_start"),
            F.max("recorded_at").alias("session_end"),
            F.count("*").alias("report_count"),
            F.count_if(is_failure()).alias("failed_count"),
            F.lit(True).alias("is_new"),
        )
        technician_ids = batch.select("technician_id").distinct()
        stored = self.sessions.read(before=version).join(
            technician_ids, "technician_id", "left_semi"
        )
        intervals = self._with_merged_start(
            union_by_name([new_intervals.drop("window"), stored])
        )

        changed_sessions = (
            intervals.groupBy(
                "technician_id", F.col("merged_start").alias("session_start")
            )
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("report_count").alias("report_count"),
                F.sum("failed_count").alias("failed_count"),
                F.bool_or("is_new").alias("is_new"),
            )
            .where("is_new")
        )
        is_superseded = F.col("is_new").isNull() & (
            F.col("session_start") > F.col("merged_start")
        )
        tombstones = intervals.where(is_superseded).select(
            *_SESSION_KEY, F.lit(True).alias(DELETED)
        )
        self.sessions.upsert(union_by_name([changed_sessions, tombstones]), version)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _with_merged_start(self, intervals: DataFrame) -> DataFrame:
        """Add the merged session's start time to each new interval and stored session."""
        start = F.col("session_start")
        window = Window.partitionBy("technician_id").orderBy(start)
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_start = F.when(
            previous_end.isNull() | (start > previous_end + F.lit(self._gap)), start
        )
        return intervals.withColumn("opening", new_start).withColumn(
            "merged_start", F.max("opening").over(window)
        )

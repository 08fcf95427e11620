"""Base class and helpers for streaming jobs: startup, checkpoint recovery and idempotent writes.

Reports can arrive months late and must still be counted, so no watermark is set on their dates.
Each micro-batch writes its tables under its own version number. After a restart, Spark replays the
uncommitted batch with the same ID and rows, and the tables skip versions already written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitewarden.operators.groups import join_groups
from sitewarden.sources.versioned import KeyedTable
from sitewarden.sources.workspace import materialize, scratch_scope

# Use RocksDB to keep non-expiring state on disk instead of on the executor heap. No-data
# micro-batches are disabled because state eviction can wait for the next non-empty batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DEDUP_SALT_BUCKETS = 256


class StreamJob(ABC):
    """Base job that updates the tables in `output_dir` and resumes from a checkpoint there."""

    output_mode = "append"

    # Materializing a batch runs the stream's stateful operators exactly once, even on a replay, and
    # reading it back restores adaptive query execution, which stateful streams disable. A stateless
    # job that reads its batch only once can skip this.
    materializes_batch = True

    def __init__(self, stream: DataFrame, output_dir: str):
        self.spark = stream.sparkSession
        self._stream = stream
        self._output_dir = output_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write the batch's changes as `version`, reading only earlier versions of job tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches applied so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with _temporary_conf_defaults(self.spark, _STATE_SETTINGS):
            return writer.start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the job's result."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            df = (
                materialize(batch_df, reader=self.spark)
                if self.materializes_batch
                else batch_df
            )
            # Version 0 is reserved for a table's initial contents.
            self.apply(df, batch_id + 1)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set missing session configs so that a query can copy them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by `key`, no matter how late or how often a record is redelivered.

    Spark shuffles all duplicates of a key to one task before dropping them. Deduplicating within
    salt buckets first avoids skew when a stuck device resends the same report indefinitely.
    The salted state expires after a day, so only one entry per key is retained permanently. Its
    watermark is on the batch timestamp, so no row can be dropped as late.
    """
    temp_cols = {
        "_lane": F.spark_partition_id() % _DEDUP_SALT_BUCKETS,
        "_taken": F.current_timestamp(),
    }
    salted_df = stream.withColumns(temp_cols).withWatermark("_taken", "1 day")
    return (
        salted_df.dropDuplicatesWithinWatermark([key, "_lane"])
        .drop(*temp_cols)
        .dropDuplicates([key])
    )


def running_totals(
    table: KeyedTable, increments_df: DataFrame, version: int
) -> DataFrame:
    """Return the totals before `version` plus the increments, for the keys in `increments_df`."""
    value_cols = [
        column for column in increments_df.columns if column not in table.keys
    ]
    increments_df = materialize(increments_df)
    previous_df = table.read(before=version).select(increments_df.columns)
    matched_df = join_groups(
        previous_df, increments_df.select(table.keys), table.keys, "left_semi"
    )
    grouped = increments_df.unionByName(matched_df).groupBy(*table.keys)
    return grouped.agg(*[F.sum(column).alias(column) for column in value_cols])


def date_range(
    batch_df: DataFrame, date_col: Column, margin_days: int = 0
) -> list[Column]:
    """Return the batch's min and max dates, widened by `margin_days`, as literals for file pruning.

    Tables grow roughly in date order, so scans for a live batch can skip most historical files.
    """
    epoch_days = F.unix_date(date_col)
    bounds = (
        batch_df.agg(F.min(epoch_days) - margin_days, F.max(epoch_days) + margin_days)
        .fillna(0)
        .first()
    )
    return [F.date_from_unix_date(F.lit(bound)) for bound in bounds]

"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered Parquet directory, which becomes visible only once its commit
marker exists. An interrupted run therefore leaves the previous version readable. Rewriting the
latest version is a no-op, so micro-batch replays are idempotent. Each table supports one writer
at a time, and this module never deletes old versions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewarden.operators.frames import empty_frame
from sitewarden.operators.groups import join_groups
from sitewarden.sources.filesystem import create_marker, list_names, unique_path

# Tombstone flag: upserting a row with this column set to true deletes its key from the table.
DELETED = "is_deleted"

_CHANGES_PER_SNAPSHOT = 16
_PARTS_PER_MERGE = 8

# Holds an empty marker file per committed version. Markers are sharded into subdirectories of 100
# so that recent versions can be found without a full listing.
_COMMIT_MARKER_DIR = "_complete"
_MARKERS_PER_SHELF = 100


class Version(NamedTuple):
    number: int
    folder: str


def iter_versions_desc(
    spark: SparkSession, path: str, before: int | None = None
) -> Iterator[Version]:
    """Yield the committed versions under `path`, newest first, listing marker shards lazily."""
    limit = math.inf if before is None else before
    for shard in reversed(list_names(spark, f"{path}/{_COMMIT_MARKER_DIR}")):
        if int(shard) < limit:
            names = reversed(list_names(spark, f"{path}/{_COMMIT_MARKER_DIR}/{shard}"))
            versions = (
                Version(int(name.partition("-")[0]), f"{path}/{name}") for name in names
            )
            yield from (version for version in versions if version.number < limit)


def latest_version(
    spark: SparkSession, path: str, before: int | None = None
) -> Version | None:
    return next(iter_versions_desc(spark, path, before), None)


def next_version(spark: SparkSession, *paths: str) -> int:
    """Return the highest committed version across `paths` plus one, or 0 if there is none."""
    latest = filter(None, (latest_version(spark, path) for path in paths))
    return 1 + max((version.number for version in latest), default=-1)


def _list_versions_since(
    spark: SparkSession, path: str, base: Version | None, before: int | None
) -> list:
    """Return the committed versions newer than `base`."""
    base_number = base.number if base else -1
    return list(
        takewhile(
            lambda v: v.number > base_number, iter_versions_desc(spark, path, before)
        )
    )


@contextmanager
def new_version(spark: SparkSession, path: str, number: int) -> Iterator[str]:
    """Yield an output directory and commit it as version `number` if the block succeeds."""
    version_dir = unique_path(path, f"{number:010d}")
    yield version_dir
    shard = number - number % _MARKERS_PER_SHELF
    create_marker(
        spark,
        f"{path}/{_COMMIT_MARKER_DIR}/{shard:010d}/{version_dir.rpartition('/')[2]}",
    )


def _write_version_once(df: DataFrame, path: str, number: int) -> Version:
    spark = df.sparkSession
    latest = latest_version(spark, path)
    if latest and latest.number == number:
        return latest
    if latest and latest.number > number:
        raise ValueError(
            f"cannot write version {number}: {path} is at version {latest.number}"
        )
    with new_version(spark, path, number) as version_dir:
        df.write.parquet(version_dir)
    return Version(number, version_dir)


def _read_versions(
    spark: SparkSession, schema: StructType, parts: Sequence[Version]
) -> DataFrame:
    if not parts:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*[part.folder for part in parts])


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only table with tiered compaction.

    Every 8th version compacts the last 8 into one directory, every 64th the last 64, and so on.
    This keeps both the number of directories read and the write amplification logarithmic.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = _as_schema(schema)
        self._merged = f"{path}/merged"

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with `df` as version 0. Do nothing if the table exists."""
        if next_version(self._spark, self._path) == 0:
            self.append(df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from versions earlier than `before`."""
        return _read_versions(self._spark, self._schema, list(self._parts(before)))

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df` as `version` (by default the next one) and return that version's rows."""
        number = next_version(self._spark, self._path) if version is None else version
        committed = _write_version_once(
            _cast_to_schema(df, self._schema), self._path, number
        )
        if (span := _merged_span(number)) > 1:
            parts = takewhile(
                lambda part: part.number > number - span, self._parts(number + 1)
            )
            _write_version_once(
                _read_versions(self._spark, self._schema, list(parts)),
                self._merged,
                number,
            )
        return _read_versions(self._spark, self._schema, [committed])

    def _parts(self, before: int | None) -> Iterator[Version]:
        """Yield compacted and uncompacted parts covering each version once, newest first."""
        while compacted := latest_version(self._spark, self._merged, before):
            yield from _list_versions_since(self._spark, self._path, compacted, before)
            yield compacted
            before = compacted.number - _merged_span(compacted.number) + 1
        yield from iter_versions_desc(self._spark, self._path, before)


def _merged_span(number: int) -> int:
    """Return how many versions to compact at version `number`. Version 0 is never compacted."""
    span = 1
    while number and number % (span * _PARTS_PER_MERGE) == 0:
        span *= _PARTS_PER_MERGE
    return span


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only the changed rows, which readers merge with the latest snapshot.
    A new snapshot is written periodically to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._schema = _as_schema(schema)
        self.keys = list(keys)
        self._snapshots = f"{path}/snapshots"
        self._changes = f"{path}/changes"
        self._change_schema = (
            StructType(list(self._schema))
            .add(DELETED, "boolean")
            .add("_version", "long")
        )

    def next_version(self) -> int:
        return next_version(self._spark, self._snapshots, self._changes)

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with `df` as version 0. Do nothing if the table exists."""
        if self.next_version() == 0:
            _write_version_once(_cast_to_schema(df, self._schema), self._snapshots, 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just prior to version `before`."""
        snapshot, changes = self._parts(before)
        snapshot_df = _read_versions(self._spark, self._schema, snapshot)
        if not changes:
            return snapshot_df
        changes_df = _read_versions(self._spark, self._change_schema, changes)
        unchanged_df = join_groups(
            snapshot_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        if len(changes) > 1:
            latest_change = F.max_by(F.struct(*changes_df.columns), "_version").alias(
                "_newest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_change).select("_newest.*")
            )
        return unchanged_df.unionByName(
            changes_df.where(~F.col(DELETED)).select(snapshot_df.columns)
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one row per key as `version` (by default the next one) and return its changes."""
        number = self.next_version() if version is None else version
        is_deleted = (
            F.col(DELETED).eqNullSafe(True) if DELETED in df.columns else F.lit(False)
        )
        df = df.withColumns({DELETED: is_deleted, "_version": F.lit(number)})
        committed = _write_version_once(
            _cast_to_schema(df, self._change_schema), self._changes, number
        )
        if len(self._parts(number + 1)[1]) >= _CHANGES_PER_SNAPSHOT:
            _write_version_once(self.read(number + 1), self._snapshots, number)
        return _read_versions(self._spark, self._change_schema, [committed]).drop(
            "_version"
        )

    def _parts(self, before: int | None) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the change versions committed after it."""
        snapshot = latest_version(self._spark, self._snapshots, before)
        return [snapshot] if snapshot else [], _list_versions_since(
            self._spark, self._changes, snapshot, before
        )

"""An index of a stored table's distinct keys, partitioned and sorted for selective lookups."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.sources.versioned import latest_version, new_version

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


class KeyIndex:
    """The distinct rows of the file-backed `keys_df`, sorted by the integer expression `slot`.

    Each partition holds `slots_per_partition` consecutive slots. A lookup uses partition pruning,
    then Parquet statistics, to read only the relevant pages. The index is stored under `path` and
    rebuilt only when the table's files have changed.
    """

    def __init__(
        self, keys_df: DataFrame, slot: Column, slots_per_partition: int, path: str
    ):
        self.columns = keys_df.columns
        self.slot = slot
        self._per_folder = slots_per_partition
        spark = keys_df.sparkSession
        file_hashes_df = keys_df.select(
            F.xxhash64(*_FILE_METADATA_COLUMNS).alias("stamp")
        ).distinct()
        path = (
            f"{path}/files_{file_hashes_df.agg(F.hex(F.bit_xor('stamp'))).first()[0]}"
        )
        sort_cols = {"folder": F.floor(slot / slots_per_partition), "slot": slot}
        entries_df = keys_df.dropna().distinct().withColumns(sort_cols)
        if latest_version(spark, path) is None:
            with new_version(spark, path, 0) as folder:
                sorted_df = entries_df.hint("rebalance", "folder").sortWithinPartitions(
                    *sort_cols
                )
                sorted_df.write.parquet(folder, partitionBy="folder")
        index_folder = latest_version(spark, path).folder
        self._entries = spark.read.schema(entries_df.schema).parquet(index_folder)

    def keys_in(self, slots: Collection[int]) -> DataFrame:
        """Return the keys in any of the given slots."""

        def build_in_filter(column: str, values: Collection[int]) -> Column:
            return F.expr(
                f"{column} IN ({', '.join(map(str, sorted(values))) or 'NULL'})"
            )

        partitions = {slot // self._per_folder for slot in slots}
        predicate = build_in_filter("folder", partitions) & build_in_filter(
            "slot", slots
        )
        return self._entries.where(predicate).select(self.columns)

"""Tables bucketed by join key, which serves a similar purpose to a database index.

The bucket spec is stored next to the data, so any session can use it without a shared catalog.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.operators.salting import find_hot_keys
from sitewarden.sources.filesystem import qualified_path, read_text, write_text
from sitewarden.sources.parquet import table_path

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table whose `rows` can be joined and aggregated on `key` without a shuffle.

    Each bucket is read by one task regardless of size. To avoid stragglers, the same rows are also
    exposed as two subsets: `ordinary` is read by bucket, and `hot` (hot or null keys) in evenly
    sized splits. The files are sorted by key, so each subset skips most of the other's row groups.
    """

    key: str
    rows: DataFrame
    ordinary: DataFrame
    hot: DataFrame


def write_bucketed(
    df: DataFrame, folder: str, name: str, key: str, num_buckets: int
) -> BucketedTable:
    """Overwrite the table with `df`, bucketed and sorted by `key`, and read it back."""
    spark = df.sparkSession
    path = table_path(folder, name)
    layout = {"columns": df.schema.toDDL(), "key": key, "buckets": num_buckets}
    hot_keys = [value for value in find_hot_keys(df.select(key)) if value is not None]
    # Rebalancing gives a normal bucket one write task and one file, and a skewed bucket several.
    writer = (
        df.hint("rebalance", num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        _catalog_name(spark, path, layout), "parquet", "overwrite", path=path
    )
    write_text(
        spark, f"{path}/{_LAYOUT_FILE}", json.dumps({**layout, "hot_keys": hot_keys})
    )
    return read_bucketed(spark, folder, name)


def read_bucketed(spark: SparkSession, folder: str, name: str) -> BucketedTable:
    """Read a table written by `write_bucketed`, registering it in the session catalog if needed."""
    path = qualified_path(spark, table_path(folder, name))
    layout = json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    key = layout["key"]
    hot_keys = layout.pop("hot_keys")
    identifier = _catalog_name(spark, path, layout)
    location = json.dumps(path, ensure_ascii=False)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({layout['columns']}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']} BUCKETS "
        f"LOCATION {location}"
    )
    spark.catalog.refreshTable(identifier)
    df = spark.table(identifier)
    is_hot = F.isnull(key) | F.col(key).isin(hot_keys)
    unbucketed_df = spark.read.schema(df.schema).parquet(path)
    return BucketedTable(
        key, df, ordinary=df.where(~is_hot), hot=unbucketed_df.where(is_hot)
    )


def _catalog_name(spark: SparkSession, path: str, layout: dict) -> str:
    """Return a catalog table name that is unique to the path and layout."""
    hash_input = json.dumps([qualified_path(spark, path), layout])
    return f"bucketed_{hashlib.sha256(hash_input.encode()).hexdigest()[:32]}"

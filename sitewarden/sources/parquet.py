"""Read and write tables at `<folder>/<name>.parquet`, each a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.schema import Table

# A backlog larger than this is processed in multiple micro-batches.
DEFAULT_BATCH_BYTES = 64 * 2**30

# By default, a file stream ignores files modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table.name))


def read_on_all_cores(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table for CPU-heavy work, repartitioning only if most cores would be idle."""
    df = read_table(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = 2 * df.rdd.getNumPartitions() < num_cores
    return df.repartition(num_cores, table.key) if needs_repartition else df


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read the table as a stream: existing files first, then new files as they arrive."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = table_path(folder, f"{{{table.name}}}")
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(glob_pattern)


def write_result(
    df: DataFrame, folder: str, name: str, *, append: bool = False
) -> DataFrame:
    """Write `df` to the table `name` in overwrite or append mode, and read the table back."""
    path = table_path(folder, name)
    df.write.parquet(path, mode="append" if append else "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame, folder: str, table: Table, *, append: bool = False
) -> DataFrame:
    """Conform `df` to the table's declared columns, order and types, then call `write_result`."""
    typed_cols = [df[field.name].cast(field.data_type) for field in table.fields]
    return write_result(df.select(typed_cols), folder, table.name, append=append)

"""Read and write folders of UTF-8 CSV files, each with a header row."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewarden.functions.csv_fields import format_value
from sitewarden.schema import Table
from sitewarden.session import run_concurrently
from sitewarden.sources.csv_records import parse_lines
from sitewarden.sources.filesystem import file_size, list_names, rename, write_text
from sitewarden.sources.parquet import DEFAULT_BATCH_BYTES, MAX_FILE_AGE
from sitewarden.sources.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Most readers cannot split a file that may contain multiline quoted fields.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str, name: str, *, header: bool = True) -> str:
    """Overwrite the export `name` in `folder` with `df` and return its path.

    Strings are always quoted and null is an unquoted empty field, so null, empty and whitespace
    values stay distinct. Each task writes `part-*.csv` files of at most 250,000 rows, each with its
    own header. An empty DataFrame produces a single header-only file.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    header_line = ",".join(df.columns) + "\n" if header else ""
    fields = [format_value(df[field.name], field.dataType) for field in df.schema]
    file_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK % _ROWS_PER_FILE
    header_prefix = F.when(file_row_index == 0, header_line)
    writer = df.select(F.concat_ws("", header_prefix, F.concat_ws(",", *fields))).write
    writer = writer.mode("overwrite").option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.text(path, "none", lineSep="\n")

    # Spark's text writer does not support a custom file extension.
    def finalize_part_file(part_path: str) -> None:
        if file_size(spark, part_path) == 0:
            write_text(spark, part_path, header_line)
        rename(spark, part_path, part_path.removesuffix(".txt") + ".csv")

    part_paths = [
        f"{path}/{entry}" for entry in list_names(spark, path) if entry.endswith(".txt")
    ]
    run_concurrently(spark, finalize_part_file, part_paths)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read trusted CSV files by column position, failing fast on the first malformed value.

    Quoted fields may span lines, so each file is read by one task. Use `csv_folders.read_export`
    for very large or potentially malformed files.
    """
    # Spark reads any string equal to `nullValue` as null, so use a sentinel that cannot occur.
    return spark.read.schema(schema).csv(
        path,
        header=True,
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        charToEscapeQuoteEscaping='"',
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from `path` recursively, as input for `parse_files`."""
    return _with_source_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from files arriving anywhere under `folder`, as input for `parse_files`."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return _with_source_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def source_file_columns() -> list[Column]:
    """Return the `file_name`, `file_path` and `split_start` metadata columns of a text scan."""
    # Spark reports URI-encoded file names, in which '+' must not be decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return [
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


def strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_source_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *source_file_columns(), strip_trailing_cr(F.col("value")).alias("line_text")
    )


def parse_files(
    lines_df: DataFrame, table: Table, required: Sequence[str] = ()
) -> DataFrame:
    """Apply `parse_lines` to raw file lines, add line numbers, and drop headers and empty lines.

    Each line is parsed once, and `line_text` is retained only for malformed lines.
    """
    malformed_text = F.when(F.col("fault").isNotNull(), F.col("line_text"))
    parsed_df = parse_lines(lines_df, table, required).withColumn(
        "line_text", malformed_text
    )
    is_data_line = (F.col("line_no") > 1) & ~F.col("line_text").eqNullSafe("")
    return _with_line_numbers(parsed_df).where(is_data_line).drop("file_path")


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no` to rows that are still in scan order.

    A large file is read in several splits. Only one summary row per split is shuffled to compute
    the split's line offset.
    """
    split_id = F.xxhash64(F.spark_partition_id(), "file_path", "split_start")
    lines_df = materialize(
        lines_df.withColumns(
            {"split": split_id, "position": F.monotonically_increasing_id()}
        )
    )
    splits_df = lines_df.groupBy("file_path", "split_start", "split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offset = (last_line_no - F.col("last_position")).alias("shift")
    return (
        lines_df.join(materialize(splits_df.select("split", offset)), "split")
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .drop("split_start", "split", "position", "shift")
    )

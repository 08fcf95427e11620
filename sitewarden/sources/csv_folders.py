"""Read a folder of CSV files as complete records, resolving columns by header name.

Files of any size are read in splits, even though quoted fields may span lines. Based on its content
alone, a line *flips* the quote state between unquoted and quoted, *resets* it to unquoted, or
leaves it unchanged. A line is therefore a continuation line if an odd number of flips has occurred
since the last reset, and one summary row per split propagates that count across splits. An
unbalanced quote corrupts only neighbouring records.

Lines are counted in a streaming pass, then rescanned rather than shuffled or persisted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewarden.functions.csv_fields import (
    is_record,
    extract_leading_fields,
    has_unclosed_quote,
    unquote,
)
from sitewarden.schema import TABLES
from sitewarden.session import create_scan_session
from sitewarden.sources.csv_files import source_file_columns, strip_trailing_cr
from sitewarden.sources.workspace import materialize

# A quote that is still open after this many lines is treated as unterminated. The lines after it
# are emitted, and therefore quarantined, in chunks of this size.
_MAX_LINES_PER_RECORD = 1_000_000

_SPLIT_COLUMNS = ["split", "file_name", "file_path", "split_start"]


class CsvExport(NamedTuple):
    """The records and rejected files of a CSV export folder.

    `records` is shaped like the `csv_lines` staging table. Each record is numbered by its first
    line, and `places` holds the positions of its table's columns. `refused_files` lists the
    `file_path` and `reason` of each rejected file.
    """

    records: DataFrame
    refused_files: DataFrame


def read_export(spark: SparkSession, folder: str) -> CsvExport:
    """Read `folder` recursively and return its records and rejected files.

    A file is matched to a table by its name, falling back to its parent folder's name, ignoring
    case, underscores and part numbers: 'TrainingSessions.csv', 'sites_002.csv', 'sites/a'.
    Its header must list each table column exactly once, in any order, ignoring case and underscores.
    """
    reader = create_scan_session(spark, spark.sparkContext.defaultParallelism).read
    raw_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines_df = _with_quote_transitions(raw_df.select(*source_file_columns(), "value"))
    splits_df = materialize(
        _summarize_splits(_with_split_counters(lines_df, ends_only=True))
    )
    # One row per split is safe to broadcast: the driver already lists every split to plan the scan.
    valid_splits_df = F.broadcast(splits_df.where(F.isnull("reason")))
    valid_df = _with_split_counters(lines_df.drop(*_SPLIT_COLUMNS[1:])).join(
        valid_splits_df, "split"
    )
    rejected_df = splits_df.where(F.isnotnull("reason") & (F.col("split_start") == 0))
    return CsvExport(
        _assemble_records(valid_df), rejected_df.select("file_path", "reason")
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's `split` ID and whether it `flips` or `resets` the quote state."""
    line = F.col("value")
    has_quote = line.contains('"')
    closes_open_quote = ~has_unclosed_quote(F.concat(F.lit('"'), line))
    return (
        lines_df.withColumn("split", F.xxhash64("file_path", "split_start"))
        .withColumn("flips", has_quote & has_unclosed_quote(line))
        .withColumn("resets", has_quote & ~F.col("flips") & closes_open_quote)
    )


def _with_split_counters(lines_df: DataFrame, *, ends_only: bool = False) -> DataFrame:
    """Add each line's `number` within its split and quote-state counters for the preceding lines.

    The input must be in scan order. `ends_only` keeps only the first and last line of each split
    in each Arrow batch.
    """
    counter_names = ["number", "flip_count", "flip_count_at_reset", "last_flip"]

    def add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_id = None
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(batch)]
            ):
                if split_ids[start] != split_id:
                    split_id = split_ids[start]
                    num_lines = 0
                    num_flips = 0
                    at_reset = [-1]
                    last_flip = [-1]
                chunk = batch.slice(start, end - start)
                flips = np.asarray(chunk["flips"])
                resets = np.asarray(chunk["resets"])
                line_numbers = num_lines + 1 + np.arange(len(chunk))
                flip_count = num_flips + np.cumsum(flips) - flips
                at_reset = np.maximum.accumulate(
                    np.r_[at_reset[-1], np.where(resets, flip_count, -1)]
                )
                last_flip = np.maximum.accumulate(
                    np.r_[last_flip[-1], np.where(flips, line_numbers, -1)]
                )
                num_lines = line_numbers[-1]
                num_flips = num_flips + flips.sum()
                counters = line_numbers, flip_count, at_reset[:-1], last_flip[:-1]
                for name, values in zip(counter_names, counters, strict=True):
                    chunk = chunk.append_column(
                        name, pa.array(values, pa.int64(), mask=values < 0)
                    )
                yield chunk.take([0, len(chunk) - 1]) if ends_only else chunk

    counter_cols = dict.fromkeys(counter_names, F.lit(None).cast("long"))
    return lines_df.mapInArrow(add_counters, lines_df.withColumns(counter_cols).schema)


def _summarize_splits(boundary_lines_df: DataFrame) -> DataFrame:
    """Compute each split's line offset and starting quote state, and validate its file's header."""
    line_no = F.col("number")
    flip_count = F.col("flip_count")
    flips = F.col("flips")
    at_reset = F.when(F.col("resets"), flip_count).otherwise(
        F.col("flip_count_at_reset")
    )
    splits_df = boundary_lines_df.groupBy(_SPLIT_COLUMNS).agg(
        F.max(line_no).alias("lines"),
        F.max(flip_count + flips.cast("long")).alias("flips"),
        F.max(F.when(line_no == 1, strip_trailing_cr(F.col("value")))).alias("header"),
        F.max(at_reset).alias("flip_count_at_reset"),
        F.max(F.when(flips, line_no).otherwise(F.col("last_flip"))).alias("last_flip"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_window), F.lit(0))

    offsets_df = splits_df.withColumns(
        {
            "lines_before": aggregate_preceding(F.sum("lines")),
            "flips_before": aggregate_preceding(F.sum("flips")),
            "header": F.first("header").over(file_window),
            "table_name": _infer_table_name(),
        }
    ).withColumn("places", _column_positions(F.col("header")))
    rejection_reason = F.when(F.isnull("table_name"), "not named after a table").when(
        F.isnull("places"), "the first line does not name exactly the table's columns"
    )
    return offsets_df.select(
        *_SPLIT_COLUMNS,
        "table_name",
        "places",
        rejection_reason.alias("reason"),
        "lines_before",
        "flips_before",
        aggregate_preceding(
            F.max(F.col("flips_before") + F.col("flip_count_at_reset"))
        ).alias("reset_before"),
        aggregate_preceding(F.max(F.col("lines_before") + F.col("last_flip"))).alias(
            "last_flip_before"
        ),
    )


def _infer_table_name() -> Column:
    segments = F.split(
        F.lower(F.regexp_replace("file_path", r"[_\d-]|\.[^/]*", "")), "/"
    )
    candidates = [
        F.when(
            F.try_element_at(segments, F.lit(index)) == table.name.replace("_", ""),
            table.name,
        )
        for index in (-1, -2)
        for table in TABLES
    ]
    return F.coalesce(*candidates)


def _column_positions(header: Column) -> Column:
    """Return each table column's position in the header; null unless the columns match exactly."""
    fields = extract_leading_fields(header)
    names = F.transform(
        fields, lambda field: F.replace(F.lower(unquote(field)), F.lit("_"))
    )
    expected = F.coalesce(
        *[
            F.when(
                F.col("table_name") == t.name,
                F.lit([c.replace("_", "") for c in t.columns]),
            )
            for t in TABLES
        ]
    )
    positions = F.transform(
        expected, lambda name: F.array_position(names, name).cast("int") - 1
    )
    is_valid_header = is_record(header, fields, F.size(expected)) & (
        F.array_min(positions) >= 0
    )
    return F.when(is_valid_header, positions)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of multiline records. Single-line records are not shuffled."""
    flips_before = F.col("flips_before")
    lines_before = F.col("lines_before")
    at_reset = F.coalesce(flips_before + F.col("flip_count_at_reset"), "reset_before")
    is_continuation = (flips_before + F.col("flip_count") - at_reset) % 2 == 1
    start_line_no = F.coalesce(lines_before + F.col("last_flip"), "last_flip_before")
    line_no = lines_before + F.col("number")
    offset = F.when(
        is_continuation, (line_no - start_line_no) % _MAX_LINES_PER_RECORD
    ).otherwise(0)
    lines_df = lines_df.withColumn("line_no", line_no - offset)

    record_cols = ["file_name", "line_no", "table_name", "places"]
    is_multiline = is_continuation | F.col("flips")
    parts = F.sort_array(F.collect_list(F.struct(line_no, "value")))
    grouped = lines_df.where(is_multiline).groupBy("file_path", *record_cols)
    multiline_df = grouped.agg(F.array_join(parts["value"], "\n").alias("value")).drop(
        "file_path"
    )
    records_df = multiline_df.union(
        lines_df.where(~is_multiline).select(multiline_df.columns)
    )
    return records_df.select(
        *record_cols, strip_trailing_cr(F.col("value")).alias("line_text")
    )

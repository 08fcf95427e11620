"""Load raw CSV exports, quarantining invalid lines with their raw text and rejection reason."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.dashboard.measures import KEY_MEASURES, evaluate
from sitewarden.functions.compliance import days_overdue
from sitewarden.model import Model
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.frames import union_with_label
from sitewarden.operators.salting import SaltedJoin
from sitewarden.schema import CUSTOMERS, EQUIPMENT, TABLES, TABLES_BY_NAME, Table
from sitewarden.session import run_concurrently
from sitewarden.sources.csv_files import parse_files
from sitewarden.sources.csv_records import (
    SOURCE_COLUMNS,
    SLOTS,
    parse_export,
    typed_columns,
)
from sitewarden.sources.parquet import write_result, write_table
from sitewarden.sources.workspace import materialize

MALFORMED = "malformed"
CONFLICT = "conflict"

_KEY = ["table_name", "key"]


class ValidatedExport:
    """A CSV export, read and parsed once, then split into valid records and rejected lines.

    Identical records are deduplicated. Conflicting records with the same key are all quarantined,
    as there is no way to tell which is correct. Only keys are shuffled to detect duplicates, and
    full records are compared only for duplicate keys.

    If `keep_text` is false, well-formed lines are stored with a null `line_text`. If any conflict,
    `export` is read a second time to recover their text.
    """

    def __init__(self, export: DataFrame, *, keep_text: bool = True):
        self._export, self._keep_text = export, keep_text
        line_text = F.when(F.isnotnull("fault") | keep_text, F.col("line_text"))
        parsed_df = parse_export(export).withColumn("line_text", line_text)
        self.lines = materialize(parsed_df, compression="zstd")
        self._well_formed = self.lines.where(F.isnull("fault"))
        self._join = SaltedJoin(self._well_formed, _KEY)
        keys_df = self._well_formed.withColumn("count", F.lit(1))
        duplicate_keys_df = _materialize_or_empty(
            aggregate_skewed_groups(keys_df, _KEY, {"count": F.sum}).where("count > 1")
        )
        duplicates_df = self._join(self._well_formed, duplicate_keys_df, "left_semi")
        # All records for a key are identical if and only if their min and max are equal.
        record = F.struct(*SLOTS)
        first_line = F.min(F.struct(*self.lines.columns)).alias("first")
        all_identical = (F.min(record) == F.max(record)).alias("is_agreed")
        self._verdicts = _materialize_or_empty(
            duplicates_df.groupBy(_KEY).agg(first_line, all_identical)
        )

    def records(self, table: Table) -> DataFrame:
        """Return the table's records, unique by key, with their first line's `SOURCE_COLUMNS`."""
        table_filter = F.col("table_name") == table.name
        duplicate_keys_df = self._verdicts.where(table_filter)
        unique_df = self._join(
            self._well_formed.where(table_filter),
            duplicate_keys_df.select(_KEY),
            "left_anti",
        )
        deduplicated_df = duplicate_keys_df.where("is_agreed").select("first.*")
        return unique_df.unionByName(deduplicated_df).select(
            *typed_columns(table), *SOURCE_COLUMNS
        )

    def rejected(self) -> DataFrame:
        """Return the malformed and conflicting lines in the `to_quarantine_rows` schema."""
        conflict_keys_df = self._verdicts.where("NOT is_agreed").select(_KEY)
        conflicts_df = self._join(self._well_formed, conflict_keys_df, "left_semi")
        if not self._keep_text and not conflict_keys_df.isEmpty():
            # Files in different folders may share a name, so the keys are compared again.
            location_cols = ["table_name", "file_name", "line_no"]
            reparsed_df = materialize(
                parse_export(
                    self._export.join(conflicts_df, location_cols, "left_semi")
                )
            )
            conflicts_df = self._join(
                reparsed_df.where(F.isnull("fault")), conflict_keys_df, "left_semi"
            )
        return to_quarantine_rows(self.lines, MALFORMED, F.col("fault")).union(
            to_quarantine_rows(
                conflicts_df, CONFLICT, F.lit("another record has this key")
            )
        )


def _materialize_or_empty(df: DataFrame) -> DataFrame:
    """Materialize an often-empty DataFrame. If it is empty, joins with it skip scan and shuffle."""
    materialized_df = materialize(df)
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df


def to_quarantine_rows(lines_df: DataFrame, reason: str, error: Column) -> DataFrame:
    """Return the lines with a non-null `error` in the quarantine schema."""
    return lines_df.where(error.isNotNull()).select(
        "table_name",
        "file_name",
        "line_no",
        "line_text",
        F.lit(reason).alias("reason"),
        error.alias("fault"),
    )


def load_export(
    export: DataFrame, output_dir: str, *, keep_text: bool = True
) -> DataFrame:
    """Overwrite the seven tables from `export` and return counts that reconcile all data lines.

    Rejected lines are written to the `quarantine` table. For `keep_text`, see `ValidatedExport`.
    """
    validated_export = ValidatedExport(export, keep_text=keep_text)
    model, quarantine_df = _replace_tables(validated_export, output_dir)
    loaded_df = union_with_label(
        "table_name", {table.name: model[table].select() for table in TABLES}
    )
    table_names_df = model.spark.range(1).select(F.explode(F.lit(list(TABLES_BY_NAME))))
    sources = {
        "line": validated_export.lines,
        "row": loaded_df,
        "table": table_names_df.toDF("table_name"),
    }
    labelled_df = union_with_label(
        "reason", {k: df.select("table_name") for k, df in sources.items()}
    )
    line_count, malformed_count, conflict_count, loaded_count = (
        F.count_if(F.col("reason") == label)
        for label in ("line", MALFORMED, CONFLICT, "row")
    )
    return (
        labelled_df.union(quarantine_df.select(labelled_df.columns))
        .groupBy("table_name")
        .agg(
            line_count.alias("data_lines"),
            malformed_count.alias("malformed_lines"),
            conflict_count.alias("conflict_lines"),
            (line_count - malformed_count - conflict_count - loaded_count).alias(
                "repeat_lines"
            ),
            loaded_count.alias("loaded_rows"),
        )
    )


def _replace_tables(
    validated_export: ValidatedExport, output_dir: str
) -> tuple[Model, DataFrame]:
    def write_output(table: Table | None) -> DataFrame:
        if table is None:
            return write_result(validated_export.rejected(), output_dir, "quarantine")
        return write_table(validated_export.records(table), output_dir, table)

    spark = validated_export.lines.sparkSession
    quarantine_df, *_ = run_concurrently(spark, write_output, [None, *TABLES])
    return Model.read(spark, output_dir), quarantine_df


def refresh_dashboard(export: DataFrame, output_dir: str) -> DataFrame:
    """Load `export`, then overwrite `measures_by_industry` with its five key measures."""
    model, _ = _replace_tables(ValidatedExport(export), output_dir)
    measures_df = evaluate(model, KEY_MEASURES, by=[CUSTOMERS["industry"]])
    return write_result(measures_df, output_dir, "measures_by_industry")


def load_equipment_files(
    lines_df: DataFrame, output_dir: str, as_of: date
) -> DataFrame:
    """Overwrite the dashboard's `equipment` with the well-formed lines, adding `days_overdue`.

    `lines_df` comes from `read_lines`. Duplicate lines and duplicate or empty keys are all kept.
    """
    parsed_df = parse_files(lines_df, EQUIPMENT)
    is_well_formed = F.col("fault").isNull()
    rejected_df = parsed_df.where(~is_well_formed).select(
        "file_name", "line_no", "line_text", "fault"
    )
    write_result(rejected_df, f"{output_dir}/quarantine", EQUIPMENT.name)
    equipment_df = parsed_df.where(is_well_formed).select(
        *EQUIPMENT.columns, days_overdue(as_of).alias("days_overdue")
    )
    return write_result(equipment_df, output_dir, EQUIPMENT.name)

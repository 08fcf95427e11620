"""Parse raw CSV lines into typed rows, flagging malformed lines instead of dropping them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from sitewarden.functions.csv_fields import (
    is_record,
    extract_leading_fields,
    parse_value,
    unquote,
)
from sitewarden.operators.frames import explode_rows
from sitewarden.schema import TABLES, TABLES_BY_NAME, Field, Table


def _slot(index: int, field: Field) -> str:
    return f"{field.data_type.typeName()}_{index}" if index else "key"


def _slots() -> dict[str, tuple[int, DataType, dict[str, str]]]:
    """Map each slot to its position, data type, and column name in each table that uses it."""
    slots = {}
    for table in TABLES:
        for index, field in enumerate(table.fields):
            *_, column_names = slots.setdefault(
                _slot(index, field), (index, field.data_type, {})
            )
            column_names[table.name] = field.name
    return dict(sorted(slots.items(), key=lambda item: item[1][0]))


SOURCE_COLUMNS = ("line_no", "file_name", "table_name", "line_text")
SLOTS = _slots()


def data_lines(export_df: DataFrame, table: Table | None = None) -> DataFrame:
    """Drop headers and empty lines from `csv_lines` data, optionally filtering to one table."""
    lines_df = export_df.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
    return (
        lines_df if table is None else lines_df.where(F.col("table_name") == table.name)
    )


def split_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Split `line_text` into one string column per table column, and add `is_record`."""
    raw_cols = {
        name: unquote(F.get("_fields", index))
        for index, name in enumerate(table.columns)
    }
    return (
        _with_fields(lines_df, len(table.fields)).withColumns(raw_cols).drop("_fields")
    )


def _with_fields(lines_df: DataFrame, num_fields: Column | int) -> DataFrame:
    # The generator blocks predicate pushdown, which would repeat the split for each column.
    line = F.col("line_text")
    fields_df = lines_df.select(
        "*", explode_rows({"_fields": extract_leading_fields(line)})
    )
    return fields_df.withColumn(
        "is_record", is_record(line, F.col("_fields"), num_fields)
    )


def conform_types(
    raw_df: DataFrame, table: Table, *, use_defaults: bool = True
) -> DataFrame:
    """Cast the table's string columns to their declared types, keeping every row.

    An empty value becomes null, or the column's default if it has one; string columns keep empty
    strings. A value that fails to cast becomes null and its column is listed in `bad_columns`, a
    comma-separated list.
    """
    passthrough_cols = [
        column for column in raw_df.columns if column not in table.columns
    ]
    parsed_df = raw_df.withColumns(
        {
            _typed_column_name(field): parse_value(F.col(field.name), field.data_type)
            for field in table.fields
        }
    )
    values, cast_errors = {}, []
    for field in table.fields:
        is_present = F.col(field.name) != ""
        value = F.col(_typed_column_name(field))
        cast_errors.append(F.when(is_present & value.isNull(), field.name))
        if use_defaults and field.default is not None:
            value = F.when(is_present, value).otherwise(field.default)
        values[field.name] = value
    bad_columns = F.concat_ws(",", *cast_errors)
    return parsed_df.select(
        *passthrough_cols, explode_rows({**values, "bad_columns": bad_columns})
    )


def _typed_column_name(field: Field) -> str:
    return f"_typed_{field.name}"


def parse_lines(
    lines_df: DataFrame, table: Table, required: Sequence[str] = ()
) -> DataFrame:
    """Add the table's typed columns and `fault`, a parse error that is null for valid lines.

    The columns listed in `required` must not be empty.
    """
    raw_df = split_lines(lines_df, table)
    empty_checks = [F.when(_is_empty(column), column) for column in required]
    raw_df = raw_df.withColumn("empty_columns", F.concat_ws(",", *empty_checks))
    error = _parse_error_message(
        F.lit(len(table.fields)), F.col("bad_columns"), F.col("empty_columns")
    )
    typed_df = conform_types(raw_df, table, use_defaults=False)
    return typed_df.withColumn("fault", error).drop(
        "is_record", "bad_columns", "empty_columns"
    )


def parse_export(export_df: DataFrame) -> DataFrame:
    """Parse all seven tables' data lines in one pass into `SOURCE_COLUMNS`, `fault` and `SLOTS`.

    A slot is a column shared across tables for values of one type at one position; `typed_columns`
    restores the original names. The primary key is required. If `export_df` has a `places` column,
    it gives each table column's position in the line. Materialize the result before filtering it,
    because predicate pushdown would repeat the casts.
    """
    table_name = F.col("table_name")

    def lookup_by_table(mapping: Mapping[str, object]) -> Column:
        return F.get(
            F.lit(list(mapping.values())), _index_of(list(mapping), table_name)
        )

    def get_field(index: int) -> Column:
        position = F.get("places", index) if "places" in export_df.columns else index
        return unquote(F.get("_fields", position))

    num_fields = lookup_by_table({table.name: len(table.fields) for table in TABLES})
    lines_df = _with_fields(
        data_lines(export_df).where(table_name.isin(list(TABLES_BY_NAME))), num_fields
    )
    positions = range(max(len(table.fields) for table in TABLES))
    raw_df = lines_df.select(
        *SOURCE_COLUMNS, "is_record", *[get_field(i).alias(f"_{i}") for i in positions]
    )

    values, cast_errors = {}, []
    for slot, (index, data_type, column_names) in SLOTS.items():
        text = F.when(table_name.isin(list(column_names)), F.col(f"_{index}"))
        values[slot] = parse_value(text, data_type)
        if not isinstance(data_type, StringType):
            cast_errors.append(
                F.when((text != "") & F.isnull(slot), lookup_by_table(column_names))
            )
    empty_key = F.when(
        _is_empty("_0"), lookup_by_table({table.name: table.key for table in TABLES})
    )
    typed_df = raw_df.withColumns(values)
    error = _parse_error_message(num_fields, F.concat_ws(",", *cast_errors), empty_key)
    return typed_df.select(*SOURCE_COLUMNS, error.alias("fault"), *SLOTS)


def typed_columns(table: Table) -> list[Column]:
    """Return the table's slots from `parse_export`, aliased to its column names."""
    return [
        F.col(_slot(i, field)).alias(field.name) for i, field in enumerate(table.fields)
    ]


def _index_of(names: list[str], name: Column) -> Column:
    return F.array_position(F.lit(names), name).cast("int") - 1


def _parse_error_message(
    num_fields: Column, bad_columns: Column, empty_columns: Column
) -> Column:
    return (
        F.when(
            ~F.col("is_record"),
            F.format_string("not a record of %d fields", num_fields),
        )
        .when(bad_columns != "", F.concat(F.lit("wrong type: "), bad_columns))
        .when(empty_columns != "", F.concat(F.lit("empty: "), empty_columns))
    )


def _is_empty(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""

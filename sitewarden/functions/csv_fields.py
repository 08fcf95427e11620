"""Strict conversions between RFC 4180 text and typed values.

Spark's CSV reader repairs stray quotes and accepts '1,204' as a decimal, and its writer cannot
quote empty strings while leaving nulls unquoted. Loads that must account for every line, and
exports that must round-trip, use these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",\r\n]*+)'

# Accepted formats per type: no padding, thousands separators, exponents or locale-specific dates.
_VALUE_PATTERNS_BY_TYPE = {
    LongType: r"[+-]?[0-9]++",
    IntegerType: r"[+-]?[0-9]++",
    DecimalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def extract_leading_fields(line: Column) -> Column:
    """Extract the line's fields up to the first malformed one, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def is_record(line: Column, fields: Column, num_fields: Column | int) -> Column:
    """Return whether the line consists of exactly `num_fields` well-formed fields.

    `fields` is the result of `extract_leading_fields` for the line.
    """
    return F.coalesce(
        (F.size(fields) == num_fields) & (F.array_join(fields, ",") == line),
        F.lit(False),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z")


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field is an empty string if quoted, else null."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null for an invalid format or a lossy cast."""
    if isinstance(data_type, StringType):
        return text
    pattern = _VALUE_PATTERNS_BY_TYPE[type(data_type)]
    if isinstance(data_type, DecimalType):
        pattern = rf"(?![^.]*+\.[0-9]{{{data_type.scale}}}0*+[1-9]){pattern}"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as a CSV field. Strings are always quoted; null is an unquoted empty field."""
    if isinstance(data_type, StringType):
        quote = F.lit('"')
        value = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    return F.coalesce(value.cast("string"), F.lit(""))

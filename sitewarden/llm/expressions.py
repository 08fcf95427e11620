"""Array and string expressions that run in near-linear time in the length of a row's value."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.get(F.transform(F.array(value), lambda bound_value: func(bound_value)), 0)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative operation (sum by default).

    The stride between combined elements doubles at each step. Appending one element at a time
    would copy the array on every append.
    """

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, step)

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, end-exclusive text span measured in code points."""
    return F.struct(start.alias("start"), end.alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span.

    The text is sliced in fixed-width UTF-32. In UTF-8, each slice would scan it from the start.
    """

    def extract_span(utf32: Column, bounds: Column) -> Column:
        part = F.substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), part), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )

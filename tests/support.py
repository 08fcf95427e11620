"""Helpers for building small test tables and comparing results with DuckDB."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sitewarden import schema

_FEED_TABLES = (schema.CSV_LINES, schema.INSPECTION_UPLOADS, schema.EQUIPMENT_UPDATES)
ALL_TABLES = {table.name: table for table in (*schema.TABLES, *_FEED_TABLES)}

# Default values for columns that a test row does not specify.
_DEFAULTS = {
    "technician_id": 1,
    "customer_id": 1,
    "site_id": 1,
    "equipment_id": 1,
    "full_name": "Tech",
    "region": "North",
    "certification_level": "Level 1",
    "hire_date": date(2020, 1, 1),
    "customer_name": "Customer",
    "industry": "Schools",
    "contract_type": "Annual",
    "site_name": "Site",
    "province": "Upland",
    "equipment_type": "Alarm",
    "install_date": date(2023, 1, 1),
    "next_due_date": date(2026, 12, 31),
    "status": "Compliant",
    "inspection_date": date(2025, 6, 1),
    "result": "Pass",
    "deficiencies_found": 0,
    "incident_date": date(2025, 6, 1),
    "incident_type": "Close Call",
    "severity": "Low",
    "training_type": "Drill",
    "session_date": date(2025, 9, 1),
    "attendee_count": 10,
    "pass_rate": Decimal("0.9"),
    "file_name": "export.csv",
    "line_no": 2,
    "recorded_at": datetime(2026, 6, 1, 8),
    "changed_at": datetime(2026, 6, 1, 8),
    "change_type": "update",
}


def sample_dir(scale: str) -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(folder, scale)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling in defaults. Missing keys use the 1-based row number."""
    table = ALL_TABLES[name]
    filled_rows = []
    for row_number, row in enumerate(rows, start=1):
        assert row.keys() <= set(
            table.columns
        ), f"{name} has no {row.keys() - set(table.columns)}"
        filled_rows.append({**_DEFAULTS, table.key: row_number, **row})
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(table.schema))


def add_file(folder: Path | str, name: str, rows: pa.Table) -> None:
    """Append one Parquet file to a table, simulating an incoming batch."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / "_incoming")
    (path / "_incoming").rename(path / f"{len(list(path.iterdir())):04d}.parquet")


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all tables to `folder`, leaving unspecified tables empty."""
    assert rows_by_table.keys() <= ALL_TABLES.keys()
    for name in ALL_TABLES:
        add_file(folder, name, arrow_table(name, rows_by_table.get(name, ())))
    return str(folder)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing non-float values before floats."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return [exact_key, [v for v in row if isinstance(v, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sort_rows(connect_duckdb(data_dir).sql(sql).fetchall())


def copy_tables_with_overrides(data_dir: str, folder: Path, **overrides: str) -> str:
    """Copy all tables to `folder`, replacing each table in `overrides` with its query result."""
    connection = connect_duckdb(data_dir)
    folder.mkdir(exist_ok=True)
    for name in ALL_TABLES:
        query = overrides.get(name, f"FROM {name}")
        connection.execute(f"COPY ({query}) TO '{folder}/{name}.parquet'")
    return str(folder)


def copy_tables_reordered(data_dir: str, folder: Path) -> str:
    """Copy all tables to `folder` with their rows reordered by hash."""
    return copy_tables_with_overrides(
        data_dir, folder, **{t: f"FROM {t} ORDER BY hash({t})" for t in ALL_TABLES}
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_same_value, got, wanted)), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the columns, types and rows of `sql` run on the same tables."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_sorted_rows(df), sort_rows(expected.fetchall()))


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

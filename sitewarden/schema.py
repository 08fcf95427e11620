"""Table definitions for the inspection domain: columns, types, constraints and relationships.

All other modules use these definitions; schemas are never inferred. A table's first column is its
primary key, and each foreign key has the same name as the primary key it references::

    customers -+- sites -+- equipment --- inspections --- technicians
               |         +- incidents
               +- training_sessions

Parquet enforces none of this, so loads accept invalid rows and `sitewarden.quality` audits them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `is_code` marks a low-cardinality categorical column."""

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    default: int | None = None
    is_code: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_date(self) -> bool:
        return isinstance(self.data_type, DateType)


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's name, its ordered fields, and the parent tables its foreign keys reference."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def code_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.is_code]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def reaches(self, other: Table) -> bool:
        """Return whether `other` is this table or one of its ancestors."""
        return self is other or any(parent.reaches(other) for parent in self.parents)

    def __getitem__(self, column: str) -> Attribute:
        if column not in self.columns:
            raise KeyError(f"{self.name} has no column {column!r}")
        return Attribute(self, column, column)

    def __repr__(self) -> str:
        return f"Table({self.name})"


@dataclass(frozen=True, eq=False)
class Attribute:
    """A dimension attribute for grouping or enrichment: a column or expression of `table`."""

    table: Table
    name: str
    source: str | Column

    def alias(self, name: str) -> Attribute:
        return replace(self, name=name)

    @property
    def is_key(self) -> bool:
        return isinstance(self.source, str) and self.source == self.table.key

    @property
    def column(self) -> Column:
        expr = F.col(self.source) if isinstance(self.source, str) else self.source
        return expr.alias(self.name)


def _id(name: str) -> Field:
    return Field(name, LongType())


def _date(name: str, required: bool = True) -> Field:
    return Field(name, DateType(), required)


def _text(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, StringType(), required, max_length)


def _code(name: str, max_length: int = 50) -> Field:
    return Field(name, StringType(), max_length=max_length, is_code=True)


TECHNICIANS = Table(
    "technicians",
    (
        _id("technician_id"),
        _text("full_name", 100),
        _code("region"),
        _code("certification_level", 30),
        _date("hire_date"),
    ),
)
CUSTOMERS = Table(
    "customers",
    (
        _id("customer_id"),
        _text("customer_name", 150),
        _code("industry"),
        _code("region"),
        _code("contract_type", 30),
    ),
)
SITES = Table(
    "sites",
    (_id("site_id"), _id("customer_id"), _text("site_name", 200), _code("province")),
    parents=(CUSTOMERS,),
)
EQUIPMENT = Table(
    "equipment",
    (
        _id("equipment_id"),
        _id("site_id"),
        _code("equipment_type"),
        _date("install_date"),
        _date("last_inspection_date", required=False),
        _date("next_due_date"),
        _code("status", 20),
    ),
    parents=(SITES,),
)
INSPECTIONS = Table(
    "inspections",
    (
        _id("inspection_id"),
        _id("equipment_id"),
        _id("technician_id"),
        _date("inspection_date"),
        _code("result", 30),
        Field("deficiencies_found", IntegerType(), default=0),
        _text("notes", 500, required=False),
    ),
    parents=(TECHNICIANS, EQUIPMENT),
)
INCIDENTS = Table(
    "incidents",
    (
        _id("incident_id"),
        _id("site_id"),
        _date("incident_date"),
        _code("incident_type"),
        _code("severity", 20),
        _text("root_cause", 300, required=False),
    ),
    parents=(SITES,),
)
TRAINING_SESSIONS = Table(
    "training_sessions",
    (
        _id("session_id"),
        _id("customer_id"),
        _code("training_type"),
        _date("session_date"),
        Field("attendee_count", IntegerType()),
        Field("pass_rate", DecimalType(4, 3)),
    ),
    parents=(CUSTOMERS,),
)

# The stored tables in dependency order, parents before children.
TABLES = (
    TECHNICIANS,
    CUSTOMERS,
    SITES,
    EQUIPMENT,
    INSPECTIONS,
    INCIDENTS,
    TRAINING_SESSIONS,
)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Tables in a level reference only earlier levels, so they can be built in parallel.
DEPENDENCY_LEVELS = (
    (TECHNICIANS, CUSTOMERS),
    (SITES, TRAINING_SESSIONS),
    (EQUIPMENT, INCIDENTS),
    (INSPECTIONS,),
)

# Staging tables: incoming data that has not been loaded into the stored tables yet.
CSV_LINES = Table(
    "csv_lines",
    (
        _id("line_id"),
        Field("file_name", StringType()),
        Field("line_no", LongType()),
        Field("table_name", StringType()),
        Field("line_text", StringType()),
    ),
)
INSPECTION_UPLOADS = Table(
    "inspection_uploads",
    (
        _id("upload_id"),
        Field("recorded_at", TimestampNTZType()),
        *INSPECTIONS.fields[1:],
    ),
)
EQUIPMENT_UPDATES = Table(
    "equipment_updates",
    (
        _id("update_id"),
        Field("changed_at", TimestampNTZType()),
        Field("change_type", StringType()),
        *EQUIPMENT.fields,
    ),
)

# Natural key: inspections that match on these columns describe the same visit to the same item.
VISIT_COLUMNS = ("equipment_id", "technician_id", "inspection_date", "result")

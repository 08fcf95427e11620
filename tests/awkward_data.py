"""A small, seeded edge-case dataset with ties, orphans, boundary dates and dirty text.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from sitewarden import schema
from tests.support import write_tables

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\t",
    "plain",
    " padded ",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    'ends with "',
    '",',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "#hash",
    "two\nlines",
    "\n",
    "blank\n\nline",
    "dos\r\nline",
    "mac\rline",
    "nul\0byte",
    "\N{BOM}mark",
    "Ünï 🧯 côdé",
    "x" * 600,
    '"' * 5000,
]
_NAMES = [
    "Acme",
    "ACME ",
    "A.c.m.e.",
    "Acne",
    "Acnes",
    "Cnes",
    "Ácme",
    "--",
    "B",
    "C",
    "Zed 1",
]

# Boundary dates at which a business rule's result changes.
_EDGE_DAYS = [
    date(2023, 3, 1),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2025, 1, 31),
    date(2025, 6, 30),
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 6, 30),
]
_EDGE_OFFSETS = [
    0,
    0,
    0,
    1,
    -1,
    30,
    31,
    -30,
    -31,
    90,
    91,
    -90,
    -91,
    365,
    366,
    -365,
    -366,
]

_BAD_FIELDS = [
    "",
    '""',
    "12a",
    '"1,204"',
    " 1",
    "1 ",
    "+1",
    "-0",
    "001",
    '"2"',
    "1.0",
    "1e1",
    "10.5",
    "2147483648",
    "9223372036854775808",
    "٣",
    "2025-02-30",
    "2025-2-3",
    "0000-01-01",
    "31/12/2024",
    "2025-01-01 ",
    'stray"quote',
    '"open',
    '"closed"early',
    "a,b",
]


class _EdgeCaseGenerator(random.Random):
    def day(self) -> date:
        return self.choice(_EDGE_DAYS) + timedelta(days=self.choice(_EDGE_OFFSETS))

    def moment(self) -> datetime:
        """Return a timestamp near Toronto's DST gap. Values are often exactly an hour apart."""
        offset = timedelta(
            minutes=30 * self.randrange(40), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2026, 3, 8) + offset

    def code(self, *values: str) -> str:
        value = self.choice(values)
        return self.choice(
            [value] * 20 + [value.upper(), value.lower(), f"{value} ", ""]
        )

    def link(self, parent_rows: list[dict], key: str) -> int:
        """Return a skewed foreign key: one parent gets a third of the rows, and some are orphans."""
        return self.choices(
            [parent_rows[0][key], self.choice(parent_rows)[key], 9001, 9002],
            [7, 12, 1, 1],
        )[0]

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.12 else value

    def keys(self, count: int) -> list[int]:
        return [*self.sample(range(-1000, 9000, 10), count - 1), 2**53 + 1]

    def item(self, sites: list[dict]) -> dict:
        return {
            "site_id": self.maybe(self.link(sites, "site_id")),
            "equipment_type": self.code("Alarm", "Hose"),
            "install_date": self.day(),
            "last_inspection_date": self.maybe(self.day()),
            "next_due_date": self.day(),
            "status": self.code("Compliant", "Overdue"),
        }

    def visit(self, equipment: list[dict], technicians: list[dict]) -> dict:
        return {
            "equipment_id": self.link(equipment, "equipment_id"),
            "technician_id": self.maybe(self.link(technicians, "technician_id")),
            "inspection_date": self.day(),
            "result": self.code("Pass", "Pass with Deficiency", "Fail"),
            "deficiencies_found": self.choice([0, 0, 1, 2, 5, -3]),
            "notes": self.choice([*EDGE_CASE_TEXTS, "Hose  worn", "hose\tWORN "]),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def line(self, row: dict, table: schema.Table) -> str:
        fields = [_csv_field(row[column]) for column in table.columns]
        if self.random() < 0.3:
            fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
        invalid_lines = [
            "",
            "  ",
            ",".join(table.columns),
            ",".join(fields[:-1]),
            fields[0],
        ]
        return self.choice(invalid_lines) if self.random() < 0.08 else ",".join(fields)


def _csv_field(value: object) -> str:
    if isinstance(value, str):
        return '"{}"'.format(value.replace('"', '""').replace("\n", " "))
    return "" if value is None else str(value)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseGenerator(seed)
    technicians = [
        {
            "technician_id": key,
            "full_name": rng.choice(EDGE_CASE_TEXTS[1:]),
            "region": rng.code("Nörth", "South"),
            "certification_level": rng.code("Level 1"),
            "hire_date": rng.day(),
        }
        for key in rng.keys(25)
    ]
    customers = [
        {
            "customer_id": key,
            "customer_name": rng.choice(EDGE_CASE_TEXTS + _NAMES * 3),
            "industry": rng.code("Hospitals", "Schools", "Shops"),
            "region": rng.code("Nörth", "South", "West"),
            "contract_type": rng.code("Annual", "Multi-Year", "Per-Visit"),
        }
        for key in rng.keys(60)
    ]
    sites = [
        {
            "site_id": key,
            "customer_id": rng.link(customers, "customer_id"),
            "site_name": rng.choice(EDGE_CASE_TEXTS[1:]),
            "province": rng.code("Upland", "Coast"),
        }
        for key in rng.keys(90)
    ]
    equipment = [{"equipment_id": key, **rng.item(sites)} for key in rng.keys(250)]
    inspections = [
        {"inspection_id": key, **rng.visit(equipment, technicians)}
        for key in rng.keys(900)
    ]
    incidents = [
        {
            "incident_id": key,
            "site_id": rng.link(sites, "site_id"),
            "incident_date": rng.day(),
            "incident_type": rng.code("Spill", "Fire"),
            "severity": rng.code("Low", "High", "Critical"),
            "root_cause": rng.choice(EDGE_CASE_TEXTS),
        }
        for key in rng.keys(600)
    ]
    training_sessions = [
        {
            "session_id": key,
            "customer_id": rng.link(customers, "customer_id"),
            "training_type": rng.code("Drill", "Aid"),
            "session_date": rng.day(),
            "attendee_count": rng.choice([0, 0, 7, 40, 2**31 - 1]),
            "pass_rate": Decimal(
                rng.choice(["0", "0.875", "0.9", "1", "9.999", "-0.125"])
            ),
        }
        for key in rng.keys(150)
    ]
    tables = {
        "technicians": technicians,
        "customers": customers,
        "sites": sites,
        "equipment": equipment,
        "inspections": inspections,
        "incidents": incidents,
        "training_sessions": training_sessions,
    }
    return tables | _generate_feeds(rng, tables)


def _generate_feeds(
    rng: _EdgeCaseGenerator, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    new_inspections = [
        rng.visit(tables["equipment"], tables["technicians"]) for _ in range(200)
    ]
    uploads = [
        {
            "upload_id": key,
            "recorded_at": rng.moment(),
            **{c: rng.maybe(inspection[c]) for c in schema.INSPECTIONS.columns[1:]},
        }
        for key, inspection in zip(
            rng.keys(300),
            rng.choices(new_inspections + tables["inspections"][:40], k=300),
            strict=True,
        )
    ]
    updates = [
        {
            "update_id": key,
            "changed_at": rng.moment(),
            "change_type": rng.code("insert", "update", "update", "delete"),
            "equipment_id": rng.link(tables["equipment"], "equipment_id"),
            **{
                column: rng.maybe(value)
                for column, value in rng.item(tables["sites"]).items()
            },
        }
        for key in rng.keys(400)
    ]
    lines = []
    for table in schema.TABLES:
        for file_name in (f"{table.name}.csv", f"_{table.name} é+%2F/2.csv"):
            rows = rng.choices(tables[table.name], k=len(tables[table.name]))
            lines += [
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "table_name": table.name,
                    "line_text": rng.line(row, table),
                }
                for line_no, row in enumerate(rows, start=rng.choice([1, 1, 2]))
            ]
    lines.append({"table_name": "elsewhere", "line_text": "1,2,3"})
    return {
        "inspection_uploads": rng.redelivered(uploads),
        "equipment_updates": rng.redelivered(updates),
        "csv_lines": rng.sample(lines, len(lines)),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    return write_tables(output_dir, **generate_edge_case_rows(seed))

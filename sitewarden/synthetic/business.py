"""Synthetic data generation for the seven tables of an inspection business.

Dates are sampled independently to mimic manually maintained records: an item's stored last
inspection date need not match the latest one in its inspection history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden import schema
from sitewarden.functions.compliance import FAIL, PASS, PASS_WITH_DEFICIENCY, SEVERITIES
from sitewarden.functions.dates import PERIOD_START, REPORT_DATE
from sitewarden.functions.draws import SeededSampler
from sitewarden.maintenance.due_dates import with_due_status
from sitewarden.model import Model
from sitewarden.schema import Attribute, Table
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_table
from sitewarden.sources.workspace import materialize
from sitewarden.synthetic.generators import (
    generate_children,
    generate_table,
    join_random_rows,
)

# Returns the candidate values for a code column, such as region. Rows are sampled uniformly.
CodeLists = Callable[[Attribute], DataFrame]
_FREQUENCY_STEPS = 10_000

# Codes shared by all generated datasets, and the inspection result distribution in percent.
CERTIFICATION_LEVELS = ("Level 1", "Level 2", "Level 3", "Master Technician")
CONTRACT_TYPES = ("Annual", "Multi-Year", "Per-Visit")
RESULT_SHARES = {PASS: 70, PASS_WITH_DEFICIENCY: 22, FAIL: 8}

# Inclusive (start, end) date ranges.
HIRE_DATES = (date(2018, 1, 1), date(2025, 6, 30))
INSTALL_DATES = (date(2019, 1, 1), date(2025, 6, 30))
LAST_INSPECTION_DATES = (date(2025, 1, 1), REPORT_DATE)
EVENT_DATES = (PERIOD_START, REPORT_DATE)

# Vocabulary for generated names and findings.
_SYLLABLES = (
    "bar",
    "del",
    "fen",
    "gor",
    "hal",
    "kin",
    "lor",
    "mar",
    "nor",
    "pel",
    "ros",
    "tav",
)
_PARTS = ("Battery", "Bracket", "Gauge", "Hose", "Label", "Seal", "Sensor", "Valve")
_CONDITIONS = ("blocked", "corroded", "cracked", "loose", "missing", "worn")


def _random_name(sampler: SeededSampler, label: str) -> Column:
    return F.initcap(
        F.concat(*[sampler.choice(f"{label} {n}", _SYLLABLES) for n in range(3)])
    )


def _random_finding(sampler: SeededSampler) -> Column:
    return F.format_string(
        "%s was %s.",
        sampler.choice("part", _PARTS),
        sampler.choice("condition", _CONDITIONS),
    )


def _random_child_count(
    min_count: int, max_count: int
) -> Callable[[SeededSampler], Column]:
    return lambda sampler: sampler.integer(
        f"{min_count} to {max_count} children", min_count, max_count
    )


def distinct_codes(model: Model) -> CodeLists:
    """Return a provider of the distinct code values in `model`."""
    return lambda attribute: model[attribute.table].select(attribute.column).distinct()


def codes_by_frequency(model: Model) -> CodeLists:
    """Return a provider of the code values in `model`, each repeated once per 0.01% of rows."""

    def get_codes(attribute: Attribute) -> DataFrame:
        counts = materialize(model[attribute.table].groupBy(attribute.column).count())
        total = counts.agg(F.sum("count")).first()[0] or 1
        repeat_count = F.ceil(_FREQUENCY_STEPS * F.col("count") / total).cast("int")
        repeated_codes = F.explode(F.array_repeat(attribute.name, repeat_count))
        return counts.select(repeated_codes.alias(attribute.name))

    return get_codes


def numbered_codes(spark: SparkSession, num_values: int = 6) -> CodeLists:
    """Return a provider of placeholder codes, such as 'Region 1' to 'Region 6'."""

    def get_codes(attribute: Attribute) -> DataFrame:
        code = F.concat_ws(" ", F.lit(attribute.name.replace("_", " ").title()), "id")
        return spark.range(1, num_values + 1, numPartitions=1).select(
            code.alias(attribute.name)
        )

    return get_codes


class BusinessDataGenerator:
    """Generates tables deterministically for a given seed and codes, regardless of partitioning."""

    def __init__(self, spark: SparkSession, codes: CodeLists, seed: int):
        self._spark = spark
        self._codes = codes
        self._seed = seed

    def technicians(self, num_rows: int) -> DataFrame:
        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            return {
                "full_name": F.concat_ws(
                    " ", _random_name(sampler, "given"), _random_name(sampler, "family")
                ),
                "certification_level": sampler.choice("level", CERTIFICATION_LEVELS),
                "hire_date": sampler.day("hired", *HIRE_DATES),
            }

        df = generate_table(
            self._spark, "technician_id", num_rows, build_columns, self._seed
        )
        return self._with_codes(df, schema.TECHNICIANS)

    def customers(self, num_rows: int) -> DataFrame:
        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            return {
                "customer_name": F.concat_ws(
                    " & ",
                    _random_name(sampler, "owner"),
                    _random_name(sampler, "partner"),
                ),
                "contract_type": sampler.choice("contract", CONTRACT_TYPES),
            }

        df = generate_table(
            self._spark, "customer_id", num_rows, build_columns, self._seed
        )
        return self._with_codes(df, schema.CUSTOMERS)

    def sites(self, customers: DataFrame) -> DataFrame:
        """Generate one to three sites per customer."""

        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            return {
                "site_name": F.concat_ws(
                    ", ", "customer_name", _random_name(sampler, "town")
                )
            }

        parent_df = customers.select("customer_id", "customer_name")
        df = generate_children(
            parent_df, "site_id", _random_child_count(1, 3), build_columns, self._seed
        )
        return self._with_codes(df, schema.SITES)

    def equipment(self, sites: DataFrame) -> DataFrame:
        """Generate three to ten items per site, about 10% of them never inspected."""

        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            inspection_date = sampler.day("inspected on", *LAST_INSPECTION_DATES)
            return {
                "install_date": sampler.day("installed", *INSTALL_DATES),
                "last_inspection_date": F.when(
                    sampler.chance("inspected", 90), inspection_date
                ),
            }

        parent_df = sites.select("site_id")
        df = generate_children(
            parent_df,
            "equipment_id",
            _random_child_count(3, 10),
            build_columns,
            self._seed,
        )
        return self._with_codes(with_due_status(df, REPORT_DATE), schema.EQUIPMENT)

    def inspections(self, equipment: DataFrame, technicians: DataFrame) -> DataFrame:
        """Generate one to three inspections per inspected item, each by a random technician."""

        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            result = sampler.weighted("result", RESULT_SHARES)
            deficiency_count = F.when(result == PASS, 0).otherwise(
                sampler.integer("found", 1, 4)
            )
            return {
                "inspection_date": sampler.day("date", *EVENT_DATES),
                "result": result,
                "deficiencies_found": deficiency_count.cast("int"),
                "notes": F.when(result != PASS, _random_finding(sampler)),
            }

        parent_df = equipment.dropna(subset="last_inspection_date").select(
            "equipment_id"
        )
        df = generate_children(
            parent_df,
            "inspection_id",
            _random_child_count(1, 3),
            build_columns,
            self._seed,
        )
        assigned_df = join_random_rows(
            df, "inspection_id", technicians.select("technician_id"), self._seed
        )
        return assigned_df.select(schema.INSPECTIONS.columns)

    def incidents(self, sites: DataFrame) -> DataFrame:
        """Generate one or two incidents for about 35% of sites."""

        def sample_incident_count(sampler: SeededSampler) -> Column:
            return F.when(
                sampler.chance("has incidents", 35), _random_child_count(1, 2)(sampler)
            )

        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            return {
                "incident_date": sampler.day("date", *EVENT_DATES),
                "severity": sampler.choice("severity", SEVERITIES),
                "root_cause": _random_finding(sampler),
            }

        parent_df = sites.select("site_id")
        df = generate_children(
            parent_df, "incident_id", sample_incident_count, build_columns, self._seed
        )
        return self._with_codes(df, schema.INCIDENTS)

    def training_sessions(self, customers: DataFrame) -> DataFrame:
        """Generate up to three sessions per customer, with 5-40 attendees and 75-100% passing."""

        def build_columns(sampler: SeededSampler) -> dict[str, Column]:
            return {
                "session_date": sampler.day("date", *EVENT_DATES),
                "attendee_count": sampler.integer("attendees", 5, 40).cast("int"),
                "pass_rate": (sampler.integer("passed", 75, 100) / 100).cast(
                    "decimal(4,3)"
                ),
            }

        parent_df = customers.select("customer_id")
        df = generate_children(
            parent_df,
            "session_id",
            _random_child_count(0, 3),
            build_columns,
            self._seed,
        )
        return self._with_codes(df, schema.TRAINING_SESSIONS)

    def write_model(self, output_dir: str, technicians: int, customers: int) -> Model:
        """Generate and write all seven tables, reading parent tables back from `output_dir`."""
        model = Model.read(self._spark, output_dir)
        generators = {
            schema.TECHNICIANS: lambda: self.technicians(technicians),
            schema.CUSTOMERS: lambda: self.customers(customers),
            schema.SITES: lambda: self.sites(model.customers),
            schema.TRAINING_SESSIONS: lambda: self.training_sessions(model.customers),
            schema.EQUIPMENT: lambda: self.equipment(model.sites),
            schema.INCIDENTS: lambda: self.incidents(model.sites),
            schema.INSPECTIONS: lambda: self.inspections(
                model.equipment, model.technicians
            ),
        }
        for level in schema.DEPENDENCY_LEVELS:
            run_concurrently(
                self._spark,
                lambda t: write_table(generators[t](), output_dir, t),
                level,
            )
        return model

    def _with_codes(self, df: DataFrame, table: Table) -> DataFrame:
        """Add the table's missing columns by sampling from the code lists."""
        for column in table.columns:
            if column not in df.columns:
                df = join_random_rows(
                    df, table.key, self._codes(table[column]), self._seed
                )
        return df.select(table.columns)

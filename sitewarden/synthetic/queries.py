"""Entry points for the synthetic data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.functions.draws import DEFAULT_SEED, SeededSampler
from sitewarden.model import Model
from sitewarden.plans.loading import row_counts
from sitewarden.schema import CUSTOMERS, EQUIPMENT, INSPECTIONS, SITES
from sitewarden.sources.workspace import output_folder
from sitewarden.synthetic import defects
from sitewarden.synthetic.business import (
    BusinessDataGenerator,
    codes_by_frequency,
    distinct_codes,
    numbered_codes,
)

_CUSTOMERS_PER_TECHNICIAN = 5


def generate_table(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic technicians using the row count and regions of those in `data_dir`."""
    model = Model.read(spark, data_dir)
    return BusinessDataGenerator(spark, distinct_codes(model), seed).technicians(
        model.technicians.count()
    )


def generate_children(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic inspection history for the equipment and technicians in `data_dir`."""
    model = Model.read(spark, data_dir)
    return BusinessDataGenerator(spark, distinct_codes(model), seed).inspections(
        model.equipment, model.technicians
    )


def generate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic versions of all seven tables.

    Technician and customer counts and code distributions are taken from `data_dir`.
    """
    model = Model.read(spark, data_dir)
    synthetic_model = BusinessDataGenerator(
        spark, codes_by_frequency(model), seed
    ).write_model(
        output_folder(spark, "generate_model", data_dir, output_dir),
        technicians=model.technicians.count(),
        customers=model.customers.count(),
    )
    return row_counts(synthetic_model)


def demo_model(
    spark: SparkSession,
    output_dir: str,
    num_customers: int = 120,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write seven demo tables for trying out the other jobs. No input data is required."""
    generator = BusinessDataGenerator(spark, numbered_codes(spark), seed)
    num_technicians = num_customers // _CUSTOMERS_PER_TECHNICIAN + 1
    return row_counts(generator.write_model(output_dir, num_technicians, num_customers))


def inject_orphans(
    spark: SparkSession, data_dir: str, percent: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the equipment table with a random sample of rows referencing a nonexistent site."""
    is_sampled = SeededSampler(seed, [EQUIPMENT.key]).chance("orphan", percent)
    return defects.inject_orphans(
        Model.read(spark, data_dir), EQUIPMENT, SITES, is_sampled
    )


def inject_blanks(
    spark: SparkSession, data_dir: str, percent: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the customers table plus copies of randomly sampled rows with blank names."""
    is_sampled = SeededSampler(seed, [CUSTOMERS.key]).chance("blank", percent)
    return defects.inject_blanks(
        Model.read(spark, data_dir), CUSTOMERS, "customer_name", is_sampled
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the inspections table with a random sample of rows duplicated under new IDs."""
    is_sampled = SeededSampler(seed, [INSPECTIONS.key]).chance("duplicate", percent)
    return defects.inject_duplicates(
        Model.read(spark, data_dir), INSPECTIONS, is_sampled
    )


def defect_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject orphans, blank names and duplicates into a copy and report the check results."""
    output_dir = output_folder(spark, "defect_drill", data_dir, output_dir)
    return defects.defect_drill(Model.read(spark, data_dir), output_dir)

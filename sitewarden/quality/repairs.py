"""Write corrected copies of the tables based on audit results, without modifying the input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Model
from sitewarden.operators.rollup import with_totals
from sitewarden.operators.salting import SaltedJoin
from sitewarden.quality.audits import find_code_variants
from sitewarden.quality.duplicates import cluster_duplicate_customers
from sitewarden.schema import CUSTOMERS, TABLES
from sitewarden.sources.parquet import write_result
from sitewarden.tallies import SESSION_COUNT, SITE_COUNT


def repair_code_spellings(model: Model, output_dir: str) -> DataFrame:
    """Write the seven tables with every code in its canonical spelling and return repair counts.

    The variant-to-canonical mapping is written alongside the tables as `spelling_repairs`.
    """
    repairs = write_result(find_code_variants(model), output_dir, "spelling_repairs")
    for table in TABLES:
        table_repairs = repairs.where(repairs.table_name == table.name)
        replacements = {
            column: table_repairs.where(repairs.column_name == column).select(
                "spelling", "usual_spelling"
            )
            for column in table.code_columns
        }
        model = model.replace(
            **{table.name: _replace_values(model[table], replacements)}
        )
    model.write(output_dir)
    return repairs.groupBy("table_name", "column_name").agg(
        F.count("*").alias("spellings"), F.sum("row_count").alias("repaired_rows")
    )


def merge_duplicate_customers(model: Model, output_dir: str) -> DataFrame:
    """Write the seven tables with each cluster of duplicates merged into its lowest-id account.

    The closed accounts are written alongside the tables as `closed_accounts` and returned. Each
    has the surviving account id in `merged_into` and the number of sites and sessions reassigned.
    """
    duplicates = cluster_duplicate_customers(model.customers).where(
        F.col("customer_id") != F.col("cluster_id")
    )
    accounts = with_totals(
        model,
        CUSTOMERS,
        [SITE_COUNT.alias("sites_moved"), SESSION_COUNT.alias("sessions_moved")],
    )
    id_mapping = duplicates.select(
        "customer_id", F.col("cluster_id").alias("merged_into")
    )
    closed_accounts = write_result(
        id_mapping.join(accounts, "customer_id"), output_dir, "closed_accounts"
    )
    replacements = {"customer_id": closed_accounts.select("customer_id", "merged_into")}
    model.replace(
        customers=model.customers.join(closed_accounts, "customer_id", "left_anti"),
        sites=_replace_values(model.sites, replacements),
        training_sessions=_replace_values(model.training_sessions, replacements),
    ).write(output_dir)
    return closed_accounts


def _replace_values(df: DataFrame, replacements: Mapping[str, DataFrame]) -> DataFrame:
    """Replace values in each given column using its lookup DataFrame of (old, new) pairs."""
    result = df
    for column, lookup_df in replacements.items():
        result = SaltedJoin(df, [column])(
            result, lookup_df.toDF(column, "_new"), "left"
        )
        result = result.withColumn(column, F.coalesce("_new", column)).select(
            df.columns
        )
    return result

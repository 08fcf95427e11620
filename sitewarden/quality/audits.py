"""Audits of constraints that Parquet does not enforce: keys, nullability, lengths and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.text import folded_code
from sitewarden.model import Model
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.frames import explode_rows, union_by_name, union_with_label
from sitewarden.operators.groups import join_groups
from sitewarden.schema import TABLES, Field, Table
from sitewarden.sources.csv_records import data_lines

# Matches a numeric key in the first CSV field. Limited to 18 digits so it always fits in 64 bits.
_LEADING_KEY = r"\A([0-9]{1,18})(?:,|\z)"


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def check_primary_keys(model: Model, csv_lines: DataFrame | None = None) -> DataFrame:
    """Count invalid and duplicate primary keys per table, as if `csv_lines` were appended.

    Only the first field of each raw CSV line is parsed. `clashing_keys` counts the keys present
    in both the stored table and the CSV lines.
    """
    stored_keys = {
        table.name: model[table].select(
            F.col(table.key).alias("key"), F.lit(1).alias("stored")
        )
        for table in TABLES
    }
    # Add a zero-weight placeholder row per table so that empty tables still appear in the result.
    table_names = F.explode(F.lit(list(stored_keys))).alias("table_name")
    key_dfs = [
        union_with_label("table_name", stored_keys),
        model.spark.range(0, 1, 1, 1).select(table_names),
    ]
    if csv_lines is not None:
        key = (
            F.regexp_extract("line_text", _LEADING_KEY, 1).try_cast("long").alias("key")
        )
        lines = data_lines(csv_lines).where(F.col("table_name").isin(list(stored_keys)))
        key_dfs.append(lines.select("table_name", key, F.lit(0).alias("stored")))

    weights = {
        "holders": F.isnotnull("stored").cast("int"),
        "stored_holders": F.col("stored"),
    }
    key_counts = aggregate_skewed_groups(
        union_by_name(key_dfs).withColumns(weights),
        ["table_name", "key"],
        dict.fromkeys(weights, F.sum),
    )
    total_count = F.col("holders")
    stored_count = F.col("stored_holders")
    is_duplicate = F.col("key").isNotNull() & (total_count > 1)
    return key_counts.groupBy("table_name").agg(
        F.sum(total_count).alias("entries"),
        _sum_or_zero(F.when(F.col("key").isNull(), total_count)).alias("unusable_keys"),
        F.count_if(is_duplicate).alias("repeated_keys"),
        _sum_or_zero(F.when(is_duplicate, total_count - 1)).alias("surplus_entries"),
        F.count_if(is_duplicate & stored_count.between(1, total_count - 1)).alias(
            "clashing_keys"
        ),
    )


def check_foreign_keys(model: Model) -> DataFrame:
    """Count orphan rows, null keys and missing parents for each of the six relationships."""
    return union_by_name(
        _check_foreign_key(model, child, parent)
        for child in TABLES
        for parent in child.parents
    )


def _check_foreign_key(model: Model, child: Table, parent: Table) -> DataFrame:
    parent_keys = model[parent].select(parent.key, F.lit(True).alias("known"))
    rows_per_key = (
        model[child].groupBy(parent.key).count().join(parent_keys, parent.key, "left")
    )
    is_null = F.col(parent.key).isNull()
    is_orphan = F.col("known").isNull()
    return rows_per_key.agg(
        F.lit(child.name).alias("child_table"),
        F.lit(parent.key).alias("key_column"),
        F.lit(parent.name).alias("parent_table"),
        _sum_or_zero("count").alias("child_rows"),
        _sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        _sum_or_zero(F.when(is_null, F.col("count"))).alias("null_keys"),
        F.count_if(is_orphan & ~is_null).alias("missing_parents"),
    )


def columns(model: Model) -> DataFrame:
    """Count not-null and maximum-length violations for every column, in one scan per table."""
    violations = {}
    for table in TABLES:
        column_counts = F.array(*[_column_violations(field) for field in table.fields])
        violations[table.name] = (
            model[table].agg(column_counts.alias("all")).select(F.inline("all"))
        )
    return union_with_label("table_name", violations)


def _column_violations(field: Field) -> Column:
    is_missing = F.col(field.name).isNull() if field.required else F.lit(False)
    is_too_long = (
        F.length(field.name) > field.max_length if field.max_length else F.lit(False)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.max_length).cast("int").alias("max_length"),
        F.count_if(is_missing).alias("null_violations"),
        F.count_if(is_too_long).alias("length_violations"),
    )


def find_code_variants(model: Model) -> DataFrame:
    """Find codes that differ from their canonical spelling only in case or surrounding spaces.

    Reports match codes exactly, so these rows are left out of their intended group. The canonical
    spelling is the most frequent one, with ties broken by ascending code point order.
    """
    counts = union_with_label(
        "table_name", {t.name: _count_spellings(model, t) for t in TABLES}
    )
    spellings = counts.withColumn("code", folded_code("spelling"))
    group_keys = ["table_name", "column_name", "code"]
    canonical_spellings = spellings.groupBy(*group_keys).agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "usual_spelling"
        )
    )
    return (
        join_groups(spellings, canonical_spellings, group_keys)
        .where(~F.col("spelling").eqNullSafe(F.col("usual_spelling")))
        .select("table_name", "column_name", "spelling", "usual_spelling", "row_count")
    )


def _count_spellings(model: Model, table: Table) -> DataFrame:
    codes = [
        {"column_name": F.lit(column), "spelling": F.col(column)}
        for column in table.code_columns
    ]
    unpivoted = model[table].select(explode_rows(*codes))
    return unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )

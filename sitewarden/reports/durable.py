"""Persist the six reporting views as SQL definitions for use across Spark sessions.

A target directory holds one Spark SQL definition per view, which queries the table files directly.
The definitions contain no data or report date and need no metastore: any session can load them
from the directory alone.
"""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.reports.views import VIEW_PREFIX
from sitewarden.schema import TABLES
from sitewarden.session import run_concurrently
from sitewarden.sources.filesystem import (
    list_names,
    qualified_path,
    read_text,
    write_text,
)
from sitewarden.sources.parquet import table_path
from sitewarden.sources.releases import new_release, published_folder


def publish_views(spark: SparkSession, data_dir: str, views_dir: str) -> None:
    """Atomically replace the views in `views_dir` with views over the tables in `data_dir`."""
    escaped_dir = qualified_path(spark, data_dir).replace("`", "``")
    sources = {
        table.name: f"parquet.`{table_path(escaped_dir, table.name)}`"
        for table in TABLES
    }
    with new_release(spark, views_dir) as release:
        for template in (resources.files(__package__) / "view_definitions").iterdir():
            definition = template.read_text(encoding="utf-8").format(**sources)
            write_text(
                spark, f"{release.published}/{VIEW_PREFIX}{template.name}", definition
            )


def load_views(spark: SparkSession, views_dir: str, as_of: date | None = None) -> None:
    """Create or replace temporary views in this session from the definitions in `views_dir`.

    Every query reads the current table contents. The report date is `as_of`, or the date the query
    runs if omitted, and can be changed with `SET VAR report_day = ...`.
    """
    published_dir = published_folder(spark, views_dir)
    spark.sql("DECLARE OR REPLACE VARIABLE report_day DATE")
    if as_of:
        spark.sql(f"SET VAR report_day = DATE '{as_of.isoformat()}'")

    def create_view(filename: str) -> None:
        definition = read_text(spark, f"{published_dir}/{filename}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {filename.removesuffix('.sql')} AS\n{definition}"
        )

    run_concurrently(spark, create_view, list_names(spark, published_dir))


def read_view_definitions(spark: SparkSession, views_dir: str) -> DataFrame:
    """Return the `view_name` and SQL `definition` of each view published in `views_dir`."""
    files = spark.read.text(published_folder(spark, views_dir), wholetext=True)
    view_name = F.substring_index("_metadata.file_name", ".", 1)
    return files.select(
        view_name.alias("view_name"), F.col("value").alias("definition")
    )

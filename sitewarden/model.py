"""The seven-table data model that most of the library takes as input."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from sitewarden import schema
from sitewarden.schema import Table
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import read_table, write_table

# Filter predicates by table, such as the slicer selections on a report page.
Filters = Mapping[Table, Column]


class Model:
    """Provides one DataFrame per table, deferring loading and file listing until first access."""

    def __init__(self, spark: SparkSession, load_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Model:
        """Return a model that reads each table from `<data_dir>/<table>.parquet`."""
        return cls(spark, lambda table: read_table(spark, data_dir, table))

    def write(self, output_dir: str) -> Model:
        """Overwrite the seven tables in `output_dir` and return a model that reads from them."""
        run_concurrently(
            self.spark,
            lambda table: write_table(self[table], output_dir, table),
            schema.TABLES,
        )
        return Model.read(self.spark, output_dir)

    def replace(self, **overrides: DataFrame) -> Model:
        """Return a new model with the named tables replaced by the given DataFrames."""
        unknown = overrides.keys() - schema.TABLES_BY_NAME.keys()
        if unknown:
            raise ValueError(f"not tables of the model: {sorted(unknown)}")
        return Model(
            self.spark,
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            ),
        )

    def where(self, table: Table, condition: Column) -> Model:
        """Return a new model with one table filtered, without propagating to its child tables."""
        return self.replace(**{table.name: self[table].where(condition)})

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def technicians(self) -> DataFrame:
        return self[schema.TECHNICIANS]

    @property
    def customers(self) -> DataFrame:
        return self[schema.CUSTOMERS]

    @property
    def sites(self) -> DataFrame:
        return self[schema.SITES]

    @property
    def equipment(self) -> DataFrame:
        return self[schema.EQUIPMENT]

    @property
    def inspections(self) -> DataFrame:
        return self[schema.INSPECTIONS]

    @property
    def incidents(self) -> DataFrame:
        return self[schema.INCIDENTS]

    @property
    def training_sessions(self) -> DataFrame:
        return self[schema.TRAINING_SESSIONS]

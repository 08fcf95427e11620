"""Streaming ingestion jobs that append valid rows and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.maintenance.uploads import is_incomplete, with_defaults
from sitewarden.model import Model
from sitewarden.operators.frames import union_by_name
from sitewarden.schema import (
    EQUIPMENT,
    INCIDENTS,
    INSPECTION_UPLOADS,
    TECHNICIANS,
    VISIT_COLUMNS,
    Table,
)
from sitewarden.session import run_concurrently, shuffle_partitions
from sitewarden.sources.csv_files import parse_files
from sitewarden.sources.key_index import KeyIndex
from sitewarden.sources.versioned import AppendTable
from sitewarden.sources.workspace import materialize
from sitewarden.streaming.base import StreamJob, deduplicate_stream

ACCEPTED = "accepted"

_ID_SLOTS = 4096


class IncidentFileIngest(StreamJob):
    """Loads each incident CSV file once, from `stream_lines`, into `incidents` or `quarantine`.

    Lines missing a required field are quarantined. Duplicate lines and lines with unknown sites
    are loaded and left for the data quality checks to detect.
    """

    materializes_batch = False

    def __init__(self, lines: DataFrame, output_dir: str):
        super().__init__(lines, output_dir)
        self.incidents = AppendTable(
            self.spark,
            f"{output_dir}/incidents",
            INCIDENTS.schema.add("file_name", "string"),
        )
        self.quarantine = AppendTable(
            self.spark,
            f"{output_dir}/quarantine",
            "file_name string, line_no long, line_text string, fault string",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        required_columns = [field.name for field in INCIDENTS.fields if field.required]
        parsed = parse_files(batch, INCIDENTS, required_columns)
        self.incidents.append(parsed.where(F.col("fault").isNull()), version)
        self.quarantine.append(parsed.where(F.col("fault").isNotNull()), version)

    def result(self) -> DataFrame:
        """Return the loaded and rejected counts and the incident date range for each file."""
        return (
            union_by_name([self.incidents.read(), self.quarantine.read()])
            .groupBy("file_name")
            .agg(
                F.count("incident_id").alias("loaded_rows"),
                F.count("fault").alias("rejected_lines"),
                F.min("incident_date").alias("first_date"),
                F.max("incident_date").alias("last_date"),
            )
        )


class UploadIngest(StreamJob):
    """Validates each field report once against `model` and routes it to `accepted` or `quarantine`.

    Existing keys are indexed at startup: visits by date, equipment and technicians by hash. Each
    micro-batch then reads only the dates and hash slots it references.
    """

    def __init__(self, uploads: DataFrame, model: Model, output_dir: str):
        super().__init__(
            with_defaults(deduplicate_stream(uploads, "upload_id")), output_dir
        )
        self.accepted = AppendTable(
            self.spark, f"{output_dir}/accepted", INSPECTION_UPLOADS.schema
        )
        quarantine_schema = INSPECTION_UPLOADS.schema.add("outcome", "string")
        self.quarantine = AppendTable(
            self.spark, f"{output_dir}/quarantine", quarantine_schema
        )

        def make_hash_index_spec(table: Table) -> tuple[DataFrame, Column, int]:
            return (
                model[table].select(table.key),
                F.pmod(F.hash(table.key), _ID_SLOTS),
                1024,
            )

        index_specs = {
            "has_item": make_hash_index_spec(EQUIPMENT),
            "has_technician": make_hash_index_spec(TECHNICIANS),
            "is_stored": (
                model.inspections[VISIT_COLUMNS],
                F.unix_date("inspection_date"),
                32,
            ),
        }

        def build_index(flag: str) -> tuple[str, KeyIndex]:
            return flag, KeyIndex(
                *index_specs[flag], f"{output_dir}/stored_keys/{flag}"
            )

        self.indexes = dict(run_concurrently(self.spark, build_index, index_specs))

    def apply(self, batch: DataFrame, version: int) -> None:
        # Safe to collect: set sizes are bounded by the number of distinct dates and hash slots.
        slot_sets = [
            F.collect_set(index.slot).alias(flag)
            for flag, index in self.indexes.items()
        ]
        slots = batch.agg(*slot_sets).first()
        # Salt the join keys to avoid skew from hot equipment or technician IDs without having to
        # detect them first.
        salt = F.pmod(F.hash("upload_id"), shuffle_partitions(self.spark))
        reports = salted = batch.withColumn("lane", salt)
        for flag, index in self.indexes.items():
            lookup_keys = salted.select(*index.columns, "lane").distinct()
            matched_keys = lookup_keys.join(index.keys_in(slots[flag]), index.columns)
            reports = reports.join(
                matched_keys.withColumn(flag, F.lit(True)), lookup_keys.columns, "left"
            )
        outcome = (
            F.when(is_incomplete(), "missing_field")
            .when(F.col("has_item").isNull(), "unknown_equipment")
            .when(F.col("has_technician").isNull(), "unknown_technician")
            .when(F.col("is_stored"), "already_stored")
            .otherwise(ACCEPTED)
        )
        validated = materialize(reports.withColumn("outcome", outcome))
        self.accepted.append(validated.where(F.col("outcome") == ACCEPTED), version)
        self.quarantine.append(validated.where(F.col("outcome") != ACCEPTED), version)

    def result(self) -> DataFrame:
        """Return the validation outcome of every report."""
        reports = union_by_name([self.accepted.read(), self.quarantine.read()]).fillna(
            ACCEPTED, "outcome"
        )
        return reports.select("upload_id", "outcome", "deficiencies_found")

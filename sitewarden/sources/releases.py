"""Publish a set of tables atomically as a versioned release.

Each run writes a new release, `<output>/<number>-<id>/{published,quarantine}`, which becomes
current only once it is complete. Readers that use `published_folder` never see a mix of releases.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from sitewarden.sources.versioned import latest_version, new_version, next_version


class Release(NamedTuple):
    """The output folders for a release's published tables and quarantined rows."""

    published: str
    quarantine: str


class ReleaseRejectedError(Exception):
    """Raised when tables fail data quality checks before publishing."""


@contextmanager
def new_release(spark: SparkSession, output_dir: str) -> Iterator[Release]:
    """Yield a new release's output folders and commit it if the context exits without an error."""
    with new_version(spark, output_dir, next_version(spark, output_dir)) as folder:
        yield Release(f"{folder}/published", f"{folder}/quarantine")


def published_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the current release's published folder, which any job can use as its `data_dir`."""
    release = latest_version(spark, output_dir)
    if release is None:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return f"{release.folder}/published"

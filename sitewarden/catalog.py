"""Discovery of entry points and their reference SQL, where available."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "dashboard",
    "quality",
    "plans",
    "maintenance",
    "analytics",
    "streaming",
    "learning",
    "synthetic",
)


def discover_entry_points(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    entry_points = {}
    for package in packages:
        module = import_module(f"sitewarden.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                entry_points[name] = member
    return entry_points


def load_sql_definitions(packages: Sequence[str] = PACKAGES) -> dict[str, str]:
    """Load the reference DuckDB SQL from each package's `sql` directory, keyed by entry point.

    Each query reproduces an entry point's result for default arguments and is written for clarity
    rather than scale. Only the tests run these queries, to validate the Spark jobs.
    """
    definitions = {}
    for package in packages:
        sql_dir = resources.files(f"sitewarden.{package}") / "sql"
        if sql_dir.is_dir():
            for file in sorted(sql_dir.iterdir(), key=lambda file: file.name):
                definitions[file.name.removesuffix(".sql")] = file.read_text(
                    encoding="utf-8"
                )
    return definitions

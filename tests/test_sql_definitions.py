"""Compare each entry point that is expressible in plain SQL with its reference query in DuckDB."""

import pytest

from sitewarden.catalog import discover_entry_points, load_sql_definitions
from tests.support import assert_matches_sql

JOBS = discover_entry_points()
DEFINITIONS = load_sql_definitions()

pytestmark = pytest.mark.parametrize("name", DEFINITIONS)


def test_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_sql(JOBS[name](spark, sample), sample, DEFINITIONS[name])


def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward, many_partitions, name
):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, DEFINITIONS[name])


def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(JOBS[name](spark, empty), empty, DEFINITIONS[name])

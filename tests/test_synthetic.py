import math
from collections import Counter
from datetime import date

import pytest

from sitewarden import Model
from sitewarden.quality import audits, checks
from sitewarden.schema import TABLES
from sitewarden.synthetic import queries
from tests.support import copy_tables_reordered, collect_sorted_rows, sql_rows


def assert_shares(values, weights):
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), value


def test_generated_technician_attributes_are_uniformly_distributed(spark, tables):
    folder = tables(technicians=[{}] * 8998 + [{"region": "north"}, {"region": ""}])
    keys, names, regions, levels, hire_dates = zip(
        *collect_sorted_rows(queries.generate_table(spark, folder))
    )
    assert keys == tuple(range(1, 9001))
    assert all(0 < len(name) <= 100 for name in names)
    assert_shares(regions, {"North": 1, "north": 1, "": 1})
    assert_shares(
        levels, dict.fromkeys(["Level 1", "Level 2", "Level 3", "Master Technician"], 1)
    )
    assert_shares(
        [day.year for day in hire_dates],
        dict.fromkeys(range(2018, 2025), 365) | {2025: 181},
    )
    assert max(hire_dates) <= date(2025, 6, 30)


def test_generated_inspections_follow_generation_rules(
    spark, larger_sample, many_partitions
):
    rows = collect_sorted_rows(queries.generate_children(spark, larger_sample))
    keys, equipment_ids, technician_ids, dates, results, _, _ = zip(*rows)
    assert keys == tuple(range(1, len(rows) + 1))
    assert list(equipment_ids) == sorted(equipment_ids)
    inspected_query = (
        "SELECT equipment_id FROM equipment WHERE last_inspection_date IS NOT NULL"
    )
    assert [(key,) for key in Counter(equipment_ids)] == sql_rows(
        larger_sample, inspected_query
    )
    assert_shares(Counter(equipment_ids).values(), {1: 1, 2: 1, 3: 1})
    assert_shares(results, {"Pass": 70, "Pass with Deficiency": 22, "Fail": 8})
    assert_shares(
        technician_ids,
        {row[0]: 1 for row in sql_rows(larger_sample, "FROM technicians")},
    )
    assert (min(dates), max(dates)) == (date(2024, 1, 1), date(2026, 6, 30))
    findings = {
        (result == "Pass", deficiencies, bool(note))
        for *_, result, deficiencies, note in rows
    }
    assert findings == {
        (True, 0, False),
        *[(False, deficiencies, True) for deficiencies in (1, 2, 3, 4)],
    }


def test_generates_no_inspections_without_technicians(spark, tables):
    folder = tables(equipment=[{"last_inspection_date": date(2026, 1, 1)}])
    assert queries.generate_children(spark, folder).isEmpty()


@pytest.mark.parametrize("job", [queries.generate_table, queries.generate_children])
def test_generation_is_deterministic_for_a_given_seed(
    spark, awkward, tmp_path, configure, job
):
    rows = collect_sorted_rows(job(spark, awkward))
    assert collect_sorted_rows(job(spark, awkward, seed=1)) != rows
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert (
        collect_sorted_rows(job(spark, copy_tables_reordered(awkward, tmp_path)))
        == rows
    )


def test_generated_model_is_valid_and_has_expected_cardinalities(spark, sample, out):
    counts = {
        row[0]: row[1]
        for row in collect_sorted_rows(queries.generate_model(spark, sample, out))
    }
    model = Model.read(spark, out)
    assert counts["customers"] == Model.read(spark, sample).customers.count()
    assert audits.check_foreign_keys(model).where("orphan_rows > 0").isEmpty()
    assert (
        audits.columns(model).where("null_violations + length_violations > 0").isEmpty()
    )
    for table in TABLES:
        assert collect_sorted_rows(model[table], table.key) == [
            (n + 1,) for n in range(counts[table.name])
        ]
    cardinality_bounds = {
        "sites GROUP BY customer_id": (1, 3),
        "equipment GROUP BY site_id": (3, 10),
        "incidents GROUP BY site_id": (1, 2),
        "training_sessions GROUP BY customer_id": (1, 3),
    }
    for grouping, bounds in cardinality_bounds.items():
        bounds_query = (
            f"SELECT min(n), max(n) FROM (SELECT count(*) AS n FROM {grouping})"
        )
        assert sql_rows(out, bounds_query) == [bounds]
    types_query = "SELECT DISTINCT equipment_type FROM equipment"
    assert sql_rows(out, types_query) == sql_rows(sample, types_query)


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (queries.inject_orphans, checks.ORPHANED_EQUIPMENT),
        (queries.inject_blanks, checks.MISSING_NAMES),
        (queries.inject_duplicates, checks.DUPLICATE_INSPECTIONS),
    ],
)
def test_each_injected_defect_is_one_issue_even_with_max_int64_key(
    spark, tables, job, check
):
    keys = [*range(-3, 196), 2**63 - 1]
    folder = tables(
        sites=[{"site_id": key} for key in keys],
        customers=[{"customer_id": key} for key in keys],
        equipment=[{"equipment_id": key} for key in keys],
        inspections=[{"inspection_id": key, "equipment_id": key} for key in keys],
    )
    model = Model.read(spark, folder)
    corrupted = job(spark, folder, percent=25)
    injected_count = corrupted.exceptAll(model[check.table]).count()
    assert 25 < injected_count < 75
    assert collect_sorted_rows(
        check.count(model.replace(**{check.table.name: corrupted}))
    ) == [(injected_count,)]
    assert corrupted.select(check.table.key).distinct().count() == corrupted.count()


def test_generated_model_preserves_equipment_type_frequencies(spark, sample, out):
    queries.generate_model(spark, sample, out)
    frequency_query = "SELECT equipment_type, count(*) / sum(count(*)) OVER () FROM equipment GROUP BY 1"
    expected = dict(sql_rows(sample, frequency_query))
    assert min(expected.values()) < 0.01
    assert dict.fromkeys(expected, 0) | dict(
        sql_rows(out, frequency_query)
    ) == pytest.approx(expected, abs=0.04)

"""Test the ML models for agreement with exact solutions, holdout accuracy and data leakage."""

import itertools
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from sitewarden import Model
from sitewarden.learning import queries, topics
from tests.support import (
    assert_same_rows,
    copy_tables_with_overrides,
    collect_sorted_rows,
    sql_rows,
)


def exact_technician_effects(data_dir):
    """Compute the reference ridge solution by solving the dense normal equations for all effects."""
    rows = sql_rows(
        data_dir,
        "SELECT technician_id, equipment_id, deficiencies_found "
        "FROM inspections SEMI JOIN technicians USING (technician_id)",
    )
    if not rows:
        return {}
    technician_ids, equipment_ids, deficiencies = map(np.array, zip(*rows, strict=True))
    design = (
        np.hstack(
            [
                keys[:, None] == np.unique(keys)
                for keys in (technician_ids, equipment_ids)
            ]
        )
        * 1.0
    )
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design.T @ (deficiencies - deficiencies.mean())
    )
    return {
        key: (
            (technician_ids == key).sum(),
            deficiencies[technician_ids == key].mean(),
            effects[index],
        )
        for index, key in enumerate(np.unique(technician_ids).tolist())
    }


def assert_exact_strictness(spark, data_dir):
    expected = exact_technician_effects(data_dir)
    fitted = collect_sorted_rows(queries.technician_strictness(spark, data_dir))
    assert [row[0] for row in fitted] == list(expected)
    for key, count, mean, effect in fitted:
        assert (count, mean) == pytest.approx(expected[key][:2])
        assert effect == pytest.approx(expected[key][2], abs=5e-4)


def test_strictness_matches_exact_solution(spark, data_dir, many_partitions):
    assert_exact_strictness(spark, data_dir)


def test_strictness_converges_with_skewed_equipment_key(spark, tables):
    hot_key_rows = [
        {"technician_id": 1 + n % 2, "deficiencies_found": 3 + n % 2}
        for n in range(20_000)
    ]
    other_rows = [
        {"technician_id": 3, "equipment_id": 2 + n % 5} for n in range(10_000)
    ]
    assert_exact_strictness(
        spark, tables(technicians=[{}] * 3, inspections=hot_key_rows + other_rows)
    )


def poisson_deviance(actual, predicted):
    return (
        2
        * (
            actual * np.log(np.maximum(actual, 1) / predicted) - actual + predicted
        ).mean()
    )


def test_site_forecast_outperforms_mean_baseline(spark, larger_sample):
    forecast_df = queries.site_incident_forecast(spark, larger_sample)
    actuals_sql = "SELECT site_id, count(*) FILTER (year(incident_date) = 2026) "
    actuals_sql += "FROM sites LEFT JOIN incidents USING (site_id) GROUP BY ALL"
    assert collect_sorted_rows(forecast_df, "site_id", "actual_incidents") == sql_rows(
        larger_sample, actuals_sql
    )
    _, actual, predicted = np.array(collect_sorted_rows(forecast_df)).T
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert poisson_deviance(actual, predicted) < 0.9 * poisson_deviance(
        actual, actual.mean()
    )


def test_site_with_most_incidents_dominates_forecast(spark, tables):
    incidents = [{}] * 30_000 + [{"site_id": site} for site in range(2, 40)]
    equipment = [{"site_id": site % 70} for site in range(100)]
    folder = tables(sites=[{}] * 100, equipment=equipment, incidents=incidents)
    predicted = [
        row[2]
        for row in collect_sorted_rows(queries.site_incident_forecast(spark, folder))
    ]
    assert predicted[0] > 0.9 * sum(predicted)
    assert min(predicted) > 0


def test_trend_forecast_is_accurate_on_holdout_months(spark, larger_sample):
    forecast = collect_sorted_rows(
        queries.incident_trend_forecast(spark, larger_sample)
    )
    actuals_sql = """
        SELECT industry, strftime(incident_date, '%Y-%m'), count(*)
        FROM incidents JOIN sites USING (site_id) JOIN customers USING (customer_id)
        GROUP BY ALL
    """
    counts = {row[:2]: row[2] for row in sql_rows(larger_sample, actuals_sql)}
    train_industries = sorted(
        {industry for industry, month in counts if month < "2026"}
    )
    forecast_keys = [
        (industry, f"2026-0{month}")
        for industry in train_industries
        for month in range(1, 7)
    ]
    assert [row[:3] for row in forecast] == [
        (*key, counts.get(key, 0)) for key in forecast_keys
    ]
    assert sum(abs(row[2] - row[3]) for row in forecast) < 0.35 * sum(
        row[2] for row in forecast
    )


def test_isolated_old_incident_does_not_inflate_trend(spark, tables):
    steady_incidents = [
        {"incident_date": date(2025, month, 1)} for month in range(1, 13)
    ] * 100
    incidents = [{"incident_date": date(2024, 1, 1)}, *steady_incidents]
    folder = tables(customers=[{}], sites=[{}], incidents=incidents)
    forecast = collect_sorted_rows(queries.incident_trend_forecast(spark, folder))
    assert [row[-1] for row in forecast] == pytest.approx([100] * 6, rel=0.05)


@pytest.mark.parametrize(
    "job", [queries.site_incident_forecast, queries.incident_trend_forecast]
)
def test_forecasts_do_not_leak_post_cutoff_data(spark, sample, tmp_path, job):
    pre_cutoff_dir = copy_tables_with_overrides(
        sample,
        tmp_path,
        incidents="FROM incidents WHERE year(incident_date) < 2026",
        inspections="FROM inspections WHERE year(inspection_date) < 2026",
        equipment="SELECT * REPLACE ('x' AS status) FROM equipment WHERE year(install_date) < 2026",
    )
    forecasts = [
        collect_sorted_rows(job(spark, d).drop("actual_incidents"))
        for d in (sample, pre_cutoff_dir)
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize(
    "job", [queries.site_incident_forecast, queries.incident_trend_forecast]
)
def test_each_additional_same_day_incident_increases_forecast(spark, tables, job):
    def get_forecast_total(spike_count):
        days = [(month, 1) for month in range(1, 13)] + [(3, 15)] * spike_count
        incidents = [
            {"incident_date": date(year, *day)} for year in (2024, 2025) for day in days
        ]
        folder = tables(customers=[{}], sites=[{}], incidents=incidents)
        return sum(row[-1] for row in collect_sorted_rows(job(spark, folder)))

    assert [get_forecast_total(30), get_forecast_total(31)] == pytest.approx(
        [6 + 0.95 * 30, 6 + 0.95 * 31]
    )


def test_older_incidents_contribute_with_decayed_weight(spark, tables):
    incidents = [
        {"site_id": site, "incident_date": date(year, month, 1)}
        for site, year in [(1, 2025), (2, 2023)]
        for month in range(1, 13)
    ]
    folder = tables(
        customers=[{"industry": name} for name in "ABC"],
        sites=[{"customer_id": customer} for customer in (1, 2, 3)],
        incidents=incidents * 50 + [{"incident_date": date(1600, 1, 1)}],
    )
    by_industry = queries.incident_trend_forecast(spark, folder).groupBy("industry")
    recent, old = (
        total for _, total in collect_sorted_rows(by_industry.sum("forecast_incidents"))
    )
    assert old == pytest.approx(0.49 * recent) and old > 50
    recent, old, no_history = (
        row[-1]
        for row in collect_sorted_rows(queries.site_incident_forecast(spark, folder))
    )
    assert recent > old > 20 * no_history


def test_severity_classifier_outperforms_majority_class_and_ignores_case(
    spark, larger_sample, tmp_path
):
    predictions = collect_sorted_rows(
        queries.incident_severity_classifier(spark, larger_sample)
    )
    [(majority_class,)] = sql_rows(
        larger_sample, "SELECT mode(severity) FROM incidents"
    )
    gain = sum(
        (severity == predicted) - (severity == majority_class)
        for _, severity, predicted in predictions
    )
    assert gain > 0.12 * len(predictions)

    uppercase_sql = "SELECT * REPLACE (upper(root_cause) AS root_cause) FROM incidents"
    folder = copy_tables_with_overrides(
        larger_sample, tmp_path, incidents=uppercase_sql
    )
    assert (
        collect_sorted_rows(queries.incident_severity_classifier(spark, folder))
        == predictions
    )


def test_segments_are_compact_clusters_of_expected_features(spark, larger_sample):
    segments = collect_sorted_rows(queries.customer_risk_segments(spark, larger_sample))
    features_sql = """
        SELECT customer_id, ln(count(status)), avg((status = 'Overdue')::INTEGER),
               coalesce(avg(deficiencies_found), 0), ln(1 + count(incident_id))
        FROM (
            SELECT site_id, status FROM equipment
            UNION ALL BY NAME SELECT site_id, incident_id FROM incidents
            UNION ALL BY NAME SELECT site_id, deficiencies_found
                FROM inspections JOIN equipment USING (equipment_id)
        ) JOIN sites USING (site_id) JOIN customers USING (customer_id)
        GROUP BY ALL HAVING count(status) > 0
    """
    assert_same_rows(
        [row[:-1] for row in segments], sql_rows(larger_sample, features_sql)
    )

    matrix = np.array(segments)
    points, labels = matrix[:, 1:-1], matrix[:, -1].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_topics_recover_known_defects_despite_boilerplate(spark, tables):
    # Synthetic notes: each equipment type has a distinct defect, reported on 12 different parts.
    defects = ["is badly corroded", "leaks under test", "does not respond"]
    notes = [
        {
            "equipment_id": equipment_id,
            "notes": f"Part{part}{'x' * equipment_id} {defect}, bay 7. Quote to follow.",
        }
        for equipment_id, defect in enumerate(defects, start=1)
        for part in "abcdefghijkl"
    ]
    folder = tables(
        equipment=[{"equipment_type": equipment_type} for equipment_type in "ABC"],
        inspections=[*notes, {"notes": " 12 "}, {"notes": None}],
    )
    topics_df = topics.extract_note_topics(Model.read(spark, folder), topics=3)
    assert collect_sorted_rows(topics_df.drop("topic")) == [
        ("A", "badly corroded", 12, 1.0),
        ("B", "leaks test under", 12, 1.0),
        ("C", "does not respond", 12, 1.0),
    ]


def test_frequently_repeated_note_gets_topic_in_large_vocabulary(spark, tables):
    # Synthetic notes: each of the 12,000 filler words appears in three different clauses.
    words = [
        "".join(letters) for letters in itertools.product("bcdefghjklm", repeat=4)
    ][:12_000]
    filler_notes = [{"notes": " ".join(words[i : i + 3])} for i in range(12_000)]
    repeated_notes = [{"equipment_id": 2, "notes": "Zinc worn."}] * 5000
    folder = tables(
        equipment=[{}, {"equipment_type": "Pipe"}],
        inspections=filler_notes + repeated_notes,
    )
    topics_df = queries.deficiency_note_topics(spark, folder)
    assert topics_df.where("topic IS NULL").isEmpty()
    assert collect_sorted_rows(
        topics_df.where("equipment_type = 'Pipe'"), "top_terms", "share"
    ) == [("worn zinc", 1)]


def test_topic_shares_cover_all_notes_containing_words(spark, sample):
    note_counts = defaultdict(int)
    shares = defaultdict(float)
    for equipment_type, _, _, count, share in collect_sorted_rows(
        queries.deficiency_note_topics(spark, sample)
    ):
        note_counts[equipment_type] += count
        shares[equipment_type] += share
    note_counts_sql = r"""
        SELECT equipment_type, count(*) FROM inspections JOIN equipment USING (equipment_id)
        WHERE regexp_matches(notes, '\pL') GROUP BY ALL
    """
    assert note_counts == dict(sql_rows(sample, note_counts_sql))
    assert shares == pytest.approx(dict.fromkeys(note_counts, 1.0))

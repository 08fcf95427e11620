"""Boundary tests with hand-computed expected results, independent of the reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from sitewarden.catalog import discover_entry_points
from sitewarden.functions.dates import REPORT_DATE
from sitewarden.quality import consistency
from tests.support import assert_same_rows, collect_sorted_rows

JOBS = discover_entry_points()


@pytest.fixture
def run(spark, tables):
    """Run a job on the given rows. Customers and sites default to customer 1 and its site 1."""

    def run_job(job_name, **table_rows):
        return collect_sorted_rows(
            JOBS[job_name](
                spark, tables(**{"customers": [{}], "sites": [{}], **table_rows})
            )
        )

    return run_job


def day(offset):
    """Return 2024-01-10 plus `offset` days. 2024 is a leap year, so the anniversary is day 366."""
    return date(2024, 1, 10) + timedelta(days=offset)


def visit(equipment_id, day_offset, result="Pass", **overrides):
    return {
        "equipment_id": equipment_id,
        "inspection_date": day(day_offset),
        "result": result,
        **overrides,
    }


def make_item_due_in(days_from_report, **overrides):
    return {
        "next_due_date": REPORT_DATE + timedelta(days=days_from_report),
        **overrides,
    }


def test_overdue_aging_bucket_bounds_are_inclusive(run):
    overdue_items = [
        make_item_due_in(-age, status="Overdue")
        for age in (-5, 0, 30, 31, 90, 91, 365, 366)
    ]
    excluded_items = [
        make_item_due_in(-400),
        make_item_due_in(-400, status="overdue"),
        make_item_due_in(-400, status="Overdue", site_id=9),
    ]
    assert run("overdue_aging", equipment=overdue_items + excluded_items) == [
        ("North", "Alarm", 8, 3, 2, 2, 1, 366, 1)
    ]


def test_upcoming_workload_covers_report_date_through_day_365(run):
    actual = run(
        "upcoming_due_workload",
        technicians=[{}, {}, {"region": "north"}],
        customers=[{}, {"region": "South"}],
        sites=[{}, {"customer_id": 2}],
        equipment=[
            make_item_due_in(-1),
            make_item_due_in(0),
            make_item_due_in(0),
            make_item_due_in(365),
            make_item_due_in(366),
            make_item_due_in(1, site_id=2),
        ],
    )
    assert actual == [
        ("North", "2026-06", 2, 1, 2, 1.0),
        ("North", "2027-06", 1, 1, 2, 0.5),
        ("South", "2026-07", 1, 1, 0, None),
    ]


def test_inspection_intervals_deduplicate_dates_and_are_late_from_366_days(run):
    inspections = [visit(1, offset) for offset in (0, 0, 365, 731, 741)] + [
        visit(2, 0),
        visit(2, 21),
    ]
    actual = run("inspection_intervals", equipment=[{}, {}], inspections=inspections)
    assert actual == [("Annual", "Alarm", 4, 1, 190.5, 193.0, 366)]


def test_same_day_pass_does_not_close_failure_episode(run):
    results = [(0, "Fail"), (0, "Pass"), (3, "pass"), (5, "Fail"), (5, "Fail")]
    results += [(9, "Pass with Deficiency"), (900, "Fail"), (903, "Pass")]
    actual = run(
        "failure_episodes", inspections=[visit(7, *result) for result in results]
    )
    assert day(902) == REPORT_DATE
    assert actual == [(7, day(0), 2, day(9), 9), (7, day(900), 1, None, 2)]


def test_survival_keeps_censored_item_at_risk_through_last_observed_day(run):
    outcomes = {
        1: (0, "Fail"),
        2: (10, "Fail"),
        3: (10, "Pass"),
        4: (9, "Pass"),
        5: (30, "Fail"),
    }
    inspections = [visit(equipment_id, 0) for equipment_id in outcomes] + [
        visit(equipment_id, *outcome) for equipment_id, outcome in outcomes.items()
    ]
    inspections.append(visit(2, 99, "Fail"))
    actual = run("failure_survival", equipment=[{}] * 5, inspections=inspections)
    expected = [
        ("Alarm", 0, 5, 1, 0.8),
        ("Alarm", 10, 3, 1, 0.8 * 2 / 3),
        ("Alarm", 30, 1, 1, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_frequent_notes_normalize_case_and_whitespace_but_not_punctuation(run):
    notes = [
        "Seal  worn",
        " SEAL\tWORN\r\n",
        "seal worn.",
        "École",
        "école",
        "z",
        " \n",
        "",
        None,
    ]
    actual = run(
        "frequent_deficiency_notes", inspections=[{"notes": note} for note in notes]
    )
    assert actual == [
        (1, "seal worn", 2),
        (2, "école", 2),
        (3, "seal worn.", 1),
        (4, "z", 1),
    ]


def test_compliance_at_incident_includes_same_day_records_and_is_overdue_on_day_366(
    run,
):
    actual = run(
        "compliance_at_incident",
        equipment=[{"install_date": day(0)}, {"install_date": day(1)}],
        inspections=[visit(1, 0, "Fail"), visit(1, 0), visit(1, 367)],
        incidents=[
            *({"incident_date": day(n)} for n in (-1, 0, 365, 366, 367)),
            {"site_id": 9},
        ],
    )
    assert actual == [
        (1, 0, 0, 0),
        (2, 1, 0, 1),
        (3, 2, 0, 1),
        (4, 2, 1, 1),
        (5, 2, 1, 0),
    ]


@pytest.fixture
def tied_risks():
    """Tied risk scores: sites 1 and 2 score 20 from different factors, 3 scores 0, 4-13 score 2."""
    return {
        "customers": [{"customer_name": None}] + [{}] * 12,
        "sites": [{"customer_id": customer_id} for customer_id in range(1, 14)],
        "equipment": [
            {"site_id": 2, "status": "Overdue"},
            *[{"site_id": 2}] * 2,
            {"site_id": 3},
        ],
        "incidents": [{}] * 10 + [{"site_id": site_id} for site_id in range(4, 15)],
    }


def test_top_sites_break_ties_by_id_and_limit_to_ten(run, tied_risks):
    assert run("top_risk_sites", **tied_risks) == [
        ("Upland", 1, 1, 0, 0, 10, 20.0),
        ("Upland", 2, 2, 3, 1, 0, 20.0),
        *[("Upland", rank, rank + 1, 0, 0, 1, 2.0) for rank in range(3, 11)],
    ]


def test_top_accounts_break_ties_by_id_and_keep_null_names(run, tied_risks):
    assert run("top_risk_accounts", **tied_risks) == [
        (1, 1, None, 20.0),
        (2, 2, "Customer", 20.0),
        *[(rank, rank + 1, "Customer", 2.0) for rank in range(3, 11)],
    ]


def test_scorecard_joins_do_not_fan_out(run):
    actual = run(
        "customer_scorecard",
        customers=[{}, {}],
        sites=[{}, {}],
        equipment=[
            {},
            {"status": "Overdue"},
            {"status": "Unknown"},
            {"status": "Unknown"},
        ],
        inspections=[
            {"deficiencies_found": 3},
            {"technician_id": None},
            {"equipment_id": 9},
        ],
        incidents=[{}] * 3,
        training_sessions=[{"pass_rate": Decimal("0.5"), "attendee_count": 90}, {}],
    )
    active_row = (1, 2, 4, 1, 2, 3, 2, 0.25, 1.5, 150.0, 0.7)
    inactive_row = (2, *[0] * 6, *[None] * 4)
    assert_same_rows(actual, [active_row, inactive_row])


def test_rolling_trend_uses_twelve_month_window(run):
    incident_dates = [date(2024, 1, 31)] * 3 + [date(2025, 1, 1)]
    actual = run(
        "incident_rolling_trend",
        incidents=[{"incident_date": d} for d in incident_dates],
    )
    assert [(month, *metrics) for month, _, _, *metrics in actual] == [
        ("2024-01", 3, 3, None),
        *[(f"2024-{month:02d}", 0, 3, None) for month in range(2, 13)],
        ("2025-01", 1, 1, -2),
    ]


def test_tied_peers_share_rank_and_peer_failure_rate_excludes_self(run):
    results = {1: ["Fail", "Pass"], 2: ["Pass", "Pass"], 3: ["Fail"], 4: ["Pass"]}
    actual = run(
        "technician_peer_ranking",
        technicians=[{}, {}, {}, {"certification_level": "Level 2"}],
        inspections=[
            {"technician_id": tech_id, "result": r}
            for tech_id in results
            for r in results[tech_id]
        ],
    )
    assert actual == [
        (1, 2025, 2, 1, 0.5, 1 / 3),
        (2, 2025, 2, 1, 0.0, 2 / 3),
        (3, 2025, 1, 3, 1.0, 0.25),
        (4, 2025, 1, 1, 0.0, None),
    ]


def test_drillthrough_selects_top_ten_known_technicians_and_breaks_ties_by_id(run):
    technician_ids = [*range(1, 13), 12, *[None, 99] * 5]
    inspections = [{"technician_id": tech_id} for tech_id in technician_ids]
    actual = run(
        "technician_drillthrough", technicians=[{}] * 12, inspections=inspections
    )
    assert [row[:2] for row in actual] == [
        *((i, i) for i in range(1, 10)),
        (12, 12),
        (13, 12),
    ]


def test_training_coverage_uses_one_year_window_and_includes_untaken_courses(run):
    sessions = [
        {
            "session_date": date(2025, 7, 1),
            "attendee_count": 30,
            "pass_rate": Decimal("0.5"),
        },
        {"session_date": date(2026, 6, 30)},
        {"session_date": date(2025, 6, 30), "customer_id": 2},
        {"session_date": date(2026, 7, 1), "customer_id": 2},
        {"training_type": "Rescue", "customer_id": 9},
    ]
    assert_same_rows(
        run("training_coverage", customers=[{}, {}], training_sessions=sessions),
        [
            ("Schools", "Drill", 2, 1, 0.5, 40, 0.6),
            ("Schools", "Rescue", 2, 0, 0.0, 0, None),
        ],
    )


def test_training_windows_cover_days_1_to_90_before_and_after_session(run):
    session_dates = [day(200), day(200), date(2024, 3, 30), date(2026, 4, 2)]
    actual = run(
        "training_incident_effect",
        training_sessions=[{"session_date": d} for d in session_dates],
        incidents=[{"incident_date": day(200 + n)} for n in (-91, -90, -1, 0, 90, 91)],
    )
    assert actual == [("Schools", "Drill", 2, 4, 2, 0.5)]


def test_flags_each_conflict_type_and_allows_inspection_on_install_date(run):
    inspections = [
        visit(1, 5),
        visit(1, 4),
        visit(1, -1),
        visit(1, 6, deficiencies_found=1),
        visit(1, 7, "Fail"),
        visit(1, 8, "fail"),
        visit(9, 9),
        visit(9, 9, "Fail", deficiencies_found=1),
    ]
    dimensions = {
        "technicians": [{"hire_date": day(0)}],
        "equipment": [{"install_date": day(5)}],
    }
    assert run("inspection_conflicts", **dimensions, inspections=inspections) == [
        (2, True, False, False, False),
        (3, True, True, False, False),
        (4, False, False, True, False),
        (5, False, False, True, False),
        (7, False, False, False, True),
        (8, False, False, False, True),
    ]


def test_reconciliation_ignores_future_inspections_and_marks_overdue_on_day_366(run):
    actual = run(
        "last_inspection_reconciliation",
        equipment=[
            {"last_inspection_date": d} for d in (None, None, day(5), day(5), None)
        ],
        inspections=[visit(1, 537), visit(2, 536), visit(3, 5), visit(3, 903)],
    )
    assert actual == [
        (1, None, day(537), "Compliant", "Compliant"),
        (2, None, day(536), "Compliant", "Overdue"),
        (4, day(5), None, "Compliant", "Overdue"),
    ]


def test_defect_injected_into_already_invalid_row_adds_no_issue(run):
    actual = run(
        "defect_drill",
        customers=[
            {},
            {"customer_id": 100},
            {"customer_id": 200, "customer_name": " "},
        ],
        equipment=[{}, {"equipment_id": 100}, {"equipment_id": 200, "site_id": None}],
        inspections=[
            {},
            {"inspection_id": 100},
            {"inspection_id": 200, "result": "Fail"},
        ],
    )
    assert actual == [
        ("Customers Missing Name", 2, 1, 3),
        ("Duplicate Inspections", 2, 1, 2),
        ("Orphaned Equipment (broken FK)", 2, 1, 2),
    ]


def test_item_is_missed_only_when_site_is_visited_after_due_date(run):
    inspections = [visit(1, 0), visit(2, 1), visit(3, 366), visit(3, 903)]
    actual = run("missed_items", equipment=[{}] * 3, inspections=inspections)
    assert actual == [(1, 1, "Alarm", day(0), day(365), day(366))]


def test_incident_bursts_split_on_gaps_over_seven_days(run):
    events = [(0, "Low"), (0, "High"), (7, "Medium"), (15, "Critical"), (16, "Low")]
    incidents = [
        {"incident_date": day(offset), "severity": severity}
        for offset, severity in events
    ]
    assert run("incident_bursts", incidents=incidents) == [
        (1, day(0), day(7), 3, "High")
    ]


@pytest.mark.parametrize("mistyped", [None, 0, 17, 30])
def test_far_future_date_does_not_affect_lateness_of_other_entries(
    run, monkeypatch, mistyped
):
    monkeypatch.setattr(consistency, "_BLOCK_ENTRIES", 30)
    delays = [0] * 30 + [8, 7, 0, 0]
    inspections = [
        visit(1, 100 - delay, technician_id=i) for i, delay in enumerate(delays)
    ]
    if mistyped is not None:
        inspections[mistyped]["inspection_date"], delays[mistyped] = date(2099, 1, 1), 0
    expected = [(i, 1, int(delay > 7), delay) for i, delay in enumerate(delays)]
    assert run("late_entries", inspections=inspections) == expected


def test_every_entry_in_long_backlog_is_flagged_late(run, monkeypatch, many_partitions):
    monkeypatch.setattr(consistency, "_BLOCK_ENTRIES", 30)
    on_time_entry = visit(1, 100, technician_id=1)
    late_entry = visit(1, 60, technician_id=2)
    inspections = [on_time_entry] * 30 + [late_entry] * 500 + [on_time_entry] * 5
    assert run("late_entries", inspections=inspections) == [
        (1, 35, 0, 0),
        (2, 500, 500, 40),
    ]


def test_backtest_scores_as_of_cutoff_and_counts_incidents_in_next_six_months(run):
    cutoff = date(2025, 12, 31)
    inspection_offsets = {1: -365, 2: -366, 3: 1}
    actual = run(
        "risk_score_backtest",
        customers=[{}, {}],
        sites=[{}, {"customer_id": 2}, {"customer_id": 2}],
        equipment=[
            {},
            {"site_id": 2},
            {"site_id": 2},
            {"install_date": date(2026, 1, 1)},
        ],
        inspections=[
            {
                "equipment_id": equipment_id,
                "inspection_date": cutoff + timedelta(offset),
            }
            for equipment_id, offset in inspection_offsets.items()
        ],
        incidents=[
            {"site_id": 2, "incident_date": cutoff + timedelta(n)}
            for n in (0, 181, 182)
        ],
    )
    assert actual == [(1, 1, 62, 62, 2, 1, 50.0), (6, 1, 0, 0, 1, 0, 0.0)]

"""View tests with hand-calculated expected values. `test_sql_definitions` covers full tables."""

from datetime import date
from decimal import Decimal

from sitewarden.reports import queries
from tests.support import collect_sorted_rows

OVERDUE = {"status": "Overdue"}


def test_compliance_rounds_half_up_and_excludes_orphans(spark, tables):
    orphans = [{"site_id": None}, {"site_id": 9}]
    folder = tables(
        customers=[{}], sites=[{}], equipment=[{}] * 36 + [OVERDUE] * 28 + orphans
    )
    report = queries.compliance_by_region(spark, folder)
    assert collect_sorted_rows(report) == [
        ("North", "Schools", 64, 36, 28, Decimal("56.3"))
    ]


def test_overdue_equipment_uses_stored_status_regardless_of_as_of_date(spark, tables):
    past_due = {"next_due_date": date(2026, 1, 1)}
    folder = tables(
        customers=[{}], sites=[{}], equipment=[past_due, past_due | OVERDUE, OVERDUE]
    )
    report = queries.overdue_equipment(spark, folder, as_of=date(2026, 12, 30))
    assert collect_sorted_rows(report, "equipment_id", "days_overdue") == [
        (2, 363),
        (3, -1),
    ]


def test_risk_score_is_exact_uncapped_and_null_without_equipment(spark, tables):
    # One case per customer: (overdue count, equipment count, incident count, expected score).
    cases = [
        (7, 8, 0, "52.5"),
        (7, 16, 1, "28.3"),
        (5, 48, 0, "6.3"),
        (1, 1, 30, "120.0"),
    ]
    cases += [(0, 5, 0, "0.0"), (0, 0, 2, None)]
    equipment, incidents = [], []
    for site_id, (overdue_count, equipment_count, incident_count, _) in enumerate(
        cases, start=1
    ):
        base_row = {"site_id": site_id}
        equipment += [base_row | OVERDUE] * overdue_count + [base_row] * (
            equipment_count - overdue_count
        )
        incidents += [base_row] * incident_count
    sites = [{"customer_id": customer + 1} for customer in range(len(cases))]
    folder = tables(
        customers=sites, sites=sites, equipment=equipment, incidents=incidents
    )

    scores = collect_sorted_rows(
        queries.customer_risk_score(spark, folder), "customer_id", "risk_score"
    )
    assert [score for _, score in scores] == [
        case[3] and Decimal(case[3]) for case in cases
    ]
    ranked = queries.top_risk_customers(spark, folder).collect()
    assert [row.customer_id for row in ranked] == [4, 1, 2, 3, 5, 6]


def test_training_summary_groups_by_customer_name_with_unweighted_pass_rate(
    spark, tables
):
    sessions = [
        {
            "customer_id": customer,
            "attendee_count": attendees,
            "pass_rate": Decimal(rate),
        }
        for customer, attendees, rate in [
            (1, 6, "0.88"),
            (1, 14, "0.75"),
            (2, 40, "0.85"),
        ]
    ]
    report = queries.training_summary(
        spark, tables(customers=[{}, {}], training_sessions=sessions)
    )
    assert collect_sorted_rows(report) == [
        ("Customer", "Schools", 3, 60, Decimal("82.7"))
    ]


def test_top_technicians_breaks_ties_by_id_and_excludes_those_without_inspections(
    spark, tables
):
    inspections = [{"technician_id": n} for n in [13, *range(13, 1, -1)]]
    ranked = queries.top_technicians(
        spark, tables(technicians=[{}] * 13, inspections=inspections)
    )
    assert [row.technician_id for row in ranked.collect()] == [13, *range(2, 11)]


def test_register_views_is_idempotent_and_views_are_consistent(spark, sample):
    digest = collect_sorted_rows(queries.register_views(spark, sample))
    assert collect_sorted_rows(queries.register_views(spark, sample)) == digest
    overdue_count = spark.sql(
        "SELECT sum(overdue_count) FROM vw_compliance_by_region"
    ).first()[0]
    assert spark.table("vw_overdue_equipment").count() == overdue_count > 0
    assert len(spark.catalog.listTables(pattern="vw_*")) == 6

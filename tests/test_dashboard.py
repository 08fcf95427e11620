from functools import partial

import pytest
from pyspark.sql import functions as F

from sitewarden import Model
from sitewarden.dashboard import measures, pages, queries
from sitewarden.operators.relationships import slice_model
from sitewarden.schema import CUSTOMERS, EQUIPMENT, SITES, TABLES, TECHNICIANS
from sitewarden.sources.releases import published_folder
from tests.support import assert_same_rows, collect_sorted_rows


def test_measures_are_null_for_empty_input(spark, empty):
    totals_df = measures.evaluate(Model.read(spark, empty), measures.KEY_MEASURES)
    assert collect_sorted_rows(totals_df) == [(None,) * 5]


def test_incident_rate_counts_all_sites_and_risk_score_does_not_require_equipment(
    spark, tables
):
    model = Model.read(
        spark, tables(customers=[{}], sites=[{}] * 4, incidents=[{}] * 2)
    )
    measures_df = measures.evaluate(
        model, [measures.INCIDENT_RATE, measures.RISK_SCORE]
    )
    assert collect_sorted_rows(measures_df) == [(50.0, 4.0)]


def test_orphan_rows_are_counted_unless_ancestor_table_is_filtered(spark, tables):
    folder = tables(
        customers=[{}], sites=[{}], equipment=[{}, {"site_id": 9, "status": "Overdue"}]
    )
    assert collect_sorted_rows(queries.compliance_kpis(spark, folder)) == [(0.5, 1)]
    assert collect_sorted_rows(queries.compliance_kpis(spark, folder, ["Schools"])) == [
        (1.0, None)
    ]
    assert (
        collect_sorted_rows(
            queries.compliance_status_by_region(spark, folder, ["Shops"])
        )
        == []
    )


def test_filters_propagate_only_from_parent_to_child(spark, tables):
    inspections = [{"deficiencies_found": 4}, {"technician_id": 2}]
    folder = tables(
        technicians=[{}, {}], equipment=[{}, {"status": "x"}], inspections=inspections
    )
    measures_df = measures.evaluate(
        Model.read(spark, folder),
        [measures.COMPLIANCE_RATE, measures.AVG_DEFICIENCIES],
        filters={TECHNICIANS: F.col("technician_id") == 1},
    )
    assert collect_sorted_rows(measures_df) == [(0.5, 4.0)]


@pytest.mark.parametrize(
    "page",
    [
        pages.compliance_overview,
        pages.technician_workload,
        pages.incidents_by_month_severity,
        partial(measures.evaluate, measures=measures.KEY_MEASURES),
    ],
)
def test_filtered_page_matches_page_on_sliced_model(spark, awkward, page):
    model = Model.read(spark, awkward)
    filters = {
        CUSTOMERS: F.col("industry") != "Shops",
        SITES: F.col("province") == "Coast",
        TECHNICIANS: F.col("region") == "South",
    }
    expected = collect_sorted_rows(page(slice_model(model, filters)))
    assert expected
    assert_same_rows(collect_sorted_rows(page(model, filters=filters)), expected)


def test_slice_model_preserves_schemas_and_is_idempotent(spark, awkward, out):
    first_result = collect_sorted_rows(queries.slice_model(spark, awkward, out))
    for table in TABLES:
        assert spark.read.parquet(f"{out}/{table.name}.parquet").schema == table.schema
    assert collect_sorted_rows(queries.slice_model(spark, out)) == first_result


@pytest.fixture
def three_statuses(spark, tables):
    equipment = [
        {"status": status}
        for status in ["Compliant"] * 3 + ["Overdue", "overdue", "overdue"]
    ]
    return Model.read(
        spark, tables(customers=[{}], sites=[{}], equipment=equipment, incidents=[{}])
    )


def test_measure_status_filter_overrides_status_slicer(three_statuses):
    selected_measures = [
        measures.COMPLIANCE_RATE,
        measures.OVERDUE_COUNT,
        measures.RISK_SCORE,
    ]
    rows_by_status = collect_sorted_rows(
        measures.evaluate(three_statuses, selected_measures, [EQUIPMENT["status"]])
    )
    assert rows_by_status == [
        ("Compliant", 1, 1, 22),
        ("Overdue", 3, 1, 62),
        ("overdue", 1.5, 1, 32),
    ]
    for status, *values in rows_by_status:
        sliced_df = measures.evaluate(
            three_statuses, selected_measures, statuses=[status]
        )
        assert collect_sorted_rows(sliced_df) == [tuple(values)]


def test_rejects_filter_with_nested_status_predicate(three_statuses):
    filters = {EQUIPMENT: (F.col("status") == "Overdue") | (F.col("site_id") == 2)}
    with pytest.raises(ValueError, match="statuses"):
        measures.evaluate(three_statuses, [measures.OVERDUE_COUNT], filters=filters)


def test_publish_dashboard_replaces_previous_release_and_applies_filters(
    spark, tables, out
):
    folder = tables(
        technicians=[{}, {}],
        customers=[{}],
        sites=[{}],
        equipment=[{}, {"site_id": 9, "status": "Overdue"}],
        inspections=[{}, {}, {"equipment_id": 2, "technician_id": 2, "notes": "Worn."}],
    )
    sliced_df = queries.publish_dashboard(spark, folder, out).where("visual = 'cards'")
    assert collect_sorted_rows(sliced_df, "series", "value") == [("compliance_rate", 1)]
    queries.publish_dashboard(spark, folder, out, industries=[], technician_ids=[2])
    cards_df, drillthrough_df = (
        spark.read.parquet(f"{published_folder(spark, out)}/{visual}.parquet")
        for visual in ("cards", "drillthrough")
    )
    assert collect_sorted_rows(cards_df) == [(0.5, 1)]
    assert collect_sorted_rows(drillthrough_df, "inspection_id", "notes") == [
        (3, "Worn.")
    ]


@pytest.mark.parametrize(
    "page",
    [
        queries.compliance_overview,
        queries.technician_workload,
        queries.technician_drillthrough,
        queries.incidents_by_month_severity,
        queries.top_risk_accounts,
    ],
)
def test_every_page_applies_industry_slicer(spark, awkward, out, page):
    queries.slice_model(spark, awkward, out, ["Shops"])
    expected = collect_sorted_rows(page(spark, out))
    assert (
        collect_sorted_rows(page(spark, awkward, industries=["Shops"]))
        == expected
        != []
    )

"""Tests for analytics queries with no SQL equivalent. `test_sql_definitions` covers the rest."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

from sitewarden.analytics import queries
from tests.support import copy_tables_reordered, collect_sorted_rows, sql_rows

OVERDUE_ITEMS_SQL = """
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
    WHERE status = 'Overdue'
"""


def test_dispatch_assigns_sites_within_region_and_balances_load(
    spark, data_dir, many_partitions
):
    assignments = collect_sorted_rows(queries.overdue_dispatch(spark, data_dir))
    sites = sql_rows(
        data_dir, f"SELECT site_id, region, count(*) {OVERDUE_ITEMS_SQL} GROUP BY ALL"
    )
    assert [row[:3] for row in assignments] == sites

    loads_by_region = defaultdict(dict)
    for region, technician_id in sql_rows(
        data_dir, "SELECT region, technician_id FROM technicians"
    ):
        loads_by_region[region][technician_id] = 0
    for _, region, item_count, technician_id in assignments:
        if region in loads_by_region:
            loads_by_region[region][technician_id] += item_count
        else:
            assert technician_id is None
    for region, loads in loads_by_region.items():
        max_site_items = max((row[2] for row in sites if row[1] == region), default=0)
        assert max(loads.values()) - min(loads.values()) <= max_site_items


def test_dispatch_does_not_depend_on_row_order(spark, sample, tmp_path):
    dispatch_df = queries.overdue_dispatch(
        spark, copy_tables_reordered(sample, tmp_path)
    )
    assert collect_sorted_rows(dispatch_df) == collect_sorted_rows(
        queries.overdue_dispatch(spark, sample)
    )


def test_overdue_quantiles_are_within_rank_tolerance(spark, data_dir):
    days_overdue_sql = "list_sort(list(DATE '2026-06-30' - next_due_date))"
    groups = sql_rows(
        data_dir,
        f"SELECT region, industry, {days_overdue_sql} {OVERDUE_ITEMS_SQL} GROUP BY ALL",
    )
    estimates = collect_sorted_rows(queries.approx_overdue_quantiles(spark, data_dir))
    for (region, industry, values), row in zip(groups, estimates, strict=True):
        assert row[:3] == (region, industry, len(values))
        assert set(row[3:]) <= set(values)
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_coverage_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """
        SELECT ['month+province', 'month', 'province', 'total'][grouping(label, province) + 1],
               label, province, count(*), count(DISTINCT equipment_id), count(DISTINCT site_id)
        FROM (SELECT *, strftime(inspection_date, '%Y-%m') AS label FROM inspections)
        JOIN equipment USING (equipment_id) JOIN sites USING (site_id)
        GROUP BY CUBE (label, province)
        HAVING count(*) > 0
        """,
    )
    estimates = collect_sorted_rows(queries.approx_inspection_coverage(spark, data_dir))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:4] == exact[:4]
        assert all(abs(estimate[i] - exact[i]) <= 0.03 * exact[i] for i in (4, 5))


def test_compliance_history_ends_with_the_last_complete_month(spark, tables):
    equipment = [{"install_date": date(2024, 1, 31)}]
    folder = tables(customers=[{}], sites=[{}], equipment=equipment)
    history = collect_sorted_rows(
        queries.compliance_history(spark, folder, date(2025, 2, 27))
    )
    assert len(history) == 13
    assert [row[:1] + row[2:] for row in history[-2:]] == [
        (date(2024, 12, 31), 1, 0, 1.0),
        (date(2025, 1, 31), 1, 1, 0.0),
    ]


def test_composite_score_stays_between_0_and_100(spark, tables):
    folder = tables(
        customers=[{}, {}],
        sites=[{}],
        equipment=[{"status": "Overdue"}],
        inspections=[{"deficiencies_found": 30}],
        incidents=[{"incident_date": date(2026, 6, 30)}] * 999,
    )
    scores_df = queries.composite_risk_score(spark, folder)
    assert collect_sorted_rows(scores_df, "customer_id", "composite_risk_score") == [
        (1, 99.97),
        (2, 0.0),
    ]

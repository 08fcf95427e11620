from datetime import date, datetime

import pytest

from sitewarden import Model
from sitewarden.catalog import load_sql_definitions
from sitewarden.maintenance import changes, queries, uploads
from sitewarden.maintenance.risk_table import RiskTable
from sitewarden.reports.views import customer_risk_score
from sitewarden.schema import INSPECTION_UPLOADS
from sitewarden.sources.versioned import AppendTable
from tests.support import (
    assert_matches_sql,
    copy_tables_with_overrides,
    collect_sorted_rows,
    sql_rows,
)

DEFINITIONS = load_sql_definitions()
HALF_FEED_SQL = "FROM equipment_updates WHERE hash(update_id) % 2 = 0"


def test_inspection_cycle_is_365_days_inclusive_of_due_date(spark, tables):
    equipment = [
        {"install_date": date(2023, 3, 1)},
        {"last_inspection_date": date(2023, 2, 28)},
        {"last_inspection_date": date(2025, 12, 31)},
    ]
    due_status_df = queries.equipment_due_status(
        spark, tables(equipment=equipment), date(2024, 2, 29)
    )
    assert collect_sorted_rows(due_status_df) == [
        (1, date(2024, 2, 29), "Compliant", 0, True),
        (2, date(2024, 2, 28), "Overdue", 1, True),
        (3, date(2026, 12, 31), "Compliant", 0, False),
    ]


@pytest.mark.parametrize(
    "name", ["equipment_merge", "equipment_history", "assign_keys"]
)
def test_applying_batch_is_idempotent(spark, awkward, out, many_partitions, name):
    for _ in range(2):
        assert_matches_sql(
            getattr(queries, name)(spark, awkward, out), awkward, DEFINITIONS[name]
        )


def test_interrupted_merge_leaves_table_unchanged(
    spark, awkward, out, stop_before_commit
):
    stop_before_commit("changes")
    with pytest.raises(RuntimeError, match="stopped"):
        queries.equipment_merge(spark, awkward, out)
    original_df = Model.read(spark, awkward).equipment
    assert collect_sorted_rows(
        changes.get_or_create_equipment_table(original_df.limit(0), out).read()
    ) == collect_sorted_rows(original_df)


@pytest.mark.parametrize("name", ["equipment_merge", "equipment_history"])
def test_late_arriving_changes_are_applied_in_order(
    spark, awkward, tmp_path, out, name
):
    remaining_feed_sql = f"FROM equipment_updates EXCEPT {HALF_FEED_SQL}"
    for folder, feed_sql in [("first", HALF_FEED_SQL), ("second", remaining_feed_sql)]:
        batch_dir = copy_tables_with_overrides(
            awkward, tmp_path / folder, equipment_updates=feed_sql
        )
        result_df = getattr(queries, name)(spark, batch_dir, out)
    assert_matches_sql(result_df, awkward, DEFINITIONS[name])


def test_incremental_risk_refresh_matches_full_recompute_after_failure_and_retry(
    spark, awkward, tmp_path, out, stop_before_commit
):
    partial_dir = copy_tables_with_overrides(
        awkward, tmp_path / "partial", equipment_updates=HALF_FEED_SQL
    )
    stop_before_commit("customer_risk_score/changes")
    with pytest.raises(RuntimeError, match="stopped"):
        queries.incremental_risk_refresh(spark, partial_dir, out)
    changed_df = queries.incremental_risk_refresh(spark, awkward, out)
    assert_matches_sql(changed_df, awkward, DEFINITIONS["incremental_risk_refresh"])
    assert queries.incremental_risk_refresh(spark, awkward, out).isEmpty()

    model = Model.read(spark, awkward)
    merged_model = model.replace(equipment=queries.equipment_merge(spark, awkward))
    assert collect_sorted_rows(RiskTable(model, out).read()) == collect_sorted_rows(
        customer_risk_score(merged_model)
    )


def test_later_batches_continue_id_sequence_and_deduplicate_rejected_uploads(
    spark, tables, out
):
    existing_rows = [{"inspection_id": 40}]
    early_upload = {
        "upload_id": 9,
        "recorded_at": datetime(2026, 5, 1),
        "deficiencies_found": None,
    }
    first_batch = [{}, {"result": None}, early_upload]
    queries.assign_keys(
        spark, tables(inspections=existing_rows, inspection_uploads=first_batch), out
    )
    folder = tables(
        inspections=existing_rows,
        inspection_uploads=[*first_batch, early_upload | {"upload_id": 4}],
    )
    queries.assign_keys(spark, folder, out)

    inspections_df = uploads.get_or_create_inspections_table(
        Model.read(spark, folder).inspections, out
    ).read()
    assert collect_sorted_rows(inspections_df, "inspection_id", "upload_id") == [
        (40, None),
        (41, 9),
        (42, 1),
        (43, 4),
    ]
    rejected_table = AppendTable(
        spark, f"{out}/refused_uploads", INSPECTION_UPLOADS.schema
    )
    assert collect_sorted_rows(rejected_table.read(), "upload_id") == [(2,)]


def test_posting_uploads_updates_only_schedule_columns_and_is_idempotent(
    spark, awkward, out
):
    updates_by_id = {
        r[0]: r[1:4]
        for r in collect_sorted_rows(
            queries.post_uploads_to_equipment(spark, awkward, out)
        )
    }
    assert updates_by_id
    assert queries.post_uploads_to_equipment(spark, awkward, out).isEmpty()
    table = changes.get_or_create_equipment_table(
        Model.read(spark, awkward).equipment, out
    )
    expected = [
        r[:4] + updates_by_id.get(r[0], r[4:])
        for r in sql_rows(awkward, "FROM equipment")
    ]
    assert collect_sorted_rows(table.read()) == expected

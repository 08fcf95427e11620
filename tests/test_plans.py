from datetime import date

import pytest

from sitewarden import Model
from sitewarden.plans import publishing, queries
from sitewarden.reports import queries as reports
from sitewarden.schema import EQUIPMENT, TABLES
from sitewarden.sources.csv_files import read_csv
from sitewarden.sources.releases import ReleaseRejectedError, published_folder
from tests.support import collect_sorted_rows, sql_rows


def test_rebuild_updates_only_schedule_and_overwrites_previous_output(
    spark, sample, awkward, out
):
    queries.model_rebuild(spark, sample, out)
    queries.model_rebuild(spark, awkward, out, as_of=date(2026, 1, 1))
    due = "coalesce(last_inspection_date, install_date) + 365"
    status = f"if({due} < DATE '2026-01-01', 'Overdue', 'Compliant')"
    rescheduled = (
        f"SELECT * REPLACE ({due} AS next_due_date, {status} AS status) FROM equipment"
    )
    for table in TABLES:
        select_all = f"FROM {table.name}"
        expected = sql_rows(awkward, rescheduled if table is EQUIPMENT else select_all)
        assert sql_rows(out, select_all) == expected


def test_table_load_overwrites_unless_append_is_set(spark, tables, out):
    folder = tables(sites=[{}, {}])
    for append, row_count in [(False, 2), (True, 4), (False, 2)]:
        assert collect_sorted_rows(
            queries.table_load(spark, folder, out, "sites", append)
        ) == [("sites", row_count)]


@pytest.mark.parametrize(
    "job", [queries.materialize_views, queries.bucketed_load, queries.dashboard_refresh]
)
def test_rerun_overwrites_previous_output(spark, awkward, empty, out, job):
    job(spark, awkward, out)
    assert collect_sorted_rows(job(spark, empty, out)) == collect_sorted_rows(
        job(spark, empty)
    )


def test_materialized_views_contain_all_rows_and_columns(spark, awkward, out):
    for name, _, _ in collect_sorted_rows(
        queries.materialize_views(spark, awkward, out)
    ):
        view_df = spark.read.parquet(f"{out}/vw_{name}.parquet")
        assert collect_sorted_rows(view_df) == collect_sorted_rows(
            getattr(reports, name)(spark, awkward)
        )


def test_interrupted_reporting_keeps_checks_and_rerun_completes(
    spark, awkward, out, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr("sitewarden.plans.reporting.write_csv", fail_write)
        queries.validate_and_report(spark, awkward, out)
    assert spark.read.parquet(f"{out}/checks.parquet").count() == 5

    assert queries.validate_and_report(spark, awkward, out).count() == 11
    top_n_reports = ["top_overdue_equipment", "top_technicians", "top_risk_customers"]
    for name in [*top_n_reports, "vw_training_summary"]:
        expected = getattr(reports, name.removeprefix("vw_"))(spark, awkward)
        assert collect_sorted_rows(
            read_csv(spark, f"{out}/{name}", expected.schema)
        ) == collect_sorted_rows(expected)


def test_publish_splits_input_into_valid_and_quarantined_rows(spark, awkward, out):
    queries.validated_publish(spark, awkward, out)
    release_dir = published_folder(spark, out)
    for table in TABLES:
        quarantined_df = spark.read.parquet(
            f"{release_dir}/../quarantine/{table.name}.parquet"
        )
        assert quarantined_df.where("reason IS NULL").isEmpty()
        combined_df = Model.read(spark, release_dir)[table].unionByName(
            quarantined_df.drop("reason")
        )
        assert collect_sorted_rows(combined_df) == sql_rows(
            awkward, f"FROM {table.name}"
        )
    rerun_summary_df = queries.validated_publish(spark, release_dir)
    assert (
        collect_sorted_rows(rerun_summary_df, "own_fault_rows", "lost_parent_rows")
        == [(0, 0)] * 7
    )


def test_interrupted_or_rejected_publish_keeps_current_release(
    spark, tables, out, stop_before_commit, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        published_folder(spark, out)
    queries.validated_publish(spark, tables(customers=[{}]), out)
    next_input_dir = tables(customers=[{}, {}, {"customer_name": " "}])

    stop_before_commit("out")
    with pytest.raises(RuntimeError, match="stopped"):
        queries.validated_publish(spark, next_input_dir, out)

    def skip_row_validation(model, table):
        return model[table].selectExpr("*", "string(NULL) AS reason")

    monkeypatch.setattr(publishing, "_with_own_fault", skip_row_validation)
    with pytest.raises(ReleaseRejectedError, match="Customers Missing Name"):
        queries.validated_publish(spark, next_input_dir, out)
    assert Model.read(spark, published_folder(spark, out)).customers.count() == 1


def test_month_end_close_loads_or_quarantines_each_upload(spark, tables, out):
    june_upload = {"inspection_date": date(2026, 6, 30), "deficiencies_found": None}
    folder = tables(
        technicians=[{}],
        equipment=[{}, {}],
        inspections=[{"inspection_id": 40}],
        equipment_updates=[
            {"equipment_id": 2, "change_type": "delete"},
            {"equipment_id": 3, "install_date": None},
        ],
        inspection_uploads=[
            june_upload,
            june_upload,
            {},
            {"equipment_id": 2},
            {"technician_id": 2},
            {"result": None},
            {"inspection_date": date(2026, 7, 1)},
            june_upload | {"upload_id": 1},
        ],
    )
    assert collect_sorted_rows(queries.month_end_close(spark, folder, out)) == [
        (None, None, 2, 0, 1, 0)
    ]
    release_dir = published_folder(spark, out)
    quarantined_df = spark.read.parquet(
        f"{release_dir}/../quarantine/inspection_uploads.parquet"
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(quarantined_df, "upload_id", "reason")
    ] == [
        "saved_twice",
        "already_stored",
        "unknown_equipment",
        "unknown_technician",
        "missing_field",
        "future_date",
    ]
    inspections = sql_rows(
        release_dir, "SELECT inspection_id, deficiencies_found FROM inspections"
    )
    assert inspections == [(40, 0), (41, 0)]
    schedules = sql_rows(
        release_dir, "SELECT equipment_id, next_due_date, status FROM equipment"
    )
    assert schedules == [(1, date(2027, 6, 30), "Compliant"), (3, None, None)]


def test_month_end_close_is_atomic_and_idempotent(
    spark, awkward, out, stop_before_commit
):
    queries.month_end_close(spark, awkward, out)
    release_dir = published_folder(spark, out)
    assert spark.read.parquet(f"{release_dir}/checks.parquet").count() == 5
    view_df = spark.read.parquet(f"{release_dir}/vw_overdue_equipment.parquet")
    assert collect_sorted_rows(view_df) == collect_sorted_rows(
        reports.overdue_equipment(spark, release_dir)
    )

    stop_before_commit("out")
    with pytest.raises(RuntimeError, match="stopped"):
        queries.month_end_close(
            spark, release_dir, out, date(2030, 1, 1), deliveries_dir=awkward
        )
    assert published_folder(spark, out) == release_dir
    queries.month_end_close(spark, release_dir, out, deliveries_dir=awkward)
    for select_all in (f"FROM {table.name}" for table in TABLES):
        assert sql_rows(published_folder(spark, out), select_all) == sql_rows(
            release_dir, select_all
        )


def test_branch_consolidation_remaps_keys_and_cascades_rejections(spark, tables, out):
    # Synthetic export. Site 2 references a customer that exists only in the stored tables.
    export = [
        ("technicians", "5,T,North,Level 1,2020-01-01"),
        ("customers", '9,"",Shops,North,Annual'),
        ("customers", "8,,Shops,North,Annual"),
        ("sites", "7,9,Good,Coast"),
        ("sites", "2,1,Stray,Coast"),
        ("equipment", "4,7,Hose,2020-01-01,,2021-01-01,Overdue"),
        ("equipment", "3,2,Hose,2020-01-01,,2021-01-01,Overdue"),
        ("inspections", "1,4,5,2025-01-01,Pass,,"),
        ("inspections", "2,3,5,2025-01-01,Pass,,"),
    ]
    lines = [{"table_name": table, "line_text": text} for table, text in export]
    folder = tables(customers=[{}], equipment=[{"equipment_id": 30}], csv_lines=lines)
    for _ in range(2):
        assert collect_sorted_rows(
            queries.branch_consolidation(spark, folder, out)
        ) == [
            ("customers", 9, 2, None, None),
            ("equipment", 4, 31, 1, None),
            ("inspections", 1, 1, 31, 1),
            ("sites", 7, 1, 2, None),
            ("technicians", 5, 1, None, None),
        ]
    release_dir = published_folder(spark, out)
    assert sql_rows(release_dir, "FROM inspections") == [
        (1, 31, 1, date(2025, 1, 1), "Pass", 0, None)
    ]
    assert sql_rows(release_dir, "SELECT customer_name FROM customers") == [
        ("",),
        ("Customer",),
    ]
    quarantined_df = spark.read.parquet(
        f"{release_dir}/../quarantine/csv_lines.parquet"
    )
    assert collect_sorted_rows(quarantined_df, "table_name", "fault") == [
        ("customers", "empty: customer_name"),
        ("equipment", "no accepted record: site_id"),
        ("inspections", "no accepted record: equipment_id"),
        ("sites", "no accepted record: customer_id"),
    ]

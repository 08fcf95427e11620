from datetime import date

from sitewarden import Model
from sitewarden.reports import queries
from sitewarden.reports.durable import load_views, publish_views
from sitewarden.reports.views import build_views
from tests.support import add_file, arrow_table, collect_sorted_rows


def test_published_views_match_computed_views_in_new_session(spark, data_dir, out):
    report_date = date(2026, 8, 1)
    reader_session = spark.newSession()
    assert queries.publish_views(spark, data_dir, out).count() == 6
    load_views(reader_session, out, report_date)
    for name, view in build_views(Model.read(spark, data_dir), report_date).items():
        assert reader_session.table(f"vw_{name}").dtypes == view.dtypes
        assert collect_sorted_rows(
            reader_session.table(f"vw_{name}")
        ) == collect_sorted_rows(view)


def test_views_use_current_data_and_date_and_targets_are_isolated(
    spark, tables, empty, out
):
    overdue = {"status": "Overdue"}
    folder = tables(customers=[{}], sites=[{}], equipment=[overdue])
    reader_session = spark.newSession()
    for data_dir, target in [(empty, "one"), (folder, "one"), (empty, "other")]:
        publish_views(spark, data_dir, f"{out}/{target}")

    freshness_sql = "SELECT next_due_date + int(days_overdue) = current_date FROM vw_overdue_equipment"
    assert collect_sorted_rows(
        queries.query_views(reader_session, f"{out}/one", freshness_sql)
    ) == [(True,)]
    add_file(
        folder, "equipment", arrow_table("equipment", [overdue | {"equipment_id": 2}])
    )
    assert reader_session.sql(freshness_sql).count() == 2
    assert queries.query_views(reader_session, f"{out}/other", freshness_sql).isEmpty()

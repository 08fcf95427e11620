"""Streaming jobs must produce the same result regardless of batching, input order and restarts."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from sitewarden import Model
from sitewarden.catalog import load_sql_definitions
from sitewarden.schema import EQUIPMENT_UPDATES, INSPECTION_UPLOADS
from sitewarden.sources.csv_files import stream_lines
from sitewarden.sources.parquet import stream_table
from sitewarden.streaming import queries
from sitewarden.streaming.ingest import IncidentFileIngest, UploadIngest
from sitewarden.streaming.reports import LiveCompliance
from sitewarden.streaming.sessions import WorkSessions
from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    add_file,
    arrow_table,
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    sql_rows,
)

# Job name -> (streaming source tables, output table committed last in each micro-batch).
STREAMS = {
    "stream_upload_ingest": (["inspection_uploads"], "quarantine"),
    "stream_duplicate_alerts": (["inspection_uploads"], "alerts"),
    "stream_work_sessions": (["inspection_uploads"], "sessions"),
    "stream_compliance_by_region": (["equipment_updates"], "compliance_by_region"),
    "stream_technician_performance": (["inspections"], "technician_performance"),
    "stream_fail_rate_windows": (["inspections"], "fail_rate_windows"),
    "stream_incident_trends": (["incidents"], "incident_trends"),
    "stream_risk_alerts": (["incidents"], "alerts"),
    "stream_incidents_after_failures": (["incidents", "inspections"], "matches"),
}


def test_backlog_is_processed_in_bounded_micro_batches(spark, tables, out):
    rows = generate_edge_case_rows(seed=2)
    updates = rows.pop("equipment_updates")
    folder = tables(**rows, equipment_updates=updates[::4])
    for offset in (1, 2, 3):
        add_file(
            folder,
            "equipment_updates",
            arrow_table("equipment_updates", updates[offset::4]),
        )
    stream = stream_table(spark, folder, EQUIPMENT_UPDATES, batch_bytes=1)
    job = LiveCompliance(stream, Model.read(spark, folder), out)
    assert_matches_sql(
        job.run(), folder, load_sql_definitions()["stream_compliance_by_region"]
    )
    assert job.report.next_version() == 5


def test_empty_group_is_deleted_and_not_restored_by_stale_update(spark, tables, out):
    delete_event = {"changed_at": datetime(2026, 6, 2), "change_type": "delete"}
    folder = tables(
        customers=[{}], sites=[{}], equipment=[{}], equipment_updates=[delete_event]
    )
    assert queries.stream_compliance_by_region(spark, folder, out).isEmpty()
    stale_update = {"update_id": 2, "changed_at": datetime(2026, 6, 1)}
    add_file(
        folder, "equipment_updates", arrow_table("equipment_updates", [stale_update])
    )
    assert queries.stream_compliance_by_region(spark, folder, out).isEmpty()


def test_late_upload_merges_two_sessions_in_running_stream(spark, tables, out):
    def make_upload(hour, upload_id):
        return {"upload_id": upload_id, "recorded_at": datetime(2026, 6, 1, hour)}

    folder = tables(inspection_uploads=[make_upload(8, 1), make_upload(10, 2)])
    job = WorkSessions(stream_table(spark, folder, INSPECTION_UPLOADS), out)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        late_uploads = arrow_table(
            "inspection_uploads",
            [make_upload(9, 3) | {"result": "Fail"}, make_upload(10, 2)],
        )
        add_file(folder, "inspection_uploads", late_uploads)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (1, datetime(2026, 6, 1, 8), datetime(2026, 6, 1, 10), 3, 1)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_incident_files_are_loaded_exactly_once_after_crash(
    spark, tmp_path, out, stop_before_commit
):
    # Synthetic CSV lines, some of them intentionally invalid.
    valid_line = "1,2,2026-01-05,Spill,Low,"
    no_severity = '2,2,2026-01-06,Spill,"",'
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(f"header\n{valid_line}\n\n{valid_line}\nheader\n")
    (inbox / "nothing.csv").write_text("header\n")
    queries.stream_incident_files(spark, str(inbox), out)

    (inbox / "b.csv").write_text(f"header\n{no_severity}\n{valid_line}\n")
    stop_before_commit("quarantine")
    with pytest.raises(StreamingQueryException, match="stopped"):
        queries.stream_incident_files(spark, str(inbox), out)

    job = IncidentFileIngest(stream_lines(spark, str(inbox)), out)
    day = date(2026, 1, 5)
    assert collect_sorted_rows(job.run()) == [
        ("a.csv", 2, 1, day, day),
        ("b.csv", 1, 1, day, day),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.csv", 5, "header", "not a record of 6 fields"),
        ("b.csv", 2, no_severity, "empty: severity"),
    ]


def test_backdated_upload_lookup_prunes_index_by_date(spark, sample, out):
    uploads = stream_table(spark, sample, INSPECTION_UPLOADS)
    inspection_index = UploadIngest(uploads, Model.read(spark, sample), out).indexes[
        "is_stored"
    ]
    [dates] = sql_rows(
        sample, "SELECT min(inspection_date), max(inspection_date) FROM inspections"
    )
    epoch_days = [(day - date(1970, 1, 1)).days for day in dates]
    keys_df = inspection_index.keys_in(epoch_days)
    assert {day for day, in collect_sorted_rows(keys_df, "inspection_date")} == set(
        dates
    )
    plan = get_executed_plan(keys_df)
    assert re.search(r"PartitionFilters: \[folder#\w+ IN \(\d+,\d+\)\]", plan)
    assert "PushedFilters: [In(slot, [{},{}])]".format(*epoch_days) in plan


def test_restarted_ingest_picks_up_new_reference_data(spark, tables, out):
    folder = tables(technicians=[{}], inspection_uploads=[{}])
    queries.stream_upload_ingest(spark, folder, out)
    add_file(folder, "equipment", arrow_table("equipment", [{}]))
    add_file(folder, "inspection_uploads", arrow_table("inspection_uploads", [{}, {}]))
    outcomes = collect_sorted_rows(
        queries.stream_upload_ingest(spark, folder, out), "upload_id", "outcome"
    )
    assert outcomes == [(1, "unknown_equipment"), (2, "accepted")]

import os
import uuid
from types import SimpleNamespace

import pytest

from sitewarden.plans import queries
from sitewarden.plans.loading import read_bucketed_tables
from sitewarden.schema import EQUIPMENT, SITES, TABLES
from sitewarden.sources import versioned, workspace
from sitewarden.sources.bucketed import write_bucketed
from sitewarden.sources.filesystem import list_names
from sitewarden.sources.parquet import read_table
from sitewarden.sources.versioned import AppendTable, KeyedTable
from tests.support import get_executed_plan, collect_sorted_rows


def values(spark, rows_sql):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(key, value, is_deleted)")


@pytest.fixture
def keyed(spark, out):
    table = KeyedTable(spark, out, "key int, value string", ["key"])
    table.seed(values(spark, "(1, 'a', false), (2, 'b', false), (NULL, 'c', false)"))
    return table


def test_upsert_updates_inserts_and_deletes_across_snapshots(
    spark, keyed, out, monkeypatch
):
    monkeypatch.setattr(versioned, "_CHANGES_PER_SNAPSHOT", 3)
    steps = [
        ("(1, 'x', false), (3, 'new', false)", {None: "c", 1: "x", 2: "b", 3: "new"}),
        ("(1, '', true), (NULL, 'y', false)", {None: "y", 2: "b", 3: "new"}),
        ("(2, '', true), (9, '', true)", {None: "y", 3: "new"}),
        ("(1, 'back', false), (NULL, '', true)", {1: "back", 3: "new"}),
    ]
    for rows_sql, expected in steps:
        keyed.upsert(values(spark, rows_sql))
        assert collect_sorted_rows(keyed.read()) == list(expected.items())
    assert [
        version.number
        for version in versioned.iter_versions_desc(spark, f"{out}/snapshots")
    ] == [3, 0]
    assert dict(collect_sorted_rows(keyed.read(before=3))) == steps[1][1]


def test_uncommitted_upsert_is_not_visible(spark, keyed, stop_before_commit):
    original_rows = collect_sorted_rows(keyed.read())
    stop_before_commit("changes")
    with pytest.raises(RuntimeError, match="stopped"):
        keyed.upsert(values(spark, "(1, 'x', false)"))
    assert collect_sorted_rows(keyed.read()) == original_rows
    assert keyed.next_version() == 1


def test_append_writes_each_version_only_once(spark, out):
    table = AppendTable(spark, out, "id long")
    assert table.read().isEmpty()
    table.append(spark.range(2), version=4)
    assert collect_sorted_rows(table.append(spark.range(9), version=4)) == [(0,), (1,)]
    table.append(spark.range(1))
    assert (table.read().count(), table.read(before=5).count()) == (3, 2)
    with pytest.raises(ValueError, match="is at version 5"):
        table.append(spark.range(1), version=4)


def test_directory_reads_and_listings_stay_low_after_many_appends(
    spark, out, monkeypatch
):
    monkeypatch.setattr(versioned, "_PARTS_PER_MERGE", 4)
    monkeypatch.setattr(versioned, "_MARKERS_PER_SHELF", 10)
    table = AppendTable(spark, out, "id long")
    for i in range(51):
        table.append(spark.range(i, i + 1, numPartitions=1))
    for before in (None, 1, 17, 48):
        assert collect_sorted_rows(table.read(before)) == [
            (i,) for i in range(before or 51)
        ]
    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) == 6

    list_calls = []
    monkeypatch.setattr(
        versioned,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    assert (versioned.next_version(spark, out), len(list_calls)) == (51, 2)


def test_interrupted_compaction_loses_no_rows(
    spark, out, monkeypatch, stop_before_commit
):
    monkeypatch.setattr(versioned, "_PARTS_PER_MERGE", 2)
    table = AppendTable(spark, out, "id long")
    table.append(spark.range(1), version=1)
    stop_before_commit("merged")
    with pytest.raises(RuntimeError, match="stopped"):
        table.append(spark.range(2), version=2)
    for version, row_count in [(2, 3), (3, 5), (4, 7)]:
        table.append(spark.range(2), version)
        assert table.read().count() == row_count


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        file = (
            workspace.materialize(spark.range(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert os.path.exists(file)
    assert not os.path.exists(file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_job_refuses_to_overwrite_its_input(spark, tables):
    folder = tables(sites=[{}])
    with pytest.raises(ValueError, match="folder that it reads"):
        queries.model_rebuild(spark, folder, f"file:{folder}/")


def test_bucketed_tables_join_without_shuffle_after_catalog_entries_are_dropped(
    spark, sample, awkward, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folders = {sample: str(tmp_path / "one's copy"), awkward: str(tmp_path / "other")}
    for data_dir, folder in folders.items():
        queries.bucketed_load(spark, data_dir, folder, buckets=4)
    for entry in spark.sql("SHOW TABLES LIKE 'bucketed*'").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")

    tables_by_source = {
        data_dir: read_bucketed_tables(spark, folder)
        for data_dir, folder in folders.items()
    }
    for data_dir, bucketed_tables in tables_by_source.items():
        sites = bucketed_tables[SITES].rows
        equipment = bucketed_tables[EQUIPMENT].rows
        assert collect_sorted_rows(equipment) == collect_sorted_rows(
            read_table(spark, data_dir, EQUIPMENT)
        )
        assert len(equipment.inputFiles()) == 4
        assert "Exchange" not in get_executed_plan(sites.join(equipment, "site_id"))


def test_hot_keys_of_bucketed_table_are_read_without_bucketed_scan(spark, out):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id, 2)) AS site_id"
    )
    table = write_bucketed(skewed_df, out, "lopsided", "site_id", 8)
    regular_counts, hot_counts = (
        df.groupBy("site_id").count() for df in (table.ordinary, table.hot)
    )
    assert collect_sorted_rows(hot_counts) == [(None, 1), (1, 20_001)]
    assert collect_sorted_rows(regular_counts.groupBy("count").sum("count")) == [
        (1, 39_998)
    ]
    assert "Exchange" not in get_executed_plan(regular_counts)
    assert "Bucketed: true" not in get_executed_plan(hot_counts)


@pytest.fixture
def database(spark):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM that writes no log file."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

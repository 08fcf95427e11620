"""Tests for CSV ingestion and export. All input lines, including malformed ones, are synthetic."""

import csv
import itertools
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitewarden import Model
from sitewarden.functions.dates import REPORT_DATE
from sitewarden.plans import csv_ingest, queries
from sitewarden.reports.views import build_views
from sitewarden.schema import CSV_LINES, SITES, TABLES
from sitewarden.sources import workspace
from sitewarden.sources.csv_files import parse_files, read_csv, read_lines, write_csv
from sitewarden.sources.csv_folders import read_export
from sitewarden.sources.csv_records import parse_export
from sitewarden.sources.parquet import read_table
from tests.support import get_executed_plan, collect_sorted_rows, sql_rows


def data_files(folder):
    return sorted(Path(folder).glob("*.csv"))


def export_lines(table_name, *texts):
    return [
        {"table_name": table_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *texts], start=1)
    ]


def test_round_trip_preserves_arbitrary_text(spark, out):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "a",
        "é",
        "🧯",
        "\N{BOM}",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)] + [
        None
    ] * 50
    rows = [tuple(rng.choices(texts, k=3)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "first string, middle string, last string")
    assert collect_sorted_rows(
        read_csv(spark, write_csv(df, out, "texts"), df.schema)
    ) == collect_sorted_rows(df)


def test_write_csv_quotes_strings_and_leaves_nulls_unquoted(spark, out):
    exprs = [
        "'a b' AS a",
        "'' AS b",
        "string(NULL) AS c",
        "'\"' AS d",
        "DATE '2026-01-02' AS e",
    ]
    write_csv(spark.range(1).selectExpr("id", *exprs), out, "row")
    contents = [file.read_bytes().decode() for file in data_files(f"{out}/row")]
    assert all(text.startswith("id,a,b,c,d,e\n") for text in contents)
    assert (
        "".join(text.partition("\n")[2] for text in contents)
        == '0,"a b","",,"""",2026-01-02\n'
    )


def test_empty_table_writes_single_header_only_file(spark, out):
    [file] = data_files(write_csv(spark.range(0), out, "nothing"))
    assert file.read_text() == "id\n"


def test_export_overwrites_previous_output_and_round_trips(spark, sample, awkward, out):
    queries.csv_export(spark, sample, out)
    queries.csv_export(spark, awkward, out)
    model = Model.read(spark, awkward)
    dfs = {table.name: model[table] for table in TABLES}
    dfs |= {
        f"vw_{name}": view for name, view in build_views(model, REPORT_DATE).items()
    }
    for name, df in dfs.items():
        expected = collect_sorted_rows(df)
        assert (
            collect_sorted_rows(read_csv(spark, f"{out}/{name}", df.schema)) == expected
        )
        record_count = 0
        for file in data_files(f"{out}/{name}"):
            with file.open(newline="", encoding="utf-8") as csv_file:
                header, *rows = csv.reader(csv_file, strict=True)
            assert header == df.columns
            record_count += len(rows)
        assert record_count == len(expected)


def test_full_load_accounts_for_every_line(spark, tables, awkward, out):
    lines = export_lines(
        "training_sessions",
        '1,7,"Drill",2025-01-02,5,0.9',
        "+01,7,Drill,2025-01-02,5,0.900",
        '2,,"",,,',
        '3,7,"",2025-01-02,5,1',
        "3,7,,2025-01-02,5,1",
        "1,7,Drill,2025-02-30,5,10",
        ",7,Drill,2025-01-02,5,1",
        '4,7,Dr"ill,2025-01-02,5,1',
        "",
    )
    queries.csv_full_load(spark, awkward, out)
    report_df = queries.csv_full_load(spark, tables(csv_lines=lines), out)
    assert collect_sorted_rows(report_df.where("data_lines > 0")) == [
        ("training_sessions", 8, 3, 2, 1, 2)
    ]
    assert Model.read(spark, out).inspections.isEmpty()
    assert collect_sorted_rows(Model.read(spark, out).training_sessions) == [
        (1, 7, "Drill", date(2025, 1, 2), 5, Decimal("0.9")),
        (2, None, "", None, None, None),
    ]
    quarantine_rows = collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine.parquet").drop("table_name")
    )
    assert [row[:3] for row in quarantine_rows] == [
        ("export.csv", line["line_no"], line["line_text"]) for line in lines[4:9]
    ]
    assert [row[3:] for row in quarantine_rows] == [
        ("conflict", "another record has this key"),
        ("conflict", "another record has this key"),
        ("malformed", "wrong type: session_date,pass_rate"),
        ("malformed", "empty: session_id"),
        ("malformed", "not a record of 6 fields"),
    ]


def test_conform_types_flags_invalid_fields_and_preserves_long_text(spark, tables):
    note = 'say "no", ' * 20_000
    quoted = '"{}"'.format(note.replace('"', '""'))
    lines = export_lines(
        "inspections", f"1,x,,2025-1-1,Pass,,{quoted}", "2,1,1,,,2147483648,"
    )
    assert collect_sorted_rows(
        queries.conform_types(spark, tables(csv_lines=lines))
    ) == [
        (2, 1, None, None, None, "Pass", 0, note, "equipment_id,inspection_date"),
        (3, 2, 1, 1, None, None, None, None, "deficiencies_found"),
    ]


def test_load_equipment_files_treats_only_first_line_as_header(spark, tmp_path, out):
    valid_line = "1,2,Hose,2020-01-01,,2026-06-20,Overdue"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a b+c.csv").write_bytes(
        f"\N{BOM}ID,Site\r\n{valid_line}\r\n\r\nID,Site\r\n".encode()
    )
    (input_dir / "no header.csv").write_text(f"{valid_line}\n{valid_line}\n  ")
    typed_df = queries.load_equipment_files(spark, str(input_dir), out)
    assert (
        collect_sorted_rows(typed_df, "equipment_id", "status", "days_overdue")
        == [(1, "Overdue", 10)] * 2
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine/equipment.parquet")
    assert collect_sorted_rows(quarantine_df, "file_name", "line_no", "line_text") == [
        ("a b+c.csv", 4, "ID,Site"),
        ("no header.csv", 3, "  "),
    ]


def test_full_load_rejects_rates_that_would_lose_precision(spark, tables, out):
    rates = [(1, "0.9001"), (1, "0.9004"), (2, "0.90000"), (3, ".0000001")]
    lines = export_lines(
        "training_sessions", *[f"{key},7,Drill,,5,{rate}" for key, rate in rates]
    )
    report_df = queries.csv_full_load(spark, tables(csv_lines=lines), out)
    assert collect_sorted_rows(report_df.where("data_lines > 0")) == [
        ("training_sessions", 4, 3, 0, 0, 1)
    ]


@pytest.mark.parametrize("job", [csv_ingest.load_export, csv_ingest.refresh_dashboard])
def test_export_is_scanned_and_parsed_only_once(spark, awkward, out, job):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    export_df = read_table(spark, awkward, CSV_LINES)
    job(export_df.mapInArrow(count_rows, export_df.schema), out).collect()
    assert rows_scanned.value == export_df.count()
    assert get_executed_plan(parse_export(export_df)).count("regexp_extract_all") == 1


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, small_splits):
    line_counts = {"Sites.csv": 3000, "sites_2.csv": 5, "vw_Sites.csv": 5}
    for name, line_count in line_counts.items():
        lines = [",".join(SITES.columns), *map(str, range(2, line_count + 1))]
        (tmp_path / name).write_text("\n".join(lines))
    records_df = read_export(spark, str(tmp_path)).records
    assert collect_sorted_rows(records_df.groupBy("table_name").count()) == [
        ("sites", 3005)
    ]
    for lines in (records_df, parse_files(read_lines(spark, str(tmp_path)), SITES)):
        assert lines.where("line_no != try_cast(line_text AS int)").isEmpty()


def test_multiline_records_are_preserved_across_file_splits(
    spark, tmp_path, small_splits
):
    rng = random.Random(5)
    tokens = ['"', ",", "\n", "\n", "\r\n", "a", '",', "1,2,"]
    names = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(1000)]
    names[500] = "long\n" * 2000
    records = ['1,1,"{0}","{0}"'.format(name.replace('"', '""')) for name in names]
    records.insert(0, ",".join(SITES.columns))
    (tmp_path / "sites.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    start_lines = itertools.accumulate(
        (record.count("\n") + 1 for record in records), initial=1
    )
    actual = collect_sorted_rows(
        read_export(spark, str(tmp_path)).records, "line_no", "line_text"
    )
    assert actual == list(zip(start_lines, records, strict=False))


def test_columns_are_mapped_by_header_and_stray_quote_affects_only_its_record(
    spark, tmp_path, out
):
    files = {
        "Sites.csv": '\N{BOM}Province,"SITE_NAME",CustomerID,SiteID\nA,x"y,7,1\nB,"two\nlines",8,2',
        "sites_2.csv": "3,9,headless,C\n4,9,headless,C\n",
        "sites_3.csv": "site_id,site_id,site_name,province\n5,9,twice,C\n",
        "sites_4.csv": "site_id,customer_id,site_name,province,more\n6,9,wide,C,x\n",
        "readme.csv": "Hello\n",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    queries.load_csv_folder(spark, str(input_dir), out)
    assert collect_sorted_rows(Model.read(spark, out).sites) == [
        (2, 8, "two\nlines", "B")
    ]
    quarantine_df = spark.read.parquet(f"{out}/quarantine.parquet")
    assert collect_sorted_rows(quarantine_df, "line_no", "line_text") == [
        (2, 'A,x"y,7,1')
    ]
    rejected_files = collect_sorted_rows(
        spark.read.parquet(f"{out}/refused_files.parquet")
    )
    assert [Path(path).name for path, _ in rejected_files] == sorted(
        files.keys() - {"Sites.csv"}
    )


def test_export_and_reload_preserves_tables(spark, awkward, tmp_path, out):
    export_dir = str(tmp_path / "export")
    queries.csv_export(spark, awkward, export_dir)
    queries.load_csv_folder(spark, export_dir, out)
    assert sql_rows(awkward, "FROM inspections WHERE contains(notes, chr(10))")
    for table in TABLES:
        assert sql_rows(out, f"FROM {table.name}") == sql_rows(
            awkward, f"FROM {table.name}"
        )


def test_folder_load_does_not_stage_raw_text_of_valid_lines(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "sites.csv").write_text(
        f"{','.join(SITES.columns)}\n1,7,Depot,Coast\nbroken\n"
    )
    queries.load_csv_folder(spark, str(input_dir), out)
    assert collect_sorted_rows(Model.read(spark, out).sites) == [
        (1, 7, "Depot", "Coast")
    ]
    staged_tables = [
        pq.read_table(file) for file in (tmp_path / "shared").rglob("*.parquet")
    ]
    staged_values = [
        value
        for table in staged_tables
        for column in table.columns
        for value in column.to_pylist()
    ]
    assert "broken" in staged_values and "1,7,Depot,Coast" not in staged_values


def test_conflicts_in_same_named_files_keep_their_raw_text(spark, tmp_path, out):
    for folder, records in {
        "a": '+1,7,"x\ny",C\n2,7,x,C',
        "b": "3,7,x,C\n1,8,x,C",
    }.items():
        file = tmp_path / "inbox" / folder / "sites.csv"
        file.parent.mkdir(parents=True)
        file.write_text(f"{','.join(SITES.columns)}\n{records}")
    queries.load_csv_folder(spark, str(tmp_path / "inbox"), out)
    assert collect_sorted_rows(Model.read(spark, out).sites, "site_id") == [(2,), (3,)]
    quarantine_df = spark.read.parquet(f"{out}/quarantine.parquet")
    assert collect_sorted_rows(quarantine_df, "line_no", "line_text") == [
        (2, '+1,7,"x\ny",C'),
        (3, "1,8,x,C"),
    ]


def test_quote_state_is_preserved_across_arrow_batches(
    spark, tmp_path, small_splits, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    records = [",".join(SITES.columns), *['1,1,"a\n2,2,b,c\n\n",d', '3,3,"e",f'] * 200]
    (tmp_path / "sites.csv").write_text("\n".join(records))
    export = read_export(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    assert [
        text for _, text in collect_sorted_rows(export.records, "line_no", "line_text")
    ] == records


def test_large_partition_is_split_into_files_with_headers(spark, out):
    df = spark.range(0, 500_002, 1, 2)
    path = write_csv(df, out, "numbers")
    files = [file.read_text().splitlines() for file in data_files(path)]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        ("id", 250_000),
        ("id", 1),
    ] * 2
    assert [int(line) for lines in files for line in lines[1:]] == list(range(500_002))
    assert read_csv(spark, path, df.schema).count() == 500_002

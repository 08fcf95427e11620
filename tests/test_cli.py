from datetime import date, timedelta

import pytest

from sitewarden import cli
from sitewarden.catalog import discover_entry_points


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_entry_points()) <= set(capsys.readouterr().out.split())


def test_reports_run_on_generated_demo_model(spark, tmp_path, out, capsys):
    demo_dir = str(tmp_path / "data")
    cli.main(["demo_model", "--output-dir", demo_dir, "--customers", "40"])
    assert "training_sessions" in capsys.readouterr().out

    cli.main(
        [
            "overdue_equipment",
            "--data-dir",
            demo_dir,
            "--as-of",
            "2030-01-01",
            "--save",
            out,
        ]
    )
    assert (
        spark.read.parquet(f"{out}/overdue_equipment.parquet").first().days_overdue
        > 1000
    )

    filter_args = ["--industries", "Industry 1", "Industry 2"]
    cli.main(
        [
            "compliance_kpis",
            "--data-dir",
            demo_dir,
            *filter_args,
            "--save",
            out,
            "--csv",
        ]
    )
    assert (
        0 < float(spark.read.csv(f"{out}/compliance_kpis", header=True).first()[0]) < 1
    )


def test_accepts_as_of_today_and_technician_ids_options(spark, tables, out):
    folder = tables(
        technicians=[{}, {}],
        inspections=[{}, {"technician_id": 2}],
        equipment=[
            {"status": "Overdue", "next_due_date": date.today() - timedelta(days=900)}
        ],
    )
    cli.main(
        [
            "equipment_days_overdue",
            "--data-dir",
            folder,
            "--as-of",
            "today",
            "--save",
            out,
        ]
    )
    [equipment_row] = spark.read.parquet(
        f"{out}/equipment_days_overdue.parquet"
    ).collect()
    assert equipment_row.days_overdue in (900, 901)

    filter_args = ["--technician-ids", "2", "7"]
    cli.main(
        ["technician_drillthrough", "--data-dir", folder, *filter_args, "--save", out]
    )
    [technician_row] = spark.read.parquet(
        f"{out}/technician_drillthrough.parquet"
    ).collect()
    assert technician_row.technician_id == 2

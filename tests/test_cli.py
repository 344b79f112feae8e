"""End-to-end CLI tests, from CSV ingestion to warehouse validation."""

import pytest

from shiftledger.cli import main
from shiftledger.functions.csv_fields import HEADERS
from shiftledger.schema import RECORDS
from shiftledger.sources.tables import table_path
from tests.support import records, values, write_tables

HEADER = ",".join(HEADERS.values())
VALID_CSV_ROW = (
    "2024-01-01,M1,Lathe,CNC Lathe,400,Morning,480,420,60,Tool Change,320,300,20"
)


def test_invalid_file_fails_load_unless_quarantined(namespace, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "east.csv").write_text(
        f"{HEADER}\n{VALID_CSV_ROW}\n{VALID_CSV_ROW.replace('Morning', 'Night')}\n"
    )
    (exports_dir / "west.csv").write_text(
        f"{HEADER}\n{VALID_CSV_ROW}\n{VALID_CSV_ROW.replace('Morning', 'Noon')}\n"
    )
    namespace_args = ["--namespace", namespace.name]

    assert main(["load", "--csv", str(exports_dir), *namespace_args]) == 1
    assert namespace.read("fact_oee_daily").isEmpty()

    assert (
        main(["load", "--csv", str(exports_dir), "--set-aside", *namespace_args]) == 0
    )
    assert values(namespace.read("fact_oee_daily"), "fact_sk", "shift_sk") == [
        (1, 1),
        (2, 3),
    ]
    verdicts_df = namespace.read("file_verdicts")
    profile_df = namespace.read("profile_report")
    assert values(verdicts_df, "file_id", "causes") == [(1, []), (2, ["bad_shift"])]
    assert values(profile_df.filter("NOT passed"), "check_name") == [("duplicates",)]
    assert main(["validate", *namespace_args]) == 0


def test_sql_command_queries_loaded_and_merged_records(spark, namespace, tmp_path):
    def prepare_records_args(name, rows):
        return [
            "--records",
            table_path(write_tables(tmp_path / name, {RECORDS: rows}), RECORDS),
        ]

    namespace_args = ["--namespace", namespace.name]
    assert (
        main(
            [
                "load",
                *prepare_records_args("first", records({}, {"shift_name": "Night"})),
                *namespace_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "merge",
                *prepare_records_args("late", records({"good_units": 7}, first_id=3)),
                *namespace_args,
            ]
        )
        == 0
    )

    query = "SELECT shift_name, sum(good_units) AS good FROM oee_wide GROUP BY ALL"
    output_path = str(tmp_path / "answer")
    assert main(["sql", query, "--output", output_path, *namespace_args]) == 0
    assert values(spark.read.parquet(output_path)) == [("Morning", 7), ("Night", 300)]
    assert main(["sql", "SELECT no_such_column FROM dim_machine", *namespace_args]) == 1


def test_run_writes_output_without_overwriting_existing_directory(
    spark, plant_dir, tmp_path
):
    command = [
        "run",
        "oee_mom_change",
        "--data",
        plant_dir,
        "--output",
        str(tmp_path / "months"),
    ]
    assert main(command) == 0
    assert main(command) == 1
    assert spark.read.parquet(str(tmp_path / "months")).count() == 14


def test_dashboard_page_publishes_one_table_per_visual(namespace, awkward_dir):
    command = [
        "run",
        "dashboard_downtime",
        "--data",
        awkward_dir,
        "--namespace",
        namespace.name,
    ]
    assert main(command) == 0
    assert len(namespace.list_tables()) == 6
    assert (
        "tool_change_hours" in namespace.read("downtime_machine_reason_matrix").columns
    )


def test_list_prints_description_for_every_job(capsys):
    assert main(["list"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())


def test_rejects_namespace_for_job_that_persists_no_tables(plant_dir):
    with pytest.raises(SystemExit):
        main(["run", "rolling_oee", "--data", plant_dir, "--namespace", "plant"])

"""Test that each CLI command dispatches to its job with the correct arguments."""

import pytest

from airlag.cli import main
from airlag.streaming.criticality import PublishedRanking
from airlag.streaming.daily import DailyTable
from tests.sample_data import (
    AIRLINES,
    AIRPORTS,
    flight,
    numbered,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(spark, output):
    def run_command(command: str, input_path, *options: str) -> None:
        main(
            [
                *command.split(),
                "--input",
                str(input_path),
                "--output",
                output.root,
                *options,
            ],
            spark,
        )

    return run_command


@pytest.fixture
def deliveries(tmp_path):
    write_parquet(
        tmp_path / "deliveries" / "first.parquet",
        "flights",
        numbered([flight()] * 1000),
    )
    return tmp_path / "deliveries"


def test_query_command_runs_by_name_and_writes_results_and_reports(
    run, small_dir, output
):
    run("query validation_job", small_dir)
    run("query class_balance", small_dir)
    assert output.read_table("results/class_balance").count() == 2
    assert (
        output.spark.read.csv(
            output.path("reports/flights_missing"), header=True
        ).count()
        == 31
    )


def test_trained_model_scores_in_batch_and_streaming_modes(run, deliveries, output):
    run("train", deliveries, "--classifier", "baseline_majority")
    for command, table in {
        "score": "scored_flights",
        "stream-scores": "flight_scores",
    }.items():
        run(command, deliveries, "--model", output.path("models/baseline_majority"))
        assert output.read_table(table).count() == 1000


def test_csv_files_load_in_batch_and_streaming_modes(run, tmp_path, odd_dir, output):
    write_csv(tmp_path / "airlines.csv", AIRLINES)
    write_csv(tmp_path / "airports.csv", AIRPORTS[:1])
    write_csv(tmp_path / "files" / "a.csv", [flight(), flight()])
    run("load-lookups", tmp_path)
    run("load-flights", tmp_path / "files")
    run("stream-ingest", tmp_path / "files", "--lookups", odd_dir)
    expected_counts = {
        "airlines": len(AIRLINES),
        "airports": 1,
        "flights": 2,
        "ingested_flights": 2,
    }
    assert {
        table: output.read_table(table).count() for table in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("command", "table"),
    [("stream-ranking", PublishedRanking), ("stream-daily", DailyTable)],
)
def test_streaming_commands_process_all_available_files(
    run, deliveries, output, command, table
):
    run(command, deliveries, "--files-per-batch", "5")
    assert table(output).current().first().flights == 1000


def test_refresh_routes_skips_already_merged_input_path(run, deliveries, capsys):
    run("refresh-routes", deliveries)
    run("refresh-routes", deliveries)
    assert (
        capsys.readouterr().out
        == "Merged.\nThis delivery was merged before; nothing changed.\n"
    )


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="Nothing to read at"):
        run("load-flights", tmp_path / "absent")

"""Test output folders, the shared scratch directory and concurrent execution."""

import json
from pathlib import Path
from unittest.mock import Mock, call

import pytest

from airlag.scratch import (
    CHECKPOINT_DIR,
    LOCAL_SCRATCH_VARIABLE,
    materialize,
    new_scratch_path,
    get_scratch_dir,
)
from airlag.session import run_concurrently, create_small_df
from airlag.sources import outputs
from tests.support import read_report


def fake_session(
    master: str, conf: dict[str, str], checkpoint_dir: str | None = None
) -> Mock:
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, getCheckpointDir=lambda: checkpoint_dir),
    )


@pytest.mark.parametrize(
    ("folder_in_use", "is_changed"),
    [(None, True), ("file:/other/1", True), ("hdfs://host/shared/1", False)],
)
def test_uses_configured_checkpoint_dir(folder_in_use, is_changed):
    session = fake_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"}, folder_in_use)
    get_scratch_dir(session)
    assert (
        session.sparkContext.setCheckpointDir.mock_calls
        == [call("hdfs:///shared/")] * is_changed
    )


def test_local_scratch_dir_falls_back_to_env_var_or_warehouse(monkeypatch):
    session = fake_session("local[4]", {"spark.sql.warehouse.dir": "file:/warehouse"})
    monkeypatch.delenv(LOCAL_SCRATCH_VARIABLE, raising=False)
    get_scratch_dir(session)
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/named")
    get_scratch_dir(session)
    assert session.sparkContext.setCheckpointDir.mock_calls == [
        call("file:/warehouse/_scratch"),
        call("/named"),
    ]


def test_output_defaults_to_configured_results_dir(spark, settings):
    settings({outputs.RESULTS_DIR: "/results"})
    assert outputs.OutputFolder.given_or_new(spark, None, "job").root.startswith(
        "/results/job-"
    )
    assert outputs.OutputFolder.given_or_new(spark, "/given", "job").root == "/given"


def test_write_csv_limits_rows_per_file(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "ROWS_PER_CSV_FILE", 10)
    output.write_csv("report", spark.range(115, numPartitions=1))
    assert len(list(Path(output.path("report")).glob("*.csv"))) == 12
    assert [int(row["id"]) for row in read_report(output.path("report"))] == list(
        range(115)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_dir(fake_session(master, {}))


def test_materialize_writes_files_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    result_df = materialize(spark.range(5))
    assert set(scratch_dir.iterdir()) - paths_before
    assert result_df.count() == 5
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_result_path_must_be_strictly_inside_output_folder(output, name):
    with pytest.raises(ValueError, match="inside the output folder"):
        output.path(name)


def test_write_csv_preserves_row_order_across_files(spark, output, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    output.write_csv("report", spark.range(500).orderBy("id", ascending=False))
    assert len(list(Path(output.path("report")).glob("*.csv"))) > 1
    assert [int(row["id"]) for row in read_report(output.path("report"))] == list(
        reversed(range(500))
    )


def test_json_is_utf8_with_explicit_nulls_and_overwrites_existing_output(spark, output):
    output.write_json("metrics", spark.range(3))
    output.write_json(
        "metrics", create_small_df(spark, [("Aéro", None)], "name string, auc double")
    )
    (text,) = [
        path.read_text(encoding="utf-8")
        for path in Path(output.path("metrics")).glob("*.json")
    ]
    assert "Aéro" in text
    assert json.loads(text) == {"name": "Aéro", "auc": None}


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "tests",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)

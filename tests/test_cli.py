"""Tests for the command-line interface."""

import pytest

from plantlake import Lake, cli
from plantlake.tables import CLEAN_EVENTS
from tests.lakes import build_lake, make_raw_row


@pytest.fixture
def lake(spark, tmp_path):
    payload = {"RawExtIdColumn": "1", "RawDescriptionColumn": "leak"}
    rows = [
        make_raw_row(1, ("site", "good"), "1", payload),
        make_raw_row(2, ("site", "bad"), "1", {}),
    ]
    return Lake(spark, build_lake(tmp_path / "lake", raw_rows=rows))


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main([*command.split(), "--lake", lake.layers[0]])


def test_job_writes_to_lake_except_in_trial_mode(run, lake, capsys):
    command = "job load_events --source site/good --mode replace --strict-names"
    assert run(f"{command} --trial") == 0
    assert lake.read(CLEAN_EVENTS).isEmpty()
    assert run(command) == 0
    assert run("compact clean_events") == 0
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "log-load:site/good: Upserted 1 events, 0 of them linked to assets.",
        "clean_events: 1 rows",
    ]


def test_mapping_option_resolves_module_and_attribute(run, lake):
    mapping_ref = "plantlake.mappings:UNLINKED_LOG_ENTRY"
    assert run(f"job load_events --source site/good --mapping {mapping_ref}") == 0
    assert "dataSource" in lake.read(CLEAN_EVENTS).first().metadata


def test_failed_job_returns_exit_code_one(run):
    assert run("job load_events_or_fail --source site/bad") == 1


def test_arguments_without_a_default_are_required(run):
    with pytest.raises(SystemExit):
        run("job copy_table --source-db site --source-table good")


def test_stream_processes_available_data_and_stops(run, lake):
    assert run("stream log_load --source site/good") == 0
    assert lake.read(CLEAN_EVENTS).count() == 1


def test_query_exports_results_without_overwriting_existing_files(spark, run, tmp_path):
    command = f"query raw_current_rows --output {tmp_path / 'out'}"
    assert (run(command), run(command)) == (0, 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2

"""Tests for the CLI using a single synthetic conversation."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_tuples, values
from tests.inputs import (
    FIRST_RUN,
    make_arrow_table,
    fetch,
    interaction,
    item,
    make_date,
    write_tables,
)
from turnwise import cli
from turnwise.cli import EXIT_INCOMPLETE, main
from turnwise.jobs import discover_jobs

INTERACTION_ROWS = [interaction("s", "02-01 10:00", text="<b>hello</b>")]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        user_interaction=INTERACTION_ROWS,
        conversation_list=[item("s", "02-01", "#issue_resolved")],
        conversation_details=[fetch("s", {"language": "en"})],
    )


def test_list_prints_every_job_with_one_line_summary(capsys):
    assert main(["list"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(discover_jobs())
    assert all(summary.endswith(".") for summary in summaries.values())


def test_run_prints_or_writes_job_result(spark, data_dir, tmp_path, capsys):
    command = ["run", "session_outcomes", "--data", data_dir]
    output_path = str(tmp_path / "result")
    assert main(command) == 0
    assert "contained" in capsys.readouterr().out
    assert main([*command, "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path), "outcome") == ["contained"]


def test_nightly_steps_can_run_individually(warehouse, data_dir):
    for command in (
        ["copy-database", "--database", data_dir],
        ["billing"],
        ["ingest-api", "--landed", data_dir, "--reload-from", "2024-03-01T09:00"],
        ["call-flow", "--since", "2024-02-01"],
        ["backfill"],
    ):
        assert main([*command, "--warehouse", warehouse.database]) == 0
    assert values(warehouse.read("report_billing"), "record_date") == [
        make_date("02-01")
    ]
    assert values(warehouse.read("report_call_flow"), "contained_pct") == ["100.0%"]
    assert values(warehouse.read("conversation"), "language") == ["en"]


def test_nightly_exits_incomplete_when_time_limit_is_reached(warehouse, data_dir):
    location_args = [
        "--warehouse",
        warehouse.database,
        "--database",
        data_dir,
        "--landed",
        data_dir,
    ]
    assert main(["nightly", *location_args, "--minutes", "0"]) == EXIT_INCOMPLETE


def test_stream_processes_available_data_and_stops(warehouse, tmp_path):
    pq.write_to_dataset(
        make_arrow_table("user_interaction", INTERACTION_ROWS),
        tmp_path / "user_interaction.parquet",
    )
    location_args = [
        "--data",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    assert (
        main(
            [
                "stream",
                "interactions",
                "--warehouse",
                warehouse.database,
                *location_args,
            ]
        )
        == 0
    )
    assert to_sorted_tuples(warehouse.read("live_interaction"), "text") == [("hello",)]


def test_credentials_are_read_from_environment(warehouse, monkeypatch):
    # The URLs and credentials are dummy test values.
    monkeypatch.setenv("TURNWISE_API_PASSWORD", "for the api")
    monkeypatch.setenv("TURNWISE_DB_PASSWORD", "for the database")
    monkeypatch.setattr(cli, "fetch_run", Mock())
    monkeypatch.setattr(cli, "copy_database", Mock())

    url_args = ["--url", "https://api.invalid", "--token-url", "https://token.invalid"]
    main(
        ["fetch", *url_args, "--landed", "landed", "--run-at", "2024-03-01T04:00-05:00"]
    )
    api, run_at, attempts = cli.fetch_run.call_args.args
    assert api.client.credentials["password"] == "for the api"
    assert (api.data_dir, run_at, attempts) == ("landed", FIRST_RUN, 2)

    database_args = [
        "--database",
        "jdbc:mysql://db.invalid",
        "--table",
        "tag_catalog=tag",
    ]
    main(["copy-database", "--warehouse", warehouse.database, *database_args])
    source, _ = cli.copy_database.call_args.args
    assert source.options["password"] == "for the database"
    assert source.names == {"tag_catalog": "tag"}


def test_job_catalogue_is_up_to_date():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    documented_jobs = dict(
        re.findall(r"^\| \[`(\w+)`\]\(.*?\) \| (.*) \|$", catalogue, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__ for name, job in discover_jobs().items()
    }

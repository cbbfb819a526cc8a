"""Tests for the command-line interface."""

from datetime import date

import pytest

from tellerline import cli
from tellerline.catalog import discover_jobs, load_reference_queries
from tellerline.sources.books import read_table
from tellerline.sources.tables import USER_ARCHIVE


def test_every_job_is_documented_and_every_reference_query_has_a_job():
    assert all(job.__doc__ for job in discover_jobs().values())
    assert set(load_reference_queries()) <= set(discover_jobs())
    assert "settle_transfers" in cli.build_parser().format_help()


def test_option_types_match_job_signature():
    date_options = "--first-night 2024-01-01 --last-night 2024-01-03"
    command = f"housekeeping_catch_up --source a --target b {date_options}"
    assert cli.build_parser().parse_args(command.split()).last_night == date(2024, 1, 3)


def test_time_dependent_job_requires_run_time(capsys):
    with pytest.raises(SystemExit):
        cli.main(["tenured_employees", "--source", "anywhere"])
    assert "--run-time" in capsys.readouterr().err


def test_job_runs_and_writes_output(spark, awkward_bank, tmp_path, target):
    output_path = str(tmp_path / "result")
    path_options = [
        "--source",
        awkward_bank,
        "--target",
        target,
        "--output",
        output_path,
    ]
    cli.main(
        ["archive_inactive_users", *path_options, "--run-time", "2024-01-15 00:00"]
    )
    archived_count = spark.read.parquet(output_path).filter("archived").count()
    assert archived_count == read_table(spark, target, USER_ARCHIVE).count() > 0

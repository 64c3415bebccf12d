"""Tests for the command-line interface."""

import inspect

import pytest
from pyspark.sql import DataFrame

from kithlens import cli
from kithlens.catalog import JOBS
from kithlens.model import TABLES
from tests.support import read_output_lines


@pytest.fixture
def kithlens(spark):
    return lambda *args: cli.run_job(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


def test_every_job_has_help_and_references_only_known_tables(capsys):
    parser = cli.build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"kithlens {name}" in capsys.readouterr().out
        parameters = inspect.signature(job).parameters.values()
        assert {
            parameter.name
            for parameter in parameters
            if parameter.annotation is DataFrame
        } <= set(TABLES)


def test_generated_files_are_valid_report_input(kithlens, tmp_path):
    kithlens(
        "generate_friendships",
        "--users",
        3,
        "--edges",
        2,
        "--output",
        tmp_path / "friendships",
    )
    kithlens(
        "popular_users",
        "--friendships",
        tmp_path / "friendships",
        "--output",
        tmp_path / "popular",
    )
    first_pair, second_pair = (
        {*line.split(",")[1:3]} for line in read_output_lines(tmp_path / "friendships")
    )
    assert set(read_output_lines(tmp_path / "popular")) == first_pair & second_pair


def test_options_are_passed_to_job_and_result_is_not_overwritten(
    spark, kithlens, small_dir, tmp_path
):
    args = [
        "top_hobbies_per_nationality",
        "--data",
        small_dir,
        "--k",
        2,
        "--result",
        tmp_path / "top",
    ]
    kithlens(*args)
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}
    with pytest.raises(FileExistsError):
        kithlens(*args)


def test_streaming_job_processes_available_data_and_prints_result(
    kithlens, small_dir, tmp_path, capsys
):
    kithlens("stream_popular_users", "--data", small_dir, "--folder", tmp_path)
    stdout = capsys.readouterr().out
    assert "is_popular" in stdout and "true" in stdout

"""Tests for the command-line interface."""

import pytest

from skillpulse import cli
from skillpulse.jobs import find_jobs
from tests.samples import at


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job_and_its_options(capsys):
    parser = cli.build_parser()
    for name in find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_parses_options_into_typed_parameters(
    spark, small_lake, tmp_path, warehouse, warehouse_dir
):
    options = [
        "--warehouse-dir",
        warehouse_dir,
        "--top-k",
        "2",
        "--run-times",
        "2022-05-01T06:00",
    ]
    cli.main(
        [
            "registry_seed",
            "--data-dir",
            small_lake,
            *options,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert [row.import_ts for row in warehouse.read("tech_registry").collect()] == [
        at("05-01 06:00")
    ] * 2
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_prints_result_when_no_output_path_is_given(small_lake, capsys):
    cli.main(["job_lake_profile", "--data-dir", small_lake])
    assert "row_count" in capsys.readouterr().out

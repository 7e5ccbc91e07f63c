"""Tests for the CLI and config file loading."""

from pathlib import Path

import pytest

from tallyloom import cli
from tallyloom.config import load_config
from tallyloom.jobs import find_jobs
from tallyloom.sinks import read_result
from tallyloom.sources import ParquetTable
from tests.support import add_files, line, to_sorted_rows, topic

ROOT = Path(__file__).parent.parent


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in find_jobs()
        if f"  {name}" not in listing or f"`{name}`" not in readme
    ] == []


def test_report_accepts_options_and_writes_output(spark, main, tmp_path):
    inputs = add_files(tmp_path / "in", sale_topic=topic([(0, None), (11, None)]))
    main(
        "run",
        "feed_outages",
        "--inputs",
        inputs,
        "--output-dir",
        tmp_path,
        "--set",
        "tolerated_seconds=10",
    )
    assert to_sorted_rows(
        read_result(spark, tmp_path / "feed_outages").select("silent_seconds")
    ) == [(11.0,)]


def test_streaming_job_runs_from_config_file(main, tmp_path, capsys):
    inputs = add_files(tmp_path / "in", sale_topic=topic([(0, line(quantity=3))]))
    config = tmp_path / "settings.toml"
    config.write_text(
        f'[inputs]\nfolder = "{inputs}"\n[outputs]\noutput_dir = "{tmp_path}/out"\n'
    )
    main(
        "run",
        "revenue_per_sale",
        "--config",
        config,
        "--checkpoint-dir",
        tmp_path / "state",
    )
    assert "Mill-crew[1] teve uma venda no valor de 3.00€" in capsys.readouterr().out
    assert (tmp_path / "out" / "revenue_per_sale").is_dir() and (
        tmp_path / "state" / "revenue_per_sale"
    ).is_dir()


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("nothing --inputs x", "there is no job"),
        ("idle_socks", "say where the inputs are"),
        ("idle_socks --inputs x --set days=1", "it has: idle_days"),
        ("idle_socks --inputs x --set idle_days=many", "not JSON"),
        ("total_revenue --inputs x --checkpoint-dir y", "output_dir"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments.split()])
    assert complaint in capsys.readouterr().err


def test_example_config_loads_and_omits_password_from_repr(monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("CATALOG_PASSWORD", "not-a-secret")
    inputs, settings = load_config(ROOT / "settings.example.toml")
    assert inputs.source("sale_topic").cluster is settings.kafka
    assert inputs.source("socks").properties["password"] == "not-a-secret"
    assert inputs.source("stored_sales") == ParquetTable(
        "hdfs:///retail/tables/stored_sales.parquet"
    )
    assert "not-a-secret" not in repr((inputs, settings))


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("[input]", "unknown sections"),
        ("[outputs]\noutput = 'x'", "unknown or missing entry"),
        ("[inputs.sales]\npath = 'x'", "unknown input tables"),
        ("[inputs.sale_topic]\ntopic = 'x'", "needs a .kafka. section"),
        ("[inputs]\nfolder = '${NO_SUCH_VARIABLE}'", "NO_SUCH_VARIABLE is not set"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_config(tmp_path / "settings.toml")

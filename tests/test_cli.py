"""Tests for the command-line interface."""

import inspect
import json

import pytest

from tallyrisk import cli
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import table_path
from tests.support import data_dir


def run(command: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([command, *flags])


def table(name: str) -> str:
    return table_path(data_dir("sf0.001"), name)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_option(command):
    signature = inspect.signature(cli.COMMANDS[command])
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ][1:]
    flags = [f"--{name.replace('_', '-')}=1" for name in required]
    options = vars(cli.build_parser().parse_args([command, *flags]))
    signature.bind(options.pop("command"), **options)


def test_prepare_reports_export_shape_and_path(spark, tmp_path, capsys):
    inputs = {"ledger": table("ledger"), "labels": table("customer_labels")}
    assert run("prepare", **inputs, output=tmp_path) == 0
    report = json.loads(capsys.readouterr().out)
    exported_df = spark.read.csv(report["tables"]["training_set"], header=True)
    assert report["notes"] == {
        "rows": exported_df.count(),
        "columns": 13,
        "features": 11,
    }


def test_trained_model_scores_requests(spark, tmp_path):
    inputs = {"ledger": table("ledger"), "labels": table("customer_labels")}
    models_dir = tmp_path / "models"
    scores_dir = tmp_path / "scores"
    assert (
        run("train-serving", **inputs, models=models_dir, family="logistic_regression")
        == 0
    )
    assert (
        run(
            "score",
            requests=table("score_requests"),
            model=models_dir,
            output=scores_dir,
        )
        == 0
    )
    assert TableStore(spark, str(scores_dir)).read("scores").dropna().count() > 0


def test_saves_query_result_and_runs_streaming_job(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    assert (
        run("query", name="label_summary", data=input_dir, save=tmp_path / "summary")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 1
    assert (
        run(
            "stream",
            job="quality",
            data=input_dir,
            output=tmp_path / "s",
            now="2025-06-01",
        )
        == 0
    )
    assert run("show", output=tmp_path / "s", table="counts") == 0


def test_query_accepts_only_declared_parameters(spark, tmp_path):
    options = {"name": "preview_ledger", "data": data_dir("sf0.001")}
    assert run("query", **options, parameters="rows=5", save=tmp_path / "five") == 0
    assert spark.read.parquet(str(tmp_path / "five")).count() == 5
    assert run("query", **options, parameters="colour=red") == 1


def test_failure_returns_nonzero_exit_code_and_reports_stage(spark, tmp_path, capsys):
    assert run("run", data=tmp_path / "nowhere", output=tmp_path / "out") == 1
    assert "stage audit failed" in capsys.readouterr().err
    assert run("query", name="unheard_of", data=tmp_path) == 1

"""Test CLI commands end to end, including error reporting without a traceback."""

import shutil

import pytest

from stormsieve.cli import main
from stormsieve.plans.reports import discover_reports


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_reports_are_listed_run_and_saved(run, spark, odd_source, tmp_path):
    assert len(run("reports").splitlines()) == len(discover_reports())
    assert "item_rank" in run(
        "report", "top_k_items", odd_source, "--save", tmp_path / "top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert "|9  |" in run("sql", odd_source, "SELECT count(*) AS n FROM store_stations")


def test_malware_pipeline_runs_end_to_end(
    run, odd_source, odd_logs, odd_dictionary, tmp_path
):
    splits, model, scores = (tmp_path / name for name in ("splits", "model", "scores"))
    payloads = f"{odd_source}/scoring_payloads.parquet"
    prepare_args = (
        "run",
        odd_logs,
        odd_dictionary,
        payloads,
        tmp_path,
        "--stages",
        "prepare",
    )
    assert "|prepare" in run(*prepare_args)
    assert "macro avg" in run("train", splits, model, "--trees", 1)
    assert "High Risk" not in run("score", model, payloads, scores, "--threshold", 1)
    assert "contribution" in run("explain", model, payloads, tmp_path / "reasons")
    assert "Low Risk" in run("score-logs", model, odd_logs, scores)
    assert "blank.txt" in run("merge", odd_logs, tmp_path / "store")


def test_forecast_uses_saved_demand_models(run, odd_source, tmp_path):
    assert "b_tavg" in run("fit-demand", odd_source, tmp_path / "models")
    assert "tree_units" in run(
        "forecast", tmp_path / "models", odd_source, tmp_path / "forecasts"
    )


def test_error_prints_one_line_and_returns_1(
    spark, odd_logs, odd_dictionary, tmp_path, capsys
):
    assert main(["prepare", odd_logs, odd_dictionary, str(tmp_path), "--strict"]) == 1
    assert (
        capsys.readouterr().err
        == "error: Line 1 of a.txt is malformed: bad_risk in 'first'.\n"
    )

"""Tests for the full refresh pipeline, the CLI and the runtime helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fundlens import cli, runtime
from fundlens.errors import ConfigurationError, MissingInputError
from fundlens.plans import cleaning, exploration, refresh, risk
from fundlens.queries.sql import build_statement
from fundlens.sources.csv_files import read_csv
from fundlens.sources.folders import InputFolder, OutputFolder
from fundlens.sources.schemas import ALL_DATASETS
from fundlens.warehouse.schema import FACT_NAV
from fundlens.warehouse.store import Warehouse
from tests.support import assert_matches_sql, collect_tuples


def die(*_):
    raise InterruptedError


def test_interrupted_csv_refresh_resumes_with_correct_outputs(
    spark, small_data_dir, tmp_path, monkeypatch
):
    raw_dir, _, warehouse_dir, reports_dir = zone_dirs = [
        str(tmp_path / zone) for zone in ("raw", "processed", "warehouse", "reports")
    ]
    sample_folder = InputFolder(spark, small_data_dir)
    datasets = {layout.name: sample_folder.read(layout) for layout in ALL_DATASETS}
    OutputFolder(spark, raw_dir).publish(datasets, as_csv=datasets)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(risk, "summary", die)
        refresh.run_full_refresh(spark, *zone_dirs)
    assert not Path(reports_dir, "peer_recommendations.parquet").exists()
    OutputFolder(spark, reports_dir).write_parquet("rolling_sharpe", spark.range(1))

    monkeypatch.setattr(cleaning, "clean_raw_folder", die)
    stages_df = refresh.run_full_refresh(spark, *zone_dirs)
    assert_matches_sql(stages_df, build_statement("run_full_refresh"), small_data_dir)
    prices_df = Warehouse(spark, warehouse_dir).read(FACT_NAV)
    assert_matches_sql(prices_df, build_statement("load_fact_nav"), small_data_dir)
    report_names = {path.stem for path in Path(reports_dir).glob("*.parquet")} - {
        "at_risk_investors"
    }
    assert len(report_names) == 16
    for name in report_names:
        report_df = spark.read.parquet(f"{reports_dir}/{name}.parquet")
        assert_matches_sql(report_df, build_statement(name), small_data_dir)
    columns_by_export = {
        path.stem: read_csv(spark, str(path)).columns
        for path in Path(reports_dir).glob("*.csv")
    }
    assert columns_by_export.keys() == {
        "alpha_beta",
        "fund_scorecard",
        "var_cvar_report",
    }
    assert columns_by_export["alpha_beta"] == [
        "amfi_code",
        "scheme_name",
        "alpha",
        "beta",
        "tracking_error",
    ]

    # The run is complete, so the next one starts over and reaches the cleaning stage again.
    with pytest.raises(InterruptedError):
        refresh.run_full_refresh(spark, *zone_dirs)


@pytest.mark.parametrize("job", [risk.run_risk_analytics, exploration.run_exploration])
def test_job_reports_missing_inputs_before_writing(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="portfolio_holdings"):
        job(spark, tmp_path, tmp_path)
    assert not any(tmp_path.iterdir())


def test_cli_saves_query_result(spark, small_data_dir, tmp_path):
    output_path = str(tmp_path / "leaders.csv")
    assert (
        cli.main(["query", "top_funds_by_aum", small_data_dir, "--save", output_path])
        == 0
    )
    assert read_csv(spark, output_path).count() == 5


def test_cli_reports_missing_input_on_stderr(spark, tmp_path, capsys):
    assert cli.main(["recommend", str(tmp_path), str(tmp_path), "--target", "7"]) == 1
    assert "fund_scorecard" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--save" in capsys.readouterr().out


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    shared_dir = runtime.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(InterruptedError):
        runtime.run_concurrently(
            spark,
            {"fails": die, "works": lambda: results.append(spark.range(9).count())},
        )
    assert results == [9]

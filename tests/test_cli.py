"""Test the CLI end to end, from input tables to workspace outputs."""

import shutil
from pathlib import Path

import pytest

from barloom.cli import build_parser, main


@pytest.fixture
def run(spark, data_dir, workspace, capsys):
    def run_command(*args: str) -> str:
        main(["--data", data_dir, "--workspace", workspace.root, *args], spark)
        return capsys.readouterr().out

    return run_command


def test_unknown_environments_are_rejected():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["--data", "d", "--workspace", "w", "train", "--env", "staging"]
        )


def test_forecast_rerun_overwrites_only_its_run_date(run, workspace):
    for run_date in ("2025-06-30", "2025-06-23", "2025-06-30"):
        assert "predicted_close" in run("forecast", "--run-date", run_date)
    forecasts_df = workspace.table("inference/forecasts").read()
    assert forecasts_df.select("run_date").distinct().count() == 2
    assert (
        forecasts_df.count()
        == forecasts_df.select("run_date", "ticker", "step").distinct().count()
    )
    assert "ticker" in run("table", "--name", "inference/tickers_without_forecast")


def test_sample_is_archived_and_monitored_by_name(run, workspace):
    sample_name = "feed_Access_2025-06-30_AllTickers_from_2020-06-30"
    assert sample_name in run("archive", "--env", "dev", "--run-date", "2025-06-30")
    run("baseline", "--env", "dev", "--sample", sample_name)
    run("monitor", "--env", "dev", "--sample", sample_name, "--horizon", "3")
    assert workspace.table("dev/monitoring/metrics").read().count() == 3


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest-bulk", "bulk/bars"),
        ("refresh-stores", "stores/features"),
        ("answer", "requests/forecasts"),
        ("serve", "service/responses"),
    ],
)
def test_rerun_does_not_duplicate_rows(run, workspace, command, table):
    run(command)
    row_count = workspace.table(table).read().count()
    run(command)
    assert workspace.table(table).read().count() == row_count > 0


def test_malformed_request_lines_are_quarantined_once(run, workspace, tmp_path):
    (tmp_path / "requests.json").write_text('{"request_no": 1, "rec\n{"ticker": "A"}\n')
    for _ in range(2):
        run("answer", "--files", str(tmp_path / "requests.json"))
    assert workspace.table("requests/unreadable_lines").read().count() == 2


def test_rejected_fetch_exits_with_error(run):
    for command in ("fetch", "weekly-cycle"):
        with pytest.raises(SystemExit, match="refused"):
            run(command, "--run-date", "2040-01-01")


def test_promote_flags(run):
    run("adopt-registry")
    output = run("promote", "--no-candidate", "--no-require-better")
    assert "skipped" in output and "better" not in output


def test_stream_ingests_landed_files_exactly_once(
    run, spark, data_dir, workspace, tmp_path
):
    (tmp_path / "price_bars").mkdir()
    landed_path = shutil.copy(
        Path(data_dir, "price_bars.parquet"), tmp_path / "price_bars"
    )
    for _ in range(2):
        run("stream", "--job", "bars", "--landing", str(tmp_path))
    ingested_count = (
        workspace.table("streams/bars/copies").read().groupBy().sum("copies").first()[0]
    )
    assert ingested_count == spark.read.parquet(landed_path).count()


def test_query_result_can_be_saved(run, spark, tmp_path):
    run(
        "--output",
        str(tmp_path / "out"),
        "query",
        "--name",
        "cleaning.winsor_bounds_approx",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1

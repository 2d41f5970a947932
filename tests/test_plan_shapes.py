"""Test physical plan properties that determine performance at scale."""

import pytest

from barloom.operators.targets import build_supervised
from barloom.plans import experiments, features, scoring, serving
from barloom.plans.inputs import load_clean_bars


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_supervised_panel_uses_two_shuffles_and_no_python_udfs(spark, data_dir, capsys):
    plan = get_explain_output(
        build_supervised(load_clean_bars(spark, data_dir)), capsys
    )
    assert plan.count(") Exchange") == 2
    assert "partial_min_by" in plan
    assert (
        "struct<bar_id:bigint,ticker:string,bar_date:date,close_price:double>" in plan
    )
    assert "Python" not in plan and "Pandas" not in plan


def test_unused_indicators_are_pruned(spark, data_dir, capsys):
    plan = get_explain_output(features.return_lags(spark, data_dir), capsys)
    assert "stddev" not in plan and "POWER" not in plan


def test_inference_pushes_down_date_filter_and_scores_once(spark, data_dir, capsys):
    plan = get_explain_output(scoring.forecast_latest_origin(spark, data_dir), capsys)
    assert "GreaterThanOrEqual(bar_date,2025-03-24)" in plan
    assert plan.count(") Exchange") == 2
    assert plan.count(") ArrowEvalPython") == 1


def test_best_runs_apply_window_group_limit_before_shuffle(spark, data_dir, capsys):
    plan = get_explain_output(experiments.best_run_per_day(spark, data_dir), capsys)
    assert "row_number(), 2, Partial" in plan and "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        features.align_model_features,
        features.ema_long_series,
        experiments.pending_grid_runs,
        serving.request_past_prices,
    ],
)
def test_plan_has_no_cross_join_or_single_partition(spark, data_dir, capsys, query):
    plan = get_explain_output(query(spark, data_dir), capsys)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert operator not in plan

"""Test the scans and operators in the physical plans for the train and test matrices."""

from barloom.operators.matrices import (
    BY_TICKER_AND_SIDE,
    build_matrices,
    split_and_clean,
)
from barloom.operators.targets import build_supervised
from tests.builders import edge_case_closes, make_feed, collect_sorted


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrices_avoid_window_operators_and_winsor_bounds_scan_only_returns(spark):
    bars_df = make_feed(spark, edge_case_closes())
    (clean_df, bounds), matrix_df = (
        split_and_clean(bars_df),
        build_matrices(bars_df).rows,
    )
    assert "ReadSchema: struct<daily_return:double>" in get_executed_plan(
        clean_df.select("daily_return")
    )
    assert "Window" not in get_executed_plan(matrix_df)
    assert collect_sorted(matrix_df) == collect_sorted(
        build_supervised(bounds.apply(clean_df), BY_TICKER_AND_SIDE)
    )

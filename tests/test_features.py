"""Test features, targets and the feature store against pandas and for mutual consistency."""

import numpy as np
import pandas as pd
import pytest
from barloom.operators.cleaning import clean_panel
from barloom.operators.features import (
    build_features,
    feature_names,
    get_feature_columns,
    with_indicators,
)
from barloom.operators.smoothing import compute_long_series_emas
from barloom.operators.targets import NoTrainingRows, with_targets
from barloom.plans.features import supervised_panel
from barloom.session import create_literal_dataframe
from tests.builders import make_feed, random_walk, collect_sorted


def reference_ema_features(prices: pd.Series) -> dict:
    fast, slow = (prices.ewm(span=span, adjust=False).mean() for span in (12, 26))
    signal = (fast - slow).ewm(span=9, adjust=False).mean()
    return {"ema_12": fast, "ema_26": slow, "macd": fast - slow, "macd_signal": signal}


def assert_columns_close(actual: pd.DataFrame, expected: dict):
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-12, atol=1e-9, err_msg=name
        )


def test_indicators_match_pandas_across_multiple_blocks(spark):
    closes = random_walk(5000, start=5000.0)
    actual = (
        with_indicators(clean_panel(make_feed(spark, {"A": closes})))
        .orderBy("bar_date")
        .toPandas()
    )
    close = pd.Series(closes[1:])

    def apply_rolling(values, window_size, agg_func):
        return values.rolling(window_size).apply(agg_func, raw=True)

    deltas = close.diff()
    expected = {
        "sma_10": apply_rolling(close, 10, np.mean),
        "sma_50": apply_rolling(close, 50, np.mean),
        "bb_middle": apply_rolling(close, 20, np.mean),
        "bb_std": apply_rolling(close, 20, lambda window: window.std(ddof=1)),
        "rsi_14": 100
        * apply_rolling(deltas.clip(0), 14, np.sum)
        / apply_rolling(deltas.abs(), 14, np.sum),
        "roc_10": close / close.shift(10) - 1,
        "return_lag3": actual["daily_return"].shift(3),
    }
    assert_columns_close(actual, expected | reference_ema_features(close))


def test_indicators_on_constant_and_monotonic_series(spark):
    closes = {
        "down": [99.9 - 0.1 * n for n in range(60)],
        "flat": random_walk(30, start=1e9) + [1e9 + 0.1] * 30,
        "up": [0.1 * n for n in range(1, 61)],
    }
    indicators_df = with_indicators(clean_panel(make_feed(spark, closes))).where(
        "bar_date = '2024-02-29'"
    )
    down, flat, up = indicators_df.orderBy("ticker").collect()
    assert (down.rsi_14, flat.rsi_14, up.rsi_14) == (0.0, None, pytest.approx(100.0))
    assert (flat.bb_std, flat.bb_width) == (0.0, 0.0)


def test_long_series_emas_propagate_across_blocks(spark):
    # The initial spike still affects the EMAs two blocks later; the duplicates span several tasks.
    prices = [1e100] + random_walk(2500) + [3.0] * 2500
    rows = [("s", min(n, 2501), 0, price) for n, price in enumerate(prices)]
    rows += [
        ("s", 1, 1, None),
        ("s", None, 1, 1.0),
        (None, 1, 1, 1.0),
        ("t", 1, 1, 2.0),
    ]
    input_df = create_literal_dataframe(
        spark, rows, "name string, at int, id int, level double"
    )
    actual = (
        compute_long_series_emas(input_df, "name", "at", "level", "id")
        .orderBy("seq_no")
        .toPandas()
    )
    long_series = actual[actual.name == "s"]
    short_series = actual[actual.name != "s"]
    assert long_series.seq_no.tolist() == list(range(1, len(prices) + 1))
    assert_columns_close(long_series, reference_ema_features(pd.Series(prices)))
    assert short_series.to_numpy().tolist() == [["t", 1, 2.0, 2.0, 2.0, 0.0, 0.0]]


def test_lag_and_calendar_features_are_configurable(spark):
    clean_df = clean_panel(make_feed(spark, {"A": random_walk(70)}))
    features_df = build_features(clean_df, lags=60, calendar=False)
    assert set(get_feature_columns(features_df)) == set(feature_names(60))
    assert features_df.count() == features_df.dropna().count() == 69 - 60


@pytest.mark.parametrize(
    ("first_lead", "expected"), [(0, [(1, 2), (2, 3)]), (1, [(2, 3)])]
)
def test_targets_are_computed_per_ticker(spark, first_lead, expected):
    clean_df = clean_panel(
        make_feed(spark, {"A": [1.0, 2.0, 6.0, 24.0], "B": [1.0, 9.0]})
    )
    targets_df = with_targets(clean_df, steps=2, first_lead=first_lead)
    assert collect_sorted(targets_df, "y_step_1", "y_step_2") == expected


def test_panel_without_training_rows_is_rejected(spark, tmp_path):
    make_feed(spark, {"A": random_walk(54)}).write.parquet(
        str(tmp_path / "price_bars.parquet")
    )
    with pytest.raises(NoTrainingRows, match="55 usable bars"):
        supervised_panel(spark, str(tmp_path))
    assert supervised_panel(spark, str(tmp_path), steps=4).count() == 1

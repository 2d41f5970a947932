"""Technical and calendar features of the clean panel.

All windows use the same partitioning by series, so the features, returns and targets share a
single shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.dates import seasonal_terms
from barloom.operators.cleaning import BY_TICKER, daily_window
from barloom.operators.smoothing import with_emas
from barloom.session import spread
from barloom.settings import LAGS

SMA_COLUMNS = ("sma_10", "sma_50")
RECURSIVE_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "macd_hist")
BOLLINGER_COLUMNS = ("bb_middle", "bb_std", "bb_upper", "bb_lower", "bb_width")
MOMENTUM_COLUMNS = ("rsi_14", "roc_10")
INDICATOR_COLUMNS = (
    *SMA_COLUMNS,
    *RECURSIVE_COLUMNS,
    *BOLLINGER_COLUMNS,
    *MOMENTUM_COLUMNS,
)
CALENDAR_COLUMNS = ("month_sin", "month_cos", "week_sin", "week_cos")

# Size of the longest trailing window, in clean rows.
LONGEST_WINDOW = 50


def lag_names(lags: int = LAGS) -> list[str]:
    """Return the names of the lagged return columns."""
    return [f"return_lag{lag}" for lag in range(1, lags + 1)]


def feature_names(lags: int = LAGS, calendar: bool = False) -> list[str]:
    """Return the model's feature names in training order."""
    return [
        *lag_names(lags),
        *INDICATOR_COLUMNS,
        *(CALENDAR_COLUMNS if calendar else ()),
    ]


PANEL_COLUMNS = ("ticker", "bar_date", "daily_return", *feature_names(calendar=True))


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature columns of ``df``, excluding unlagged returns, closes and targets."""
    return [
        name
        for name in df.columns
        if name in INDICATOR_COLUMNS
        or name in CALENDAR_COLUMNS
        or re.fullmatch(r"return_lag\d+", name)
    ]


def with_indicators(
    panel: DataFrame, keys: Sequence[str] = BY_TICKER, lags: int = LAGS
) -> DataFrame:
    """Add lags and indicators to the clean panel; they are null until their window is full."""
    return with_trailing_indicators(with_emas(panel, keys), keys, lags)


def with_trailing_indicators(
    ema_df: DataFrame, keys: Sequence[str] = BY_TICKER, lags: int = LAGS
) -> DataFrame:
    """Add lags and trailing-window indicators to a DataFrame that already has the EMA columns."""
    window = daily_window(keys)

    def trailing_window(size: int) -> WindowSpec:
        return window.rowsBetween(1 - size, 0)

    def lag_column(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(window)

    base_df = ema_df.withColumns(
        {
            "_row": F.row_number().over(window),
            "_previous": lag_column("close_price", 1),
            "_ten": F.sum("close_price").over(trailing_window(10)),
        }
    )
    changes_df = base_df.selectExpr(
        "*",
        "greatest(close_price - _previous, 0) AS _rise",
        "greatest(_previous - close_price, 0) AS _fall",
    )
    # Spark recomputes a sliding frame for every row, so build the longer moving averages from
    # lagged 10-row sums instead of giving them their own frames.
    rolling_df = changes_df.withColumns(
        {
            **{
                f"_ten_{block}": lag_column("_ten", 10 * block) for block in range(1, 5)
            },
            "_deviation": F.stddev_samp("close_price").over(trailing_window(20)),
            "_rises": F.sum("_rise").over(trailing_window(14)),
            "_falls": F.sum("_fall").over(trailing_window(14)),
            "_tenth_last": lag_column("close_price", 10),
            **{
                name: lag_column("daily_return", lag)
                for lag, name in enumerate(lag_names(lags), 1)
            },
        }
    )
    indicators_df = rolling_df.selectExpr(
        "*",
        "if(_row >= 10, _ten / 10, NULL) AS sma_10",
        "if(_row >= 50, (_ten + _ten_1 + _ten_2 + _ten_3 + _ten_4) / 50, NULL) AS sma_50",
        "macd - macd_signal AS macd_hist",
        "if(_row >= 20, (_ten + _ten_1) / 20, NULL) AS bb_middle",
        "if(_row >= 20, _deviation, NULL) AS bb_std",
        "if(_row > 14, try_divide(100 * _rises, _rises + _falls), NULL) AS rsi_14",
        "try_divide(close_price, _tenth_last) - 1 AS roc_10",
    ).selectExpr(
        "*",
        "bb_middle + 2 * bb_std AS bb_upper",
        "bb_middle - 2 * bb_std AS bb_lower",
        "try_divide(4 * bb_std, bb_middle) AS bb_width",
    )
    return indicators_df.select(*dict.fromkeys([*ema_df.columns, *feature_names(lags)]))


def filter_complete_rows(
    indicators_df: DataFrame, lags: int = LAGS, calendar: bool = True
) -> DataFrame:
    """Keep the rows with no missing features, and optionally add the calendar features."""
    # These checks imply that all other features are defined, so Spark can prune unused windows.
    required_columns = ["sma_50", *MOMENTUM_COLUMNS, *lag_names(lags)[-1:]]
    complete_df = indicators_df.dropna(subset=required_columns).filter("bb_middle != 0")
    return (
        complete_df.withColumns(seasonal_terms(F.col("bar_date")))
        if calendar
        else complete_df
    )


def build_features(
    panel: DataFrame,
    keys: Sequence[str] = BY_TICKER,
    lags: int = LAGS,
    calendar: bool = True,
) -> DataFrame:
    """Add features to the clean panel and drop incomplete rows. Other columns are preserved."""
    return filter_complete_rows(with_indicators(panel, keys, lags), lags, calendar)


def build_features_since(
    panel: DataFrame,
    start_date: Column,
    keys: Sequence[str] = BY_TICKER,
    lags: int = LAGS,
) -> DataFrame:
    """Build the feature panel from each series' ``start_date`` onward.

    Only the EMAs are computed over the full history. The more expensive windows process just the
    rows from the lookback period of that date onward, and only those are re-sorted by date.
    """
    last_affected_date = F.lead("bar_date", max(LONGEST_WINDOW - 1, lags)).over(
        daily_window(keys)
    )
    flagged_df = spread(panel, *keys).withColumn(
        "_too_early", last_affected_date < start_date
    )
    recent_df = (
        with_emas(flagged_df, keys).filter("_too_early IS NOT TRUE").drop("_too_early")
    )
    features_df = filter_complete_rows(
        with_trailing_indicators(recent_df, keys, lags), lags
    )
    return features_df.filter(F.col("bar_date") >= start_date)

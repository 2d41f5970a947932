"""The features of packed series, for jobs that read all of them.

Windows cost only what is read of them, but a model reads everything, and then each row is buffered
by six windows and summed anew in every frame that covers it. Here the same arithmetic is done on
arrays, in the same order, so both ways agree to the last digit.
"""

from functools import reduce

import numpy as np

from barloom.operators.features import LONGEST_WINDOW, feature_names, lag_names
from barloom.operators.series import SeriesBatch, rows_before
from barloom.operators.smoothing import compute_emas_at

_EMA_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal")


def get_panel_column_order(lags: int) -> list[str]:
    """The lags and indicators in the order in which the feature panel has them."""
    return list(dict.fromkeys([*_EMA_COLUMNS, *feature_names(lags)]))


def compute_complete_features(
    clean: SeriesBatch, lags: int | np.ndarray, fades: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The places of the days that have all indicators and ``lags`` lags, and their indicators."""
    close = clean.numbers("close_price")
    before = rows_before(clean.owner)
    at = np.flatnonzero(before >= np.maximum(LONGEST_WINDOW - 1, lags))
    with np.errstate(all="ignore"):
        found = compute_emas_at(
            close, before, at, fades
        ) | _compute_trailing_indicators(close, at)
        found["macd_hist"] = found["macd"] - found["macd_signal"]
    undefined = np.isnan([found[name] for name in ("sma_50", "rsi_14", "roc_10")]).any(
        axis=0
    )
    complete = ~undefined & (found["bb_middle"] != 0)
    return at[complete], {name: values[complete] for name, values in found.items()}


def get_lags_at(
    returns: np.ndarray, at: np.ndarray, lags: int
) -> dict[str, np.ndarray]:
    """The returns before some places. They mean nothing beyond the start of a place's series."""
    names = enumerate(lag_names(lags), start=1)
    return {name: returns.take(at - lag, mode="clip") for lag, name in names}


def _compute_trailing_indicators(
    close: np.ndarray, at: np.ndarray
) -> dict[str, np.ndarray]:
    closes = [close[at - back] for back in reversed(range(LONGEST_WINDOW))]
    tens = [
        _sum_arrays(closes[end - 10 : end]) for end in range(LONGEST_WINDOW, 0, -10)
    ]
    changes = np.diff(closes[-15:], axis=0)
    rises = _sum_arrays(np.maximum(changes, 0))
    falls = _sum_arrays(np.maximum(-changes, 0))
    middle = _sum_arrays(tens[:2]) / 20
    deviation = _deviation(closes[-20:])
    return {
        "sma_10": tens[0] / 10,
        "sma_50": _sum_arrays(tens) / 50,
        "bb_middle": middle,
        "bb_std": deviation,
        "bb_upper": middle + 2 * deviation,
        "bb_lower": middle - 2 * deviation,
        "bb_width": 4 * deviation / middle,
        "rsi_14": 100 * rises / (rises + falls),
        "roc_10": np.where(closes[-11] != 0, closes[-1] / closes[-11] - 1, np.nan),
    }


def _sum_arrays(frame: list[np.ndarray] | np.ndarray) -> np.ndarray:
    return reduce(np.add, frame, 0.0)


def _deviation(frame: list[np.ndarray]) -> np.ndarray:
    """The sample standard deviation, by Welford's updates."""
    mean = squares = 0.0
    for count, values in enumerate(frame, start=1):
        distance = values - mean
        shift = distance / count
        mean = mean + shift
        squares = squares + distance * (distance - shift)
    return np.sqrt(squares / (len(frame) - 1))

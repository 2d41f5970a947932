"""Multi-step return targets, stored on the same row as their features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import seasonal_terms
from barloom.operators.cleaning import BY_TICKER, daily_window
from barloom.operators.features import LONGEST_WINDOW, build_features
from barloom.operators.packed_features import (
    compute_complete_features,
    get_lags_at,
    get_panel_column_order,
)
from barloom.operators.series import SeriesBatch, map_series, pack_series, rows_after
from barloom.operators.smoothing import compute_decay_factors
from barloom.settings import LAGS, STEPS

RETURN_COLUMN = "daily_return"


class NoTrainingRows(ValueError):
    """Raised when no series is long enough to produce a row with all features and targets."""

    def __init__(self, steps: int = STEPS):
        super().__init__(
            f"no ticker gives a row; each needs {bars_required(steps)} usable bars"
        )


def bars_required(steps: int = STEPS) -> int:
    """Return the number of usable bars needed for one supervised row.

    This covers an initial close, a full feature window and the targets.
    """
    return 1 + LONGEST_WINDOW + (steps - 1)


def target_names(steps: int = STEPS) -> list[str]:
    """Return the column names for the actual return at each step."""
    return [f"y_step_{step}" for step in range(1, steps + 1)]


def prediction_names(steps: int = STEPS) -> list[str]:
    """Return the column names for the predicted return at each step."""
    return [f"pred_step_{step}" for step in range(1, steps + 1)]


def with_targets(
    df: DataFrame,
    by: Sequence[str] = BY_TICKER,
    steps: int = STEPS,
    first_lead: int = 0,
    target: str = RETURN_COLUMN,
) -> DataFrame:
    """Add the targets and ``last_target_date``, dropping rows without a full forecast horizon.

    With ``first_lead=0`` the first target is the current row's value, which partly leaks into the
    features. With ``first_lead=1`` the targets start on the next row.
    """
    _validate_steps(steps)
    series_window = daily_window(by)
    leads = {
        name: F.lead(target, lead).over(series_window)
        for lead, name in enumerate(target_names(steps), start=first_lead)
    }
    leads["last_target_date"] = F.lead("bar_date", first_lead + steps - 1).over(
        series_window
    )
    return df.withColumns(leads).filter(F.col("last_target_date").isNotNull())


def build_supervised(
    clean_bars: DataFrame,
    by: Sequence[str] = BY_TICKER,
    lags: int = LAGS,
    calendar: bool = True,
    steps: int = STEPS,
    target: str = RETURN_COLUMN,
    packed: bool = False,
) -> DataFrame:
    """Build the supervised panel of features and targets used for model training.

    ``packed`` builds the same rows from whole series as arrays, which is faster when all features
    are read. The default uses window functions, which allow column pruning and keep partitioning.
    """
    if not packed:
        return with_targets(
            build_features(clean_bars, by, lags, calendar), by, steps, target=target
        )
    _validate_steps(steps)
    feature_columns = get_panel_column_order(lags)
    target_columns = target_names(steps)
    decay_factors = compute_decay_factors(clean_bars.sparkSession)

    def build_supervised_batch(batch: SeriesBatch) -> dict:
        indices, features = compute_complete_features(batch, lags, decay_factors)
        features |= get_lags_at(batch.numbers(RETURN_COLUMN), indices, lags)
        target_values = (
            features[target] if target in features else batch.numbers(target)[indices]
        )
        valid_rows = np.flatnonzero(rows_after(batch.owner[indices]) >= steps - 1)
        return {
            **batch.columns_at(indices[valid_rows]),
            **{name: values[valid_rows] for name, values in features.items()},
            **{
                name: target_values[valid_rows + lead]
                for lead, name in enumerate(target_columns)
            },
            "last_target_date": batch.days["bar_date"].take(
                indices[valid_rows + steps - 1]
            ),
        }

    added_ddl = ", ".join(
        f"{name} double" for name in [*feature_columns, *target_columns]
    )
    panel = map_series(
        pack_series(clean_bars, by),
        build_supervised_batch,
        f"{added_ddl}, last_target_date date",
    )
    calendar_terms = seasonal_terms(F.col("bar_date")) if calendar else {}
    columns = [
        *clean_bars.columns,
        *feature_columns,
        *calendar_terms,
        *target_columns,
        "last_target_date",
    ]
    return panel.withColumns(calendar_terms).select(columns)


def _validate_steps(steps: int) -> None:
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")

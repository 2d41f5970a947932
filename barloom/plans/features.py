"""Queries that build features, targets and the training matrices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import seasonal_terms
from barloom.jobs.stores import FeatureStore
from barloom.operators import features
from barloom.operators.cleaning import usable_bars
from barloom.operators.forecasting import align_to_models, origin_rows, serving_skew
from barloom.operators.matrices import apply_scaler, build_matrices, fit_scaler
from barloom.operators.sampling import filter_by_split
from barloom.operators.smoothing import compute_long_series_emas
from barloom.operators.targets import (
    NoTrainingRows,
    build_supervised,
    target_names,
    with_targets,
)
from barloom.plans import RUN_DATE
from barloom.plans.inputs import (
    load_clean_bars,
    load_history_bars,
    load_matrix_rows,
    model_bundles,
    price_bars,
    load_serving_bars,
)
from barloom.session import materialize
from barloom.settings import LAGS, STEPS
from barloom.sources.tables import read_table
from barloom.workspace import Workspace

_KEY_COLUMNS = ("ticker", "bar_date")
_MATRIX_COLUMNS = (
    *_KEY_COLUMNS,
    "side",
    *features.feature_names(calendar=True),
    *target_names(),
)


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their lags for the previous three trading days."""
    return _select_indicators(spark, data_dir, "daily_return", *features.lag_names())


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-day and 50-day simple moving averages of the close price."""
    return _select_indicators(spark, data_dir, *features.SMA_COLUMNS)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close price EMAs and the MACD line, signal and histogram."""
    return _select_indicators(spark, data_dir, *features.RECURSIVE_COLUMNS)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day Bollinger bands and their width relative to the middle band."""
    return _select_indicators(spark, data_dir, *features.BOLLINGER_COLUMNS)


def rsi_and_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index and the 10-day rate of change."""
    return _select_indicators(spark, data_dir, *features.MOMENTUM_COLUMNS)


def calendar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and weekly sine and cosine terms for each distinct bar date."""
    dates = price_bars(spark, data_dir).select("bar_date").distinct()
    return dates.withColumns(seasonal_terms(F.col("bar_date")))


def feature_panel(
    spark: SparkSession, data_dir: str, lags: int = LAGS, calendar: bool = True
) -> DataFrame:
    """Build features per ticker and date, keeping only rows with no missing features."""
    panel = features.build_features(
        load_clean_bars(spark, data_dir), lags=lags, calendar=calendar
    )
    return panel.select(
        *_KEY_COLUMNS, "daily_return", *features.feature_names(lags, calendar)
    )


def ema_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs and MACD on the events table, which has a few very long series."""
    events = read_table(spark, data_dir, "events")
    return compute_long_series_emas(
        events, series="event_type", time="ts", price="value", arrival="event_id"
    )


def feature_store_refresh(
    spark: SparkSession, data_dir: str, refresh_from: date = date(2025, 6, 23)
) -> DataFrame:
    """Build a feature store from bars fetched before the cutoff, then refresh it with the rest."""
    bars = price_bars(spark, data_dir)
    store = FeatureStore(Workspace.fresh(spark))
    is_before_cutoff = F.col("fetched_at").cast("date") < refresh_from
    store.refresh(bars.filter(is_before_cutoff))
    initial_keys = store.table.read().select(
        *_KEY_COLUMNS, F.lit(True).alias("was_stored")
    )
    is_upserted = F.col("revision") > store.table.revision()
    store.refresh(bars.filter(~is_before_cutoff))

    # Only rows written by the refresh can be new, so skip the join for the rest.
    refreshed = store.table.read(revision_as="revision")
    unchanged = refreshed.filter(~is_upserted).withColumn("was_stored", F.lit(True))
    flagged = unchanged.unionByName(
        refreshed.filter(is_upserted).join(initial_keys, list(_KEY_COLUMNS), "left")
    )
    value_columns = refreshed.drop(*_KEY_COLUMNS, "revision").columns
    return flagged.select(
        *_KEY_COLUMNS, F.col("was_stored").isNull().alias("is_new"), *value_columns
    )


def serving_feature_skew(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure training-serving skew in recursive features due to the 14-week inference window."""
    history = usable_bars(price_bars(spark, data_dir))
    return serving_skew(load_serving_bars(spark, data_dir, run_date), history)


def supervised_panel(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Build feature rows with targets. Raise ``NoTrainingRows`` if no ticker has enough history."""
    columns = (
        *_KEY_COLUMNS,
        *features.feature_names(calendar=True),
        *target_names(steps),
    )
    panel = materialize(
        build_supervised(load_clean_bars(spark, data_dir), steps=steps).select(*columns)
    )
    if panel.isEmpty():
        raise NoTrainingRows(steps)
    return panel


def next_day_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build targets starting on the next trading day to prevent target leakage."""
    targets = with_targets(load_clean_bars(spark, data_dir), first_lead=1)
    return targets.select(*_KEY_COLUMNS, *target_names(), "last_target_date")


def training_matrices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the train and test rows used to fit and evaluate models."""
    return load_matrix_rows(spark, data_dir, run_date).select(*_MATRIX_COLUMNS)


def unclipped_matrices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the training matrices without winsorizing, preserving outliers in lags and targets."""
    matrices = build_matrices(
        load_history_bars(spark, data_dir, run_date), winsorize=False
    )
    return matrices.rows.select(*_MATRIX_COLUMNS)


def scaled_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Standardize features using saved means and standard deviations from the train split."""
    matrix_rows = load_matrix_rows(spark, data_dir, run_date).select(
        *_KEY_COLUMNS, "side", *features.feature_names()
    )
    matrix_rows = materialize(matrix_rows)
    scaler_table = (
        Workspace.fresh(spark)
        .table("scales")
        .replace(fit_scaler(filter_by_split(matrix_rows, "train")))
    )
    return apply_scaler(matrix_rows, scaler_table.read())


def align_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's latest features to the input order of each stored model."""
    latest_features = origin_rows(
        usable_bars(price_bars(spark, data_dir)), origin="latest"
    )
    return align_to_models(latest_features, model_bundles(spark, data_dir))


def _select_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select the given indicators for each clean row; the optimizer prunes unused windows."""
    return features.with_indicators(load_clean_bars(spark, data_dir)).select(
        *_KEY_COLUMNS, *columns
    )

"""Queries that apply the stored models and measure their errors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.jobs.inference import forecast_universe
from barloom.models.scoring import predict
from barloom.operators.cleaning import usable_bars
from barloom.operators.evaluation import errors_by_ticker, naive_errors, rank_models
from barloom.operators.forecasting import (
    backtest_prices,
    forecast_tickers,
    roll_forward,
)
from barloom.operators.restatements import (
    find_restated_closes,
    compute_restatement_effects,
)
from barloom.operators.sampling import filter_lookback_window, filter_by_split
from barloom.operators.targets import build_supervised, prediction_names
from barloom.plans import RUN_DATE
from barloom.plans.inputs import (
    load_clean_bars,
    load_matrix_rows,
    model_bundles,
    price_bars,
    load_serving_bars,
)
from barloom.session import checkpoint_dataframe
from barloom.settings import DEFAULT_MODEL
from barloom.workspace import Workspace


def predict_stored_chain(
    spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL
) -> DataFrame:
    """Predict five steps of returns for every supervised row using a stored model."""
    supervised_df = build_supervised(load_clean_bars(spark, data_dir))
    predictions_df = predict(supervised_df, model_bundles(spark, data_dir), model_id)
    return predictions_df.select("ticker", "bar_date", *prediction_names())


def rmse_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the default model's train and test RMSE, overall and per ticker."""
    matrix_df = load_matrix_rows(spark, data_dir, run_date)
    return errors_by_ticker(predict(matrix_df, model_bundles(spark, data_dir)))


def naive_rmse_baselines(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the RMSE of three naive forecasts as baselines for the trained models."""
    return naive_errors(load_matrix_rows(spark, data_dir, run_date))


def compare_stored_models(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all stored models by RMSE on the same test set."""
    test_df = filter_by_split(load_matrix_rows(spark, data_dir, run_date), "test")
    return rank_models(test_df, model_bundles(spark, data_dir))


def backtest_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default model's price forecasts over the full history."""
    return backtest_prices(
        usable_bars(price_bars(spark, data_dir)), model_bundles(spark, data_dir)
    )


def forecast_all_tickers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast five business days of returns and prices for every ticker."""
    bars_df = price_bars(spark, data_dir)
    bundles = model_bundles(spark, data_dir)
    return forecast_universe(Workspace.fresh(spark), bars_df, bundles, run_date).select(
        "ticker",
        "step",
        "origin_date",
        "forecast_date",
        "predicted_return",
        "predicted_close",
    )


def forecast_latest_origin(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast from each ticker's latest features, with both business and calendar dates."""
    bars_df = load_serving_bars(spark, data_dir, run_date)
    bundles = model_bundles(spark, data_dir)
    return forecast_tickers(bars_df, bundles, origin="latest").select(
        "ticker",
        "step",
        "origin_date",
        F.col("forecast_date").alias("business_date"),
        "calendar_date",
        "predicted_return",
        "predicted_close",
    )


def forecast_rolled_forward(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, weeks: int = 4
) -> DataFrame:
    """Forecast several weeks recursively, using earlier weeks' predicted closes as input."""
    bars_df = checkpoint_dataframe(load_serving_bars(spark, data_dir, run_date))
    return roll_forward(bars_df, model_bundles(spark, data_dir), weeks).select(
        "ticker",
        "day_no",
        "round_no",
        "forecast_date",
        "predicted_return",
        "predicted_close",
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find tickers with restated closes and measure the impact on returns and forecasts."""
    closes_df = find_restated_closes(price_bars(spark, data_dir))
    return compute_restatement_effects(
        closes_df,
        filter_lookback_window(closes_df, run_date),
        model_bundles(spark, data_dir),
    )

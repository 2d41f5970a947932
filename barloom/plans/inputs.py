"""Input table loaders shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.cleaning import clean_panel, usable_bars
from barloom.operators.matrices import build_matrices
from barloom.operators.sampling import (
    filter_lookback_window,
    get_history_start,
    sample_bars,
)
from barloom.sources.tables import read_table


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw bars from the feed."""
    return read_table(spark, data_dir, "price_bars")


def model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model bundles."""
    return read_table(spark, data_dir, "model_bundles")


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the full price history."""
    return clean_panel(price_bars(spark, data_dir))


def load_history_bars(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Load the five years of raw bars used for training on ``run_date``."""
    return sample_bars(price_bars(spark, data_dir), start=get_history_start(run_date))


def load_serving_bars(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Load usable bars in the 14-week lookback window for inference on ``run_date``."""
    return usable_bars(filter_lookback_window(price_bars(spark, data_dir), run_date))


def load_matrix_rows(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Build the train and test rows for a training run on ``run_date``."""
    return build_matrices(load_history_bars(spark, data_dir, run_date)).rows

"""Queries that turn raw bars into cleaned, winsorized returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.cleaning import (
    clean_observations,
    clean_panel,
    deduplicate_by_first_arrival,
    usable_bars,
)
from barloom.operators.matrices import split_and_clean
from barloom.operators.quality import last_closes, stage_counts, unusable_tickers
from barloom.operators.sampling import filter_train_bars
from barloom.operators.winsorizing import Caps, estimate_caps, fit_caps
from barloom.plans import RUN_DATE
from barloom.plans.inputs import load_clean_bars, load_history_bars, price_bars
from barloom.session import checkpoint_dataframe
from barloom.sources.tables import read_table
from barloom.workspace import Workspace


def dedupe_first_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars, keeping the first arrival and counting its later duplicates."""
    return deduplicate_by_first_arrival(price_bars(spark, data_dir))


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one close and one simple return per ticker and day."""
    return load_clean_bars(spark, data_dir)


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and kept per ticker at each stage up to the supervised panel."""
    return stage_counts(price_bars(spark, data_dir)).drop("usable_bars", "last_date")


def tickers_without_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that produce no training rows, with the reason."""
    return unusable_tickers(price_bars(spark, data_dir))


def latest_closes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each ticker's latest usable close and its age, to identify stale tickers."""
    return last_closes(usable_bars(price_bars(spark, data_dir)), run_date)


def clean_custom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bar cleaning to the events table, with users as series and values as prices."""
    events = read_table(spark, data_dir, "events")
    return clean_observations(
        events, series="user_id", time="ts", price="value", arrival="event_id"
    )


def winsor_bounds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the exact 1st and 99th percentiles of the returns in the train split."""
    clean_bars = clean_panel(
        filter_train_bars(load_history_bars(spark, data_dir, run_date))
    )
    return fit_caps(checkpoint_dataframe(clean_bars.select("daily_return"))).to_frame(
        spark
    )


def winsor_bounds_approx(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Approximate ``winsor_bounds`` in one pass, with a relative rank error of at most 1e-4."""
    return estimate_caps(
        clean_panel(filter_train_bars(load_history_bars(spark, data_dir, run_date)))
    )


def winsorized_returns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return raw and clipped returns for both splits, using caps saved from the train split."""
    clean_bars, fitted_caps = split_and_clean(
        load_history_bars(spark, data_dir, run_date)
    )
    caps_table = (
        Workspace.fresh(spark).table("caps").replace(fitted_caps.to_frame(spark))
    )
    caps = Caps(*caps_table.read().first())
    clipped = caps.apply(clean_bars.withColumn("raw_return", F.col("daily_return")))
    return clipped.select(
        "ticker", "bar_date", "side", "close_price", "raw_return", "daily_return"
    )

"""Detect closing prices restated by the provider and measure their impact on forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_or_null
from barloom.operators.cleaning import with_returns
from barloom.operators.forecasting import forecast_tickers
from barloom.session import checkpoint_dataframe, spread

HISTORIES = ("first", "current")

_SERIES = ("ticker", "history")


def find_restated_closes(bars: DataFrame) -> DataFrame:
    """Return every day's ``first`` and ``current`` close for tickers with any restatement.

    The first close comes from the earliest version of the bar and may be null. The current close
    comes from the latest version with a finite close.
    """
    close = finite_or_null("close_price")
    daily_closes = bars.groupBy("ticker", "bar_date").agg(
        F.min_by(close, "bar_id").alias("first"),
        F.max_by(close, F.when(close.isNotNull(), F.col("bar_id"))).alias("current"),
    )
    has_restatement = F.bool_or(_is_restated()).over(Window.partitionBy("ticker"))
    return checkpoint_dataframe(
        spread(daily_closes, "ticker")
        .withColumn("ever", has_restatement)
        .filter("ever")
        .drop("ever")
    )


def compute_restatement_effects(
    closes: DataFrame, recent_closes: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Summarize each ticker's restatements and their impact on returns and forecasts.

    ``closes`` is the output of ``find_restated_closes``, and ``recent_closes`` is the subset used
    for inference. Each history's forecast is the default model's predicted close at the last step.
    """
    restatement_stats = (
        closes.filter(_is_restated())
        .groupBy("ticker")
        .agg(
            F.count("first").alias("restated_bars"),
            F.count_if(F.isnull("first")).alias("filled_bars"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )
    )
    gap = F.when(
        F.count("*") == len(HISTORIES), F.max("daily_return") - F.min("daily_return")
    )
    return_gaps = (
        with_returns(_unpivot_histories(closes), _SERIES)
        .groupBy("ticker", "bar_date")
        .agg(gap.alias("gap"))
        .groupBy("ticker")
        .agg(F.max("gap").alias("max_return_gap"))
    )

    def get_last_predicted_close(history: str) -> Column:
        history_step = F.when(F.col("history") == history, F.col("step"))
        return F.max_by("predicted_close", history_step).alias(f"{history}_forecast")

    forecast_steps = forecast_tickers(
        _unpivot_histories(recent_closes), bundles, by=_SERIES
    )
    forecasts = forecast_steps.groupBy("ticker").agg(
        *map(get_last_predicted_close, HISTORIES)
    )
    return restatement_stats.join(return_gaps, "ticker", "left").join(
        forecasts, "ticker", "left"
    )


def _is_restated() -> Column:
    return ~F.col("first").eqNullSafe(F.col("current"))


def _unpivot_histories(closes: DataFrame) -> DataFrame:
    unpivoted = closes.unpivot(
        ["ticker", "bar_date"], list(HISTORIES), "history", "close_price"
    )
    return unpivoted.dropna(subset="close_price")

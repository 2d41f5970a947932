"""Clean raw bars into a panel with one close and one return per series and day.

Raw bars can have any number of duplicates, so they are deduplicated with an aggregation, which
combines them map-side before the shuffle. Each series then has at most one row per calendar day,
regardless of ticker skew, and only then is it safe to apply a window partitioned by series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_or_null, relative_change
from barloom.operators.ordering import highest, slice_rows, with_preceding
from barloom.session import spread
from barloom.sources.tables import SchemaError

BY_TICKER = ("ticker",)


def daily_window(keys: Sequence[str] = BY_TICKER) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*keys).orderBy("bar_date")


def deduplicate_by_first_arrival(
    bars: DataFrame, keys: Sequence[str] = BY_TICKER, arrival: str = "bar_id"
) -> DataFrame:
    """Keep the first bar to arrive per series and day, even if only a later one has a close."""
    missing = {*keys, arrival, "bar_date", "close_price"}.difference(bars.columns)
    if missing:
        raise SchemaError(f"bars lack the columns {', '.join(sorted(missing))}")
    return bars.groupBy(*keys, "bar_date").agg(
        F.min(arrival).alias(arrival),
        F.min_by(finite_or_null("close_price"), arrival).alias("close_price"),
        (F.count("*") - 1).alias("dropped_rows"),
    )


def usable_bars(
    bars: DataFrame, keys: Sequence[str] = BY_TICKER, arrival: str = "bar_id"
) -> DataFrame:
    """Deduplicate bars by first arrival, then drop those without a finite close."""
    deduplicated = deduplicate_by_first_arrival(bars, keys, arrival)
    return deduplicated.filter(F.col("close_price").isNotNull()).select(
        *keys, "bar_date", "close_price"
    )


def get_latest_priced_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Return the latest bar with a finite close per ticker and day, so corrections take effect."""
    latest_values = [
        F.max_by(name, "bar_id").alias(name) for name in ("close_price", *columns)
    ]
    priced_bars = bars.filter(finite_or_null("close_price").isNotNull())
    return priced_bars.groupBy("ticker", "bar_date").agg(
        F.max("bar_id").alias("bar_id"), *latest_values
    )


def with_returns(bars: DataFrame, keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add ``daily_return`` relative to the previous usable bar, and drop rows where it is null."""
    previous_close = F.lag("close_price").over(daily_window(keys))
    daily_return = relative_change(F.col("close_price"), previous_close)
    returns = spread(bars, *keys).withColumn("daily_return", daily_return)
    return returns.filter(F.col("daily_return").isNotNull())


def clean_panel(bars: DataFrame, keys: Sequence[str] = BY_TICKER) -> DataFrame:
    """Clean raw bars into non-null ``keys``, ``bar_date``, ``close_price`` and ``daily_return``."""
    return with_returns(usable_bars(bars, keys), keys)


def clean_observations(
    df: DataFrame, series: str, time: str, price: str, arrival: str
) -> DataFrame:
    """Clean an arbitrary panel using the given columns, producing ``price`` and ``step_return``.

    The data need not be daily, so a series can be any length and is never held in a single task.
    Duplicate timestamps are resolved by the lowest ``arrival``, then the lowest finite price.
    """
    finite_price = finite_or_null(price)
    sort_key = F.struct(
        F.col(arrival),
        finite_price.isNull().alias("unpriced"),
        finite_price.alias("price"),
    )
    deduplicated = (
        df.dropna(subset=[series, time])
        .groupBy(series, time)
        .agg(F.min(sort_key)["price"].alias("price"))
        .filter(F.col("price").isNotNull())
    )
    sliced = slice_rows(deduplicated, [series], [time])
    lagged = with_preceding(
        sliced, [series], [time], previous=highest(F.struct(time, "price"))
    )
    step_return = relative_change(F.col("price"), F.col("previous.price"))
    cleaned = lagged.select(series, time, "price", step_return.alias("step_return"))
    return cleaned.filter(F.col("step_return").isNotNull())

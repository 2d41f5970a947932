"""Filter bars by ticker and date, and split a panel into train and test sets."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.cleaning import daily_window
from barloom.session import checkpoint_dataframe
from barloom.settings import HISTORY_DAYS, SERVING_DAYS, TRAIN_RATIO


def sample_bars(
    bars: DataFrame, tickers: Sequence[str] | None = None, start: date | None = None
) -> DataFrame:
    """Filter bars by ticker and inclusive start date; a filter set to None is skipped."""
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(list(tickers)))
    if start is not None:
        bars = bars.filter(F.col("bar_date") >= start)
    return bars


def get_history_start(run_date: date) -> date:
    """Return the first date of the history used by a training run on ``run_date``."""
    return run_date - timedelta(days=HISTORY_DAYS)


def filter_lookback_window(
    bars: DataFrame, day: date, days: int = SERVING_DAYS
) -> DataFrame:
    """Return the bars dated 1 to ``days`` days before ``day``."""
    return bars.filter(
        F.col("bar_date").between(day - timedelta(days), day - timedelta(1))
    )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates in ascending order; one value per day keeps the result small."""
    return sorted(day for (day,) in df.select("bar_date").distinct().collect())


def filter_latest_days(df: DataFrame, days: int) -> DataFrame:
    """Filter a daily panel to its latest ``days`` distinct dates, evaluating the input once."""
    if days < 1:
        raise ValueError(f"the number of days must be at least 1, not {days}")
    # The latest dates fall within each ticker's last ``days`` rows, so checkpoint only those.
    with_lead = df.withColumn("_beyond", F.lead("bar_date", days).over(daily_window()))
    latest_rows = checkpoint_dataframe(
        with_lead.filter(F.col("_beyond").isNull()).drop("_beyond")
    )
    start_date = min(collect_distinct_dates(latest_rows)[-days:], default=None)
    return latest_rows.filter(F.col("bar_date") >= F.lit(start_date))


def find_split_boundary(bars: DataFrame, ratio: float = TRAIN_RATIO) -> date:
    """Return the last training date, such that ``ratio`` of the distinct dates are in train."""
    dates = collect_distinct_dates(bars)
    train_days = math.floor(len(dates) * ratio)
    if not 0 < train_days < len(dates):
        raise ValueError(
            f"a train ratio of {ratio} leaves one side of {len(dates)} dates empty"
        )
    return dates[train_days - 1]


def split_by_date(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Add ``side``: 'train' up to a boundary date shared by all tickers, and 'test' after it."""
    is_train = F.col("bar_date") <= find_split_boundary(bars, ratio)
    return bars.withColumn("side", F.when(is_train, "train").otherwise("test"))


def filter_train_bars(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Return the train split, using a date filter that allows predicate pushdown."""
    return bars.filter(F.col("bar_date") <= find_split_boundary(bars, ratio))


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split, 'train' or 'test'."""
    return df.filter(F.col("side") == split)

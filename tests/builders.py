"""Builders for small synthetic inputs, and a helper that injects commit failures."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.session import create_literal_dataframe
from barloom.sources.schemas import PRICE_BARS
from barloom.sources.store import StoredTable

FIRST_DAY = date(2024, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + timedelta(int(offset))


def random_walk(length: int, seed: int = 0, start: float = 100.0) -> list[float]:
    """Generate a random walk of close prices, rounded to cents."""
    returns = np.random.default_rng(seed).normal(0, 0.02, length)
    return np.round(start * np.cumprod(1 + returns), 2).tolist()


def edge_case_closes() -> dict[str, list[float | None]]:
    """Return close series covering long histories, boundary lengths, flat runs, zeros and nulls."""
    return {
        "LONG": random_walk(2200, 1),
        "FLAT": [*random_walk(70, 2), *[50.0] * 20, *random_walk(9, 3), *[7.0] * 18],
        "ZERO": [*random_walk(60, 4), 0.0, 0.0, *random_walk(12, 5), None, 0.0],
        "STILL": [3.0] * 80,
        **{f"N{length}": random_walk(length, length) for length in (1, 50, 51, 54, 55)},
    }


def make_bar(
    bar_id: int, ticker: str, day_offset: int, close: float | None, days_late: int = 0
) -> tuple:
    """Build one row of the price feed."""
    fetched_at = datetime.combine(day(day_offset + days_late), time(22))
    return (
        bar_id,
        ticker,
        day(day_offset),
        close,
        close,
        close,
        close,
        100,
        fetched_at,
    )


def feed(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a price feed DataFrame from ``make_bar`` rows."""
    return create_literal_dataframe(spark, rows, PRICE_BARS)


def make_feed(
    spark: SparkSession, closes: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a price feed with one bar per ticker per day."""
    records = [
        (ticker, *item)
        for ticker, series in closes.items()
        for item in enumerate(series)
    ]
    return feed(
        spark, [make_bar(bar_id, *fields) for bar_id, fields in enumerate(records)]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value within the block, then reset it to its default."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def fail_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between a table's write and its commit, and expect the block to raise."""
    original_commit = StoredTable._commit

    def failing_commit(table, *args, **kwargs):
        if table.folder.path.endswith(table_name):
            raise RuntimeError("stopped on purpose")
        return original_commit(table, *args, **kwargs)

    with mock.patch.object(StoredTable, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

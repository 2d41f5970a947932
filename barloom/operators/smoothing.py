"""Exponential moving averages (EMAs) and MACD in non-recursive form, so they run in the JVM.

With ``d = 1 - 2 / (span + 1)``, the gap between a price and its EMA follows
``gap[t] = d * (gap[t - 1] + change[t])``. Unrolled, this is a cumulative sum of the price changes
weighted by ``d ** -t``. These weights overflow on long series, so they reset for each block of
rows, and each block carries over the final gap of the preceding blocks. Computing on gaps rather
than prices keeps the gap of a constant series at exactly zero.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_or_null
from barloom.operators.cleaning import BY_TICKER, daily_window
from barloom.operators.ordering import number_rows
from barloom.session import spread

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
_DECAY = {span: 1 - 2 / (span + 1) for span in (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)}

# The largest weight within a block is about 1e99, and over one block a gap decays to under 1e-34
# of its initial value. After 19 blocks even the largest double underflows to zero.
_BLOCK_ROWS = 1024
_LOOKBACK_BLOCKS = 19


def with_emas(clean_bars: DataFrame, by: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add ``ema_12``, ``ema_26``, ``macd`` and ``macd_signal`` of the close to daily series."""
    series_window = daily_window(by)
    close = F.col("close_price")
    numbered = spread(clean_bars, *by).withColumns(
        _get_block_position(F.row_number().over(series_window))
        | {"_change": F.zeroifnull(close - F.lag(close).over(series_window))}
    )
    # Only the previous block matters: older gaps decay to 18 digits below double precision.
    block_window = Window.partitionBy(*by).orderBy("_block", "_offset")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_block_end = F.col("_offset") == _BLOCK_ROWS - 1
    carryover = {
        f"_carry_{span}": F.last(
            F.when(is_block_end, F.col(f"_gap_{span}")), True
        ).over(preceding)
        for span in _DECAY
    }
    return _select_emas(
        _with_block_local_gaps(numbered, by).withColumns(carryover),
        close,
        clean_bars.columns,
    )


@lru_cache(1)
def compute_decay_factors(spark: SparkSession) -> np.ndarray:
    """Return the cumulative decay factor for each block offset and span.

    The powers are computed in Spark because the last digit of NumPy's result depends on the CPU.
    """
    powers = [F.pow(decay, F.col("id") + 1) for decay in _DECAY.values()]
    return np.array(spark.range(_BLOCK_ROWS, numPartitions=1).select(powers).collect())


def compute_emas_at(
    close: np.ndarray,
    positions: np.ndarray,
    indices: np.ndarray,
    decay_factors: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the ``with_emas`` columns in NumPy at the given ``indices`` of concatenated series.

    ``positions`` holds each row's zero-based position within its series.
    """
    offset = positions % _BLOCK_ROWS
    change = np.where(positions > 0, close - np.roll(close, 1), 0.0)
    sums = change[:, None] * list(_DECAY.values()) / decay_factors[offset]
    for block in np.split(sums, np.flatnonzero(offset == 0)):
        block.cumsum(axis=0, out=block)

    decay_factor = decay_factors[offset[indices]]
    prev_block_end = indices - offset[indices] - 1
    carryover = np.where(
        positions[indices, None] >= _BLOCK_ROWS,
        sums[prev_block_end] * decay_factors[-1],
        0.0,
    )
    gaps = sums[indices] * decay_factor + carryover * decay_factor
    return _compute_emas_from_gaps(
        close[indices], dict(zip(_DECAY, gaps.T, strict=True))
    )


def resume_emas(
    emas: DataFrame, state: Column, by: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Correct EMAs that were initialized mid-series, starting from a known ``state``.

    ``state`` is a struct of ``bar_date`` and that day's three true EMAs, or null for a complete
    series. The filters are linear, so that day's errors decay independently of later prices.
    """
    series_window = daily_window(by)
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = {"ema_12": FAST_SPAN, "ema_26": SLOW_SPAN, "macd_signal": SIGNAL_SPAN}
    errors = F.struct(
        "_row", *[(state[name] - F.col(name)).alias(name) for name in spans]
    )
    with_errors = emas.withColumn(
        "_row", F.row_number().over(series_window)
    ).withColumn(
        "_off",
        F.last(F.when(F.col("bar_date") == state["bar_date"], errors), True).over(
            running_window
        ),
    )

    def decay_error(name: str, span: int) -> Column:
        return F.zeroifnull(
            F.col("_off")[name] * F.pow(_DECAY[span], F.expr("_row - _off._row"))
        )

    def propagate_to_signal(name: str) -> Column:
        return (
            decay_error(name, spans[name]) - decay_error(name, SIGNAL_SPAN)
        ) * _compute_signal_weight(spans[name])

    corrections = {name: decay_error(name, span) for name, span in spans.items()}
    corrections["macd"] = corrections["ema_12"] - corrections["ema_26"]
    corrections["macd_signal"] += propagate_to_signal("ema_12") - propagate_to_signal(
        "ema_26"
    )
    corrected = with_errors.withColumns(
        {name: F.col(name) + delta for name, delta in corrections.items()}
    )
    return corrected.drop("_row", "_off")


def compute_long_series_emas(
    df: DataFrame, series: str, time: str, price: str, arrival: str
) -> DataFrame:
    """Compute the EMAs, MACD and ``seq_no`` for series that are too long for a single task.

    Rows with a null series or time, or without a finite price, are dropped. Duplicates are kept.
    """
    points = df.select(series, time, arrival, finite_or_null(price).alias("price"))
    points = points.dropna(subset=[series, time, "price"])
    # Duplicates are interchangeable; a unique tiebreaker lets a large run span several partitions.
    # Sorting first keeps the generated IDs deterministic across task retries.
    points = points.sortWithinPartitions(*points.columns)
    points = points.withColumn("_copy", F.monotonically_increasing_id())
    numbered = number_rows(
        points, [series], [time, arrival, "price", "_copy"], "seq_no"
    )
    blocks = numbered.withColumns(_get_block_position(F.col("seq_no")))

    gaps = _with_block_local_gaps(_with_price_changes(blocks, series), [series])
    with_carryover = gaps.join(
        _compute_carryover_gaps(gaps, series), [series, "_block"], "left"
    )
    return _select_emas(with_carryover, F.col("price"), [series, "seq_no", "price"])


def _get_block_position(row_number: Column) -> dict[str, Column]:
    index = row_number - 1
    return {"_block": F.floor(index / _BLOCK_ROWS), "_offset": index % _BLOCK_ROWS}


def _with_price_changes(blocks: DataFrame, series: str) -> DataFrame:
    """Add price changes, temporarily copying each block's last row into the next for the lag."""
    is_block_end = F.col("_offset") == _BLOCK_ROWS - 1
    shifts = F.when(is_block_end, F.lit([0, 1])).otherwise(F.lit([0]))
    overlapped = blocks.withColumn("_shift", F.explode(shifts))
    overlapped = overlapped.withColumn("_block", F.col("_block") + F.col("_shift"))
    prev_price = F.lag("price").over(
        Window.partitionBy(series, "_block").orderBy("seq_no")
    )
    change = F.zeroifnull(F.col("price") - prev_price)
    return (
        spread(overlapped, series, "_block")
        .withColumn("_change", change)
        .filter(F.col("_shift") == 0)
    )


def _with_block_local_gaps(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each span's gap, starting from 0 in each block, and the decay factor for carryover."""
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_row_number = F.col("_offset") + 1
    decay_factors, gaps = {}, {}
    for span, decay in _DECAY.items():
        factor = F.col(f"_fade_{span}")
        decay_factors[f"_fade_{span}"] = F.pow(decay, block_row_number)
        gaps[f"_gap_{span}"] = (
            F.sum(F.col("_change") * decay / factor).over(running_window) * factor
        )
    return df.withColumns(decay_factors).withColumns(gaps)


def _compute_carryover_gaps(gaps: DataFrame, series: str) -> DataFrame:
    """Compute each block's initial gaps by summing the decayed final gaps of preceding blocks."""
    block_ends = gaps.filter(F.col("_offset") == _BLOCK_ROWS - 1)
    replicated = block_ends.withColumn(
        "_crossed", F.explode(F.sequence(F.lit(0), F.lit(_LOOKBACK_BLOCKS)))
    )
    elapsed_rows = F.col("_crossed") * _BLOCK_ROWS
    return replicated.groupBy(
        series, (F.col("_block") + F.col("_crossed") + 1).alias("_block")
    ).agg(
        *[
            F.sum(F.col(f"_gap_{span}") * F.pow(decay, elapsed_rows)).alias(
                f"_carry_{span}"
            )
            for span, decay in _DECAY.items()
        ]
    )


def _select_emas(
    df: DataFrame, price: Column, keep_columns: Sequence[str]
) -> DataFrame:
    gaps = {
        span: F.col(f"_gap_{span}")
        + F.zeroifnull(f"_carry_{span}") * F.col(f"_fade_{span}")
        for span in _DECAY
    }
    emas = _compute_emas_from_gaps(price, gaps)
    return df.select(
        *keep_columns, *[value.alias(name) for name, value in emas.items()]
    )


def _compute_emas_from_gaps[T: (Column, np.ndarray)](
    price: T, gaps: dict[int, T]
) -> dict[str, T]:
    def smooth_gap(span: int) -> T:
        return (gaps[span] - gaps[SIGNAL_SPAN]) * _compute_signal_weight(span)

    return {
        "ema_12": price - gaps[FAST_SPAN],
        "ema_26": price - gaps[SLOW_SPAN],
        "macd": gaps[SLOW_SPAN] - gaps[FAST_SPAN],
        "macd_signal": smooth_gap(SLOW_SPAN) - smooth_gap(FAST_SPAN),
    }


def _compute_signal_weight(span: int) -> float:
    """Return the weight for cascading the ``span`` filter with the signal filter.

    Two cascaded exponential filters equal this multiple of the individual filters' difference.
    """
    decay = _DECAY[span]
    signal_decay = _DECAY[SIGNAL_SPAN]
    return (1 - signal_decay) * decay / (decay - signal_decay)

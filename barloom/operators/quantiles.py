"""Compute quantiles of arbitrarily large columns without a global sort."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import checkpoint_dataframe

_BRACKET_ACCURACY = 1000
_MAX_COLLECTED_VALUES = 100_000


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    shares: Sequence[float],
    max_collected: int = _MAX_COLLECTED_VALUES,
) -> tuple[int, list[float | None]]:
    """Return the number of non-null values and their linearly interpolated quantiles.

    Spark's exact percentile holds every distinct value in one task. Instead, a sketch brackets
    the target rank, exact counts locate it, and the search recurses into the bracket, which
    shrinks by a factor of a hundred or more each time. ``df`` is scanned several times.
    """
    values = df.select((F.col(column) + 0.0).alias("value")).dropna()
    count = values.count()
    if count == 0:
        return 0, [None] * len(shares)
    positions = [probability * (count - 1) for probability in shares]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _get_values_at_ranks(values, count, ranks, max_collected)

    def interpolate(position: float) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + position % 1 * (upper - lower)

    return count, [interpolate(position) for position in positions]


def build_percentile_table(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Approximate percentiles 1 to 99 of each column in one pass, using mergeable sketches."""
    probabilities = F.lit([percent / 100 for percent in range(1, 100)])
    percentiles = df.agg(
        F.count("*").alias("row_count"),
        *[
            F.percentile_approx(
                name, probabilities, get_sketch_accuracy(rank_error)
            ).alias(name)
            for name in columns
        ],
    )
    return (
        percentiles.unpivot("row_count", list(columns), "column_name", "values")
        .select("*", F.posexplode("values").alias("place", "quantile_value"))
        .select(
            "column_name",
            (F.col("place") + 1).alias("pct"),
            "row_count",
            "quantile_value",
        )
    )


def get_sketch_accuracy(rank_error: float) -> int:
    """Return a sketch accuracy that stays well within ``rank_error``, a fraction of the rows."""
    return math.ceil(2 / rank_error)


def _get_values_at_ranks(
    values: DataFrame, count: int, ranks: set[int], max_collected: int
) -> dict[int, float]:
    """Return the value at each of the given zero-based ranks."""
    rank_margin = 2 * count / _BRACKET_ACCURACY + 1
    bracket_ranks = [
        rank + offset for rank in ranks for offset in (-rank_margin, rank_margin)
    ]
    probabilities = [min(1.0, max(0.0, rank / count)) for rank in bracket_ranks]
    (bounds,) = values.agg(
        F.percentile_approx("value", probabilities, _BRACKET_ACCURACY)
    ).first()

    # The bracket bounds divide the values into buckets. Each bound gets its own bucket, so a
    # heavily repeated value is only counted, and every other bucket is smaller than the input.
    # Values inside the brackets are collected only if there can be at most max_collected of them.
    value = F.col("value")
    bucket = sum(
        (value >= bound).cast("int") + (value > bound).cast("int")
        for bound in set(bounds)
    )
    should_collect = value.isin(bounds)
    if 4 * rank_margin * len(ranks) <= max_collected:
        should_collect = reduce(or_, map(value.between, bounds[::2], bounds[1::2]))
    groups = values.groupBy(bucket, F.when(should_collect, value)).count().collect()

    values_by_rank, start = {}, 0
    for bucket_id, collected_value, size in sorted(groups):
        local_ranks = {rank - start for rank in ranks if start <= rank < start + size}
        if local_ranks and collected_value is None:
            local_values = _get_values_at_ranks(
                checkpoint_dataframe(values.filter(bucket == bucket_id)),
                size,
                local_ranks,
                max_collected,
            )
        else:
            local_values = dict.fromkeys(local_ranks, collected_value)
        values_by_rank |= {start + rank: local_values[rank] for rank in local_ranks}
        start += size
    return values_by_rank

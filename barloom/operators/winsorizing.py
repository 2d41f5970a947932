"""Winsorize extreme returns using caps fitted on the train split and applied to all data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import clip
from barloom.operators.quantiles import compute_exact_quantiles, get_sketch_accuracy
from barloom.session import create_literal_dataframe

CAP_QUANTILES = (0.01, 0.99)


class Caps(NamedTuple):
    """Lower and upper bounds for clipping returns. The defaults apply no clipping."""

    row_count: int = 0
    low_cap: float | None = None
    high_cap: float | None = None

    def apply(self, clean_bars: DataFrame) -> DataFrame:
        """Clip ``daily_return`` to the caps, leaving closing prices unchanged."""
        clipped = clip(F.col("daily_return"), self.low_cap, self.high_cap)
        return clean_bars.withColumn("daily_return", clipped)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the caps as a single-row DataFrame."""
        return create_literal_dataframe(
            spark, [self], "row_count bigint, low_cap double, high_cap double"
        )


def fit_caps(clean_bars: DataFrame, shares: Sequence[float] = CAP_QUANTILES) -> Caps:
    """Fit caps as exact quantiles of the pooled returns. Scans ``clean_bars`` several times."""
    row_count, (low, high) = compute_exact_quantiles(clean_bars, "daily_return", shares)
    return Caps(row_count, low, high)


def estimate_caps(
    clean_bars: DataFrame,
    shares: Sequence[float] = CAP_QUANTILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate the caps in a single pass, with a relative rank error of at most ``rank_error``."""
    caps = F.percentile_approx(
        "daily_return", list(shares), get_sketch_accuracy(rank_error)
    )
    return clean_bars.agg(
        F.count("*").alias("row_count"),
        caps[0].alias("low_cap"),
        caps[1].alias("high_cap"),
    )

"""Build the train and test matrices without data leakage between them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.cleaning import clean_panel
from barloom.operators.features import CALENDAR_COLUMNS, get_feature_columns
from barloom.operators.sampling import filter_by_split, split_by_date
from barloom.operators.targets import build_supervised
from barloom.operators.winsorizing import Caps, fit_caps
from barloom.session import materialize
from barloom.settings import LAGS, STEPS, TRAIN_RATIO

# A ticker's train and test splits are separate series for returns, windows and targets.
BY_TICKER_AND_SIDE = ("ticker", "side")

_UNSCALED_FEATURES = ("bb_std", "bb_width", "rsi_14", *CALENDAR_COLUMNS)
_MIN_STDDEV = 1e-12


class Matrices(NamedTuple):
    """Supervised rows with their split in ``side``, and the caps used to clip their returns."""

    rows: DataFrame
    caps: Caps


def split_and_clean(
    bars: DataFrame, train_ratio: float = TRAIN_RATIO
) -> tuple[DataFrame, Caps]:
    """Split and clean raw bars. Return the unclipped panel and caps fitted on the train split."""
    panel = materialize(
        clean_panel(split_by_date(bars, train_ratio), BY_TICKER_AND_SIDE)
    )
    return panel, fit_caps(filter_by_split(panel, "train"))


def build_matrices(
    bars: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    lags: int = LAGS,
    steps: int = STEPS,
    winsorize: bool = True,
) -> Matrices:
    """Split, clean and optionally winsorize raw bars, then build features and targets per split."""
    if winsorize:
        panel, caps = split_and_clean(bars, train_ratio)
    else:
        panel = clean_panel(split_by_date(bars, train_ratio), BY_TICKER_AND_SIDE)
        caps = Caps()
    clipped = caps.apply(panel)
    supervised = build_supervised(
        clipped, BY_TICKER_AND_SIDE, lags=lags, steps=steps, packed=True
    )
    return Matrices(supervised, caps)


def fit_scaler(train_df: DataFrame) -> DataFrame:
    """Return one row per feature to scale, with its mean and population standard deviation."""

    def compute_stats(name: str):
        stddev = F.stddev_pop(name)
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.zeroifnull(F.avg(name)).alias("mean"),
            F.when(stddev >= _MIN_STDDEV, stddev).otherwise(1.0).alias("deviation"),
        )

    feature_stats = [
        compute_stats(name)
        for name in get_feature_columns(train_df)
        if name not in _UNSCALED_FEATURES
    ]
    return train_df.agg(F.array(*feature_stats).alias("scales")).select(
        F.inline("scales")
    )


def apply_scaler(df: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Standardize features using the statistics returned by ``fit_scaler``."""
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev
            for name, mean, stddev in feature_stats.collect()
        }
    )

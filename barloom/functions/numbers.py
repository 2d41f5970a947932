"""Numeric expressions with consistent handling of missing values."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip the value to a range. Nulls are preserved and missing bounds are ignored."""
    return (
        F.when(value < F.lit(lower), lower)
        .when(value > F.lit(upper), upper)
        .otherwise(value)
    )


def relative_change(value: Column, previous: Column) -> Column:
    """Return ``value / previous - 1``, or null if ``previous`` is null or 0."""
    return F.try_divide(value, previous) - 1


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise arithmetic mean of the columns."""
    return reduce(add, columns) / len(columns)


def round_to_cents(value: Column) -> Column:
    """Round half to even at two decimal places, normalizing negative zero."""
    return F.rint(value * 100) / 100 + 0.0


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage with one or two decimals, e.g. '0.63%' or '2.0%'."""
    formatted = F.format_string("%.2f", round_to_cents(share * 100))
    return F.when(
        share.isNotNull(), F.concat(F.regexp_replace(formatted, "0$", ""), F.lit("%"))
    )

"""Tail probabilities for the drift tests, computed in the JVM.

The special functions come from Commons Math, which is part of every Spark distribution.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMONS_MATH_PACKAGE = "org.apache.commons.math3.special"

# Below this distance the Kolmogorov tail probability is 1 to twelve digits; above it, the series
# converges to double precision within 40 terms.
_KOLMOGOROV_FLOOR = 0.2
_KOLMOGOROV_TERMS = 40


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )
    return F.when(statistic.isNotNull() & (dof > 0), p_value)


def normal_two_sided_p_value(statistic: Column) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return F.when(
        statistic.isNotNull(),
        _call_special_function("Erf", "erfc", F.abs(statistic) / math.sqrt(2)),
    )


def kolmogorov_p_value(distance: Column) -> Column:
    """Return the asymptotic p-value of a Kolmogorov-Smirnov distance scaled by the sample sizes."""

    def add_term(acc: Column, k: Column) -> Column:
        return acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2 * F.pow(k * distance, 2))

    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)), F.lit(0.0), add_term
    )
    return F.when(distance < _KOLMOGOROV_FLOOR, 1.0).otherwise(2 * series)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(f"{_COMMONS_MATH_PACKAGE}.{class_name}"), F.lit(method), *args
    ).cast("double")

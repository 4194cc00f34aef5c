"""Numeric helpers and distribution functions that Spark does not provide."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and both infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def sigmoid(score: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-score))


def erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0, to about twelve significant digits.

    Uses the trapezoidal sum of Chiarella and Reichel (1968), which keeps its relative accuracy far
    into the tail. Near zero its terms cancel, so a Taylor series is used instead.
    """
    step, n_nodes = 0.5, 13
    x_squared = x * x
    nodes = F.lit([(k * step) ** 2 for k in range(1, n_nodes + 1)])
    series = F.aggregate(
        nodes,
        1 / x_squared,
        lambda acc, node: acc + 2 * F.exp(-node) / (node + x_squared),
    )
    pole_correction = F.when(
        x < math.pi / step, 2 / F.expm1(2 * math.pi / step * x)
    ).otherwise(0.0)
    return (
        F.when(x < 1e-3, 1 - 2 / math.sqrt(math.pi) * x * (1 - x_squared / 3))
        .when(x > 28, 0.0)
        .otherwise(step / math.pi * x * F.exp(-x_squared) * series - pole_correction)
    )


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(statistic / 2))

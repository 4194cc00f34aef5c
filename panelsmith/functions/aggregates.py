"""Mean, variance and standard deviation aggregates that are exact for constant groups.

Summing identical doubles introduces a rounding error that depends on the partitioning. Several downstream checks
rely on a variance of exactly zero, so these aggregates detect constant groups explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _all_equal(value: Column | str) -> Column:
    return F.min(value) == F.max(value)


def mean(value: Column | str) -> Column:
    """Return the mean of the non-null values."""
    return F.when(_all_equal(value), F.min(value)).otherwise(F.avg(value))


def cancellation_safe_mean(value: str) -> Column:
    """Return the :func:`mean` of values that may cancel out. Whether it is 0 does not depend on summation order.

    Values that fit a decimal without loss of precision are summed as decimals; the rest are summed separately.
    """
    magnitude, column = F.abs(value), F.col(value)
    decimal_sum = F.try_sum(
        F.when(magnitude.between(1e-11, 1e3), column.cast("decimal(38, 28)"))
    ).cast("double")
    small_sum, large_sum = (
        F.zeroifnull(F.sum(F.when(cond, column)))
        for cond in (magnitude < 1e-11, magnitude > 1e3)
    )
    stable_mean = F.coalesce(
        (large_sum + decimal_sum + small_sum) / F.count(value), F.avg(value)
    )
    return F.when(_all_equal(value), F.min(value)).otherwise(stable_mean)


def population_variance(value: Column | str) -> Column:
    """Return the population variance (divisor n)."""
    return F.when(_all_equal(value), 0.0).otherwise(F.var_pop(value))


def population_sd(value: Column | str) -> Column:
    """Return the population standard deviation (divisor n)."""
    return F.sqrt(population_variance(value))


def sample_sd(value: Column | str) -> Column:
    """Return the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return F.when(
        F.count(value) > 1,
        F.when(_all_equal(value), 0.0).otherwise(F.stddev_samp(value)),
    )


def summary_stats(value: str) -> list[Column]:
    """Return ``n_values, mean_value, sd_value, min_value, max_value``, using the sample standard deviation."""
    agg_funcs = {
        "n_values": F.count,
        "mean_value": mean,
        "sd_value": sample_sd,
        "min_value": F.min,
        "max_value": F.max,
    }
    return [agg_func(value).alias(name) for name, agg_func in agg_funcs.items()]

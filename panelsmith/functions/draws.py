"""Deterministic pseudo-random values derived by hashing key columns.

Unlike ``rand``, they do not depend on row order or partitioning, so a retried task produces the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random signed 64-bit integer. Different salts give independent values for the same keys."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, salt, *keys), 12) + 0.5) / float(
        2**52
    )


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, f"{salt} radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{salt} angle", *keys))

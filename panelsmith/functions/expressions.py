"""Helpers that limit plan size and avoid repeated evaluation in array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode a nested list or dict as a single typed literal, so the query plan does not grow with its length."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Otherwise the optimiser may inline a column referenced in a lambda and recompute it for every element.
    """
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator, so downstream filters reference it instead of recomputing it."""
    return F.explode(F.array(value))

"""Percentile estimates from a mergeable sketch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each estimate is an actual input value, with a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 2_000


def estimate_percentiles(
    value: Column | str, percentiles: Sequence[int], suffix: str
) -> list[Column]:
    """Return approximate percentile aggregates, named like ``p95_<suffix>``, that share a single sketch."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}_{suffix}")
        for i, percentile in enumerate(percentiles)
    ]

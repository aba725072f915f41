"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``. Rows that tie on ``order`` must be exact duplicates.

    Uses an aggregation instead of a window, so versions are combined before the shuffle however many a key has,
    unused columns are pruned from the scan, and filters on ``keys`` are pushed down.
    """
    version = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    latest_values = [
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)

"""Frequent pattern mining for combinations of user, machine and scheduling settings with elevated failure rates."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import fail_rate, failure_totals, sum_columns
from faultlens.operators.events import drop_null_keys
from faultlens.session import materialize

DIMENSIONS = (
    "user_hash",
    "machine_id",
    "priority",
    "scheduling_class",
    "different_machines_restriction",
)

_HIGH_CARDINALITY_DIMENSIONS = ("user_hash", "machine_id")
_TOTAL_COLUMNS = ("total_events", "total_fail_count")


def mine_failure_patterns(
    task_events: DataFrame,
    max_length: int = 3,
    min_failures: int = 5,
    min_share: Fraction = Fraction(1, 1_000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find patterns of up to ``max_length`` values that meet all three thresholds. Unused dimensions are null.

    ``lift`` is the pattern's failure rate divided by the overall rate. As in Apriori, infrequent values are
    pruned (set to null) first, so only a small table is expanded into grouping sets.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    base_counts = materialize(
        drop_null_keys(task_events).groupBy(*DIMENSIONS).agg(*failure_totals())
    )
    total_events, total_failures = (
        total or 0 for total in base_counts.agg(*sum_columns(*_TOTAL_COLUMNS)).first()
    )
    event_count, fail_count = map(F.col, _TOTAL_COLUMNS)
    is_frequent = fail_count >= max(
        min_failures, math.ceil(min_share * total_failures), 1
    )

    for dim in _HIGH_CARDINALITY_DIMENSIONS:
        # At most 1 / min_share values can meet the support threshold, which bounds the broadcast size.
        frequent_values = (
            base_counts.groupBy(dim)
            .agg(*sum_columns("total_fail_count"))
            .filter(is_frequent)
        )
        lookup = frequent_values.select(dim, F.col(dim).alias("kept"))
        base_counts = (
            base_counts.join(F.broadcast(lookup), dim, "left")
            .drop(dim)
            .withColumnRenamed("kept", dim)
        )

    grouping_sets = [
        list(dims)
        for length in range(1, max_length + 1)
        for dims in combinations(DIMENSIONS, length)
    ]
    null_key_count = sum(
        F.isnull(dim).cast("int") - F.grouping(dim) for dim in DIMENSIONS
    ).alias("nulls_fixed")
    candidates = base_counts.groupBy(*DIMENSIONS).agg(*sum_columns(*_TOTAL_COLUMNS))
    patterns = candidates.groupingSets(grouping_sets, *DIMENSIONS).agg(
        *sum_columns(*_TOTAL_COLUMNS), null_key_count
    )

    # Cross-multiply to compare lift as integers, avoiding rounding errors for patterns exactly at the threshold.
    scaled_failures = fail_count.cast("decimal(18,0)") * (
        total_events * min_lift.denominator
    )
    scaled_threshold = event_count.cast("decimal(18,0)") * (
        total_failures * min_lift.numerator
    )
    lift = F.try_divide(fail_rate() * total_events, F.lit(total_failures))
    return patterns.filter(
        (F.col("nulls_fixed") == 0)
        & is_frequent
        & (scaled_failures >= scaled_threshold)
    ).select(
        *DIMENSIONS, *_TOTAL_COLUMNS, fail_rate().alias("fail_rate"), lift.alias("lift")
    )

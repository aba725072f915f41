"""Streaming state with unlimited retention, stored in tables partitioned by event hour.

A watermark bounds Spark's state store by dropping late data, so one far-future timestamp makes all other events late.
Here each micro-batch instead reads only the hour partitions of its own events, so its cost does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, floor_to
from faultlens.functions.events import fail_rate, sum_columns
from faultlens.session import materialize
from faultlens.sinks.table import PartitionFilter, Table

BY_HOUR = ("hour_no",)


def hour_no(time_us: Column) -> Column:
    """Return whole hours since the Unix epoch, the partition column of the state tables."""
    return F.call_function("div", floor_to(time_us, HOUR_US), F.lit(HOUR_US)).alias(
        "hour_no"
    )


def hour_partition_filter(
    df: DataFrame, time_us: Column, margin_us: int = 0
) -> PartitionFilter:
    """Build a filter for partitions within ``margin_us`` of any row's time. Collects one row per hour to the driver."""
    hours = set()
    for _, min_us, max_us in (
        df.groupBy(hour_no(time_us))
        .agg(F.min(time_us), F.max(time_us))
        .dropna()
        .collect()
    ):
        hours.update(
            range((min_us - margin_us) // HOUR_US, (max_us + margin_us) // HOUR_US + 1)
        )
    return lambda partition: int(partition["hour_no"]) in hours


def deduplicate_events(seen_table: Table, events: DataFrame, label: str) -> DataFrame:
    """Append distinct, unseen ``events`` to ``seen_table`` and return them. A retried batch returns the same rows.

    Duplicates share the original's ``event_ts``. They are combined map-side, so even large volumes cause no skew.
    """
    if label not in seen_table.labels():
        time_us = F.unix_micros("event_ts")
        distinct_events = materialize(events.distinct())
        seen_events = seen_table.read(
            matching=distinct_events,
            partitions=hour_partition_filter(distinct_events, time_us),
        ).select(events.columns)
        seen_table.append(
            distinct_events.subtract(seen_events).select("*", hour_no(time_us)), label
        )
    return seen_table.batch(label).select(events.columns)


def add_window_counts(totals_table: Table, counts: DataFrame, label: str) -> bool:
    """Add a batch's ``compute_window_rates`` output to the stored totals by key. Idempotent per ``label``."""
    if label in totals_table.labels():
        return False
    key_cols = totals_table.spec.key
    start_us = F.unix_micros("window_start")
    counts = materialize(counts.select(*key_cols, "total_events", "total_fail_count"))
    old_totals = totals_table.read(
        matching=counts.select(*key_cols),
        partitions=hour_partition_filter(counts, start_us),
    ).select(counts.columns)
    new_totals = (
        counts.union(old_totals)
        .groupBy(*key_cols)
        .agg(*sum_columns("total_events", "total_fail_count"))
    )
    return totals_table.append(
        new_totals.select("*", fail_rate().alias("fail_rate"), hour_no(start_us)), label
    )

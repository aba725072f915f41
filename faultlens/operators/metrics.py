"""Failure counts and rates over sliding event-time windows, for both batch and streaming input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, floor_to, to_iso_string, utc_date
from faultlens.functions.events import counts_by_failure_type, fail_rate, failure_totals
from faultlens.operators.events import drop_null_keys
from faultlens.schemas import DOCUMENT_COLUMNS, MACHINE_JOB_KEY

WINDOWS_PER_TASK_SETTING = "spark.faultlens.windowsPerTask"

_DEFAULT_WINDOWS_PER_TASK = 1_000_000
# Period length as a multiple of the window size. Shorter periods spread a hot key over more tasks,
# but duplicate more events across two tasks.
_PERIOD_LENGTH_MULTIPLIER = 8


@dataclass(frozen=True)
class Windowing:
    """Sliding windows of ``size_s`` seconds that start at every multiple of ``slide_s``, with an exclusive end.

    In streaming, a window closes once its end is at least ``delay_s`` behind the maximum event time seen.
    """

    size_s: int = 120
    slide_s: int = 30
    delay_s: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s or self.size_s % self.slide_s:
            raise ValueError("the window size must be a positive multiple of the slide")
        if self.delay_s < 0:
            raise ValueError("the watermark delay must not be negative")

    @property
    def windows_per_event(self) -> int:
        return self.size_s // self.slide_s

    def watermark(self, events: DataFrame) -> DataFrame:
        """Apply an event-time watermark to bound streaming state. This is a no-op for batch input."""
        return events.withWatermark("event_ts", f"{self.delay_s} seconds")

    def window(self) -> Column:
        """Return the sliding window expression over ``event_ts``."""
        return F.window("event_ts", f"{self.size_s} seconds", f"{self.slide_s} seconds")

    def windows_closed(self, event_us: Column, watermark_us: Column) -> Column:
        """Count an event's windows that end at or before the watermark; 0 for a null watermark."""
        slide_us = self.slide_s * SECOND_US
        slides_behind = (
            floor_to(watermark_us, slide_us) - floor_to(event_us, slide_us)
        ) / slide_us
        return F.least(
            F.greatest(slides_behind, F.lit(0)), F.lit(self.windows_per_event)
        ).cast("int")


DEFAULT_WINDOW_CONFIG = Windowing()


def aggregate_windows(
    events: DataFrame, keys: Sequence[str], config: Windowing, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``window`` and key. All events must have a non-null event time.

    A Spark task holds all its windows in memory, and sparse events produce several each, so batch input is counted
    first. If the window count could exceed ``spark.faultlens.windowsPerTask``, events are repartitioned by key and
    time period into enough partitions to target that many windows each. A partition then has all events for the
    windows that start in its periods, so no further shuffle is needed.
    """
    spark = events.sparkSession
    windows_per_task = int(
        spark.conf.get(WINDOWS_PER_TASK_SETTING, str(_DEFAULT_WINDOWS_PER_TASK))
    )
    num_tasks = (
        1
        if events.isStreaming
        else math.ceil(events.count() * config.windows_per_event / windows_per_task)
    )
    if num_tasks <= 1:
        return events.groupBy(config.window(), *keys).agg(*aggregates)

    size_us = config.size_s * SECOND_US
    slide_us = config.slide_s * SECOND_US
    period_us = _PERIOD_LENGTH_MULTIPLIER * size_us
    period = F.col("_period")
    start = F.col("_start")
    last_start = floor_to(F.unix_micros("event_ts"), slide_us)
    first_start = last_start - (size_us - slide_us)
    periods = F.sequence(floor_to(first_start, period_us), last_start, F.lit(period_us))
    starts = F.sequence(
        F.greatest(first_start, period),
        F.least(last_start, period + (period_us - slide_us)),
        F.lit(slide_us),
    )

    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    repartitioned = events.withColumn("_period", F.explode(periods)).repartition(
        num_tasks, period, *keys
    )
    totals = (
        repartitioned.withColumn("_start", F.explode(starts))
        .groupBy(period, start, *keys)
        .agg(*aggregates)
    )
    window = F.struct(
        F.timestamp_micros(start).alias("start"),
        F.timestamp_micros(start + size_us).alias("end"),
    )
    return totals.select(window.alias("window"), "*").drop("_period", "_start")


def count_failures(
    events: DataFrame,
    keys: Sequence[str] = MACHINE_JOB_KEY,
    config: Windowing = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count total events and events of each failure type per ``window`` and key.

    Events with a null key or event time are dropped first, so they never advance the watermark.
    """
    valid_events = config.watermark(drop_null_keys(events, ["event_ts", *keys]))
    return aggregate_windows(valid_events, keys, config, *counts_by_failure_type())


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add ``total_fail_count`` and ``fail_rate`` to counts by failure type."""
    failures = F.col("fail_count") + F.col("evict_count") + F.col("kill_count")
    return counts.withColumns(
        {"total_fail_count": failures, "fail_rate": fail_rate(failures)}
    )


def format_window(counts: DataFrame) -> DataFrame:
    """Replace ``window`` with ``window_start`` and ``window_end`` as ISO strings in UTC."""
    bounds = {
        "window_start": to_iso_string("window.start"),
        "window_end": to_iso_string("window.end"),
    }
    return counts.withColumns(bounds).drop("window")


def with_document_id(metrics: DataFrame) -> DataFrame:
    """Add ``doc_id``, the document upsert key. A null ID is encoded as the string ``null``."""
    ids = (
        F.coalesce(F.col(key).cast("string"), F.lit("null")) for key in MACHINE_JOB_KEY
    )
    return metrics.withColumn("doc_id", F.concat_ws("_", "window_start", *ids))


def compute_failure_metrics(
    events: DataFrame, config: Windowing = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Build one metrics document for each window, machine and job that has events.

    Requires one shuffle. Streams and small batches are partially aggregated before it. Large batches shuffle raw
    events instead, which bounds per-task memory and distributes a hot (machine, job) key across tasks by time.
    """
    counts = count_failures(events, MACHINE_JOB_KEY, config)
    return with_document_id(format_window(with_failure_rate(counts))).select(
        *DOCUMENT_COLUMNS
    )


def compute_window_rates(
    events: DataFrame, keys: Sequence[str], config: Windowing, *extra_aggs: Column
) -> DataFrame:
    """Compute summary metrics: the ``window_start`` timestamp, event and failure totals, failure rate and UTC date."""
    totals = events.groupBy(config.window(), *keys).agg(*extra_aggs, *failure_totals())
    rates = totals.select(
        F.col("window.start").alias("window_start"), "*", fail_rate().alias("fail_rate")
    )
    return rates.drop("window").withColumn("window_date", utc_date("window_start"))

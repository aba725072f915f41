"""Resource usage analytics: the cost of failed task attempts, and resource pressure before failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, SECOND_US, floor_to
from faultlens.functions.events import (
    SCHEDULE,
    fail_rate,
    failure_totals,
    is_terminal_event,
    sum_columns,
)
from faultlens.functions.fingerprint import fingerprint
from faultlens.operators.events import filter_placed_events, drop_null_keys
from faultlens.operators.lifecycle import filter_lifecycle_events
from faultlens.operators.ordered import first_after, last_before
from faultlens.operators.temporal import timeline_join, trailing_max
from faultlens.schemas import TASK_KEY

LOAD_PERIOD_US = 5 * MINUTE_US

_LOAD_COLUMNS = ("start_time_us", "end_time_us", "cpu_rate", "canonical_memory_usage")


def deduplicate_measurements(task_usage: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate rows and select ``columns``. Other columns are compared by hash to avoid shuffling them."""
    hash_columns = fingerprint(
        *(name for name in task_usage.columns if name not in columns)
    )
    return (
        task_usage.withColumns(hash_columns)
        .select(*columns, *hash_columns)
        .distinct()
        .select(*columns)
    )


def _filter_positive_duration(task_usage: DataFrame) -> DataFrame:
    return task_usage.filter(F.col("end_time_us") > F.col("start_time_us"))


def _time_weighted_sum(column: str, unit_us: int) -> Column:
    duration = (F.col("end_time_us") - F.col("start_time_us")) / unit_us
    return F.sum(F.coalesce(F.col(column).cast("double"), F.lit(0.0)) * duration)


def compute_wasted_resources(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute CPU and memory seconds per job and attempt outcome.

    Each measurement is attributed to the attempt in which it starts. The attempt is identified from the preceding
    and following events, so the join needs only one sort. Exact duplicate measurements are counted once.
    """
    events = filter_lifecycle_events(task_events)
    usage = _filter_positive_duration(drop_null_keys(task_usage, TASK_KEY))
    order_columns = {
        "time_us": F.col("start_time_us"),
        "seq": F.xxhash64(*_LOAD_COLUMNS),
    }
    joined = timeline_join(
        deduplicate_measurements(usage, *TASK_KEY, *_LOAD_COLUMNS).withColumns(
            order_columns
        ),
        events,
        TASK_KEY,
        spread_like=events.unionByName(
            usage.withColumns(order_columns), allowMissingColumns=True
        ),
        start=last_before(F.struct("seq", "event_type")),
        outcome=first_after("event_type"),
    )
    attempt_usage = joined.filter(
        (F.col("start.event_type") == SCHEDULE) & is_terminal_event("outcome")
    )
    attempts = attempt_usage.groupBy(*TASK_KEY, "start.seq", "outcome").agg(
        _time_weighted_sum("cpu_rate", SECOND_US).alias("cpu_seconds"),
        _time_weighted_sum("canonical_memory_usage", SECOND_US).alias("memory_seconds"),
    )
    return attempts.groupBy("job_id", "outcome").agg(
        F.count("*").alias("attempts"), *sum_columns("cpu_seconds", "memory_seconds")
    )


def compute_memory_pressure(
    task_events: DataFrame, task_usage: DataFrame, lookback_us: int = 5 * MINUTE_US
) -> DataFrame:
    """Compute the distribution of attempt outcomes, banded by peak vs. requested memory in the lookback window."""
    peak = F.col("peak")
    request = F.col("memory_request")
    terminal_events = filter_lifecycle_events(task_events).filter(
        is_terminal_event() & (request > 0)
    )
    samples = drop_null_keys(
        task_usage, [*TASK_KEY, "end_time_us", "maximum_memory_usage"]
    )
    events_with_peak = trailing_max(
        terminal_events,
        samples.withColumnRenamed("end_time_us", "time_us"),
        TASK_KEY,
        "maximum_memory_usage",
        lookback_us,
        "peak",
    )
    band = (
        F.when(peak.isNull(), "unmeasured")
        .when(peak < request / 2, "low")
        .when(peak > request, "over")
    )
    counts = events_with_peak.groupBy(
        band.otherwise("high").alias("band"), "event_type"
    ).agg(F.count("*").alias("event_count"))
    return counts.withColumn(
        "share",
        F.col("event_count") / F.sum("event_count").over(Window.partitionBy("band")),
    )


def compute_machine_load(
    task_usage: DataFrame, period_us: int = LOAD_PERIOD_US
) -> DataFrame:
    """Compute mean ``cpu_load`` and ``memory_load`` per machine and period from deduplicated measurements."""
    usage = deduplicate_measurements(
        _filter_positive_duration(drop_null_keys(task_usage, ["machine_id"])),
        "machine_id",
        *_LOAD_COLUMNS,
    )
    return usage.groupBy(
        "machine_id", floor_to("start_time_us", period_us).alias("period_start_us")
    ).agg(
        _time_weighted_sum("cpu_rate", period_us).alias("cpu_load"),
        _time_weighted_sum("canonical_memory_usage", period_us).alias("memory_load"),
    )


def join_load_and_failures(
    task_usage: DataFrame, task_events: DataFrame, period_us: int = LOAD_PERIOD_US
) -> DataFrame:
    """Full outer join the output of ``compute_machine_load`` with failure rates on machine and period."""
    period = floor_to("time_us", period_us).alias("period_start_us")
    failures = (
        filter_placed_events(task_events)
        .groupBy("machine_id", period)
        .agg(*failure_totals())
    )
    joined = compute_machine_load(task_usage, period_us).join(
        failures, ["machine_id", "period_start_us"], "full"
    )
    return joined.fillna(0, ["total_events", "total_fail_count"]).withColumn(
        "fail_rate", fail_rate()
    )

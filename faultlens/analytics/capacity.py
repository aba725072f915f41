"""Cluster-wide resource capacity, requests and usage over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.analytics.usage import LOAD_PERIOD_US, deduplicate_measurements
from faultlens.functions.clock import floor_to
from faultlens.functions.events import (
    EVICT,
    MACHINE_ADDED,
    MACHINE_REMOVED,
    MACHINE_UPDATED,
    SCHEDULE,
    SUBMIT,
)
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER, TaskHistories
from faultlens.operators.ordered import first_after, with_ordered_scans, last_before

_RESOURCES = ("cpu", "memory")
_METRIC_COLUMNS = (
    *("tasks_waiting", "tasks_running"),
    *(
        f"{resource}_{kind}"
        for resource in _RESOURCES
        for kind in ("offered", "requested", "used")
    ),
)
_PERIOD_COLUMN = "period_start_us"


def compute_utilization(
    machine_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
    period_us: int = LOAD_PERIOD_US,
) -> DataFrame:
    """Compute time-weighted task and resource averages and eviction counts for each period the task events span.

    Each metric is encoded as a positive delta at its start and a negative delta at its end. Deltas are pre-aggregated
    per period, so intervals are never exploded across periods and the running total scans one row per period.
    """
    tasks = TaskHistories(task_events, first_type=SUBMIT)
    period = floor_to("time_us", period_us).alias(_PERIOD_COLUMN)
    evictions = tasks.events.groupBy(period).agg(
        F.count_if(F.col("event_type") == EVICT).alias("evictions")
    )
    span = evictions.agg(
        F.sequence(
            F.min(_PERIOD_COLUMN), F.max(_PERIOD_COLUMN), F.lit(period_us)
        ).alias("periods")
    )
    periods = (
        span.select(F.explode("periods").alias(_PERIOD_COLUMN))
        .join(evictions, _PERIOD_COLUMN, "left")
        .fillna(0)
    )

    deltas = reduce(
        DataFrame.union,
        [
            _offered(machine_events),
            _compute_request_deltas(tasks),
            _compute_usage_deltas(task_usage),
        ],
    )
    remaining_us = period_us - F.pmod("time_us", F.lit(period_us))
    totals = deltas.groupBy(period, "amount").agg(
        F.struct(
            F.sum("step").alias("step"),
            F.sum(F.col("step") * remaining_us).alias("step_time"),
            F.sum("holders").alias("holders"),
            F.sum(F.col("holders") * remaining_us).alias("holders_time"),
        ).alias("totals")
    )
    pivoted = (
        totals.groupBy(_PERIOD_COLUMN)
        .pivot("amount", list(_METRIC_COLUMNS))
        .agg(F.max("totals"))
    )
    preceding_window = Window.orderBy(_PERIOD_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def integrate(field: str) -> Column:
        return F.coalesce(
            F.sum(field).over(preceding_window), F.lit(0)
        ) * period_us + F.zeroifnull(f"{field}_time")

    # "holders" is an exact count of active intervals, so a period with none gets 0 instead of floating-point residue.
    means = (
        F.when(integrate(f"{name}.holders") > 0, integrate(f"{name}.step") / period_us)
        .otherwise(0.0)
        .alias(name)
        for name in _METRIC_COLUMNS
    )
    return (
        pivoted.join(periods, _PERIOD_COLUMN, "full")
        .select(_PERIOD_COLUMN, *means, "evictions")
        .filter(F.isnotnull("evictions"))
    )


def _steps(df: DataFrame, start: str, end: str, **metrics: Column) -> DataFrame:
    """Emit start and end deltas for each non-null, non-zero metric of each row. A null ``end`` is open-ended."""
    metric_columns = [
        value.cast("double").alias(name) for name, value in metrics.items()
    ]
    unpivoted = df.select(start, end, *metric_columns).unpivot(
        [start, end], list(metrics), "amount", "size"
    )
    delta_pair = F.stack(
        F.lit(2), start, "size", F.lit(1), end, -F.col("size"), F.lit(-1)
    )
    deltas = unpivoted.filter(F.col("size") != 0).select(
        "amount", delta_pair.alias("time_us", "step", "holders")
    )
    return deltas.filter(F.isnotnull("time_us"))


def _offered(machine_events: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    valid_events = drop_null_keys(machine_events, ["machine_id", "time_us"]).filter(
        event_type.between(MACHINE_ADDED, MACHINE_UPDATED)
    )
    status_change = F.when(event_type != MACHINE_UPDATED, event_type)
    states = with_ordered_scans(
        valid_events,
        ["machine_id"],
        EVENT_ORDER,
        next_us=first_after("time_us"),
        switched=last_before(status_change),
    )
    online = states.filter(
        ~F.coalesce(status_change, "switched").eqNullSafe(MACHINE_REMOVED)
    )
    return _steps(
        online,
        "time_us",
        "next_us",
        **{f"{name}_offered": F.col(f"{name}_capacity") for name in _RESOURCES},
    )


def _compute_request_deltas(tasks: TaskHistories) -> DataFrame:
    is_waiting = F.col("event_type") == SUBMIT
    is_running = F.col("event_type") == SCHEDULE
    requests = {
        f"{name}_requested": F.when(is_running, F.col(f"{name}_request"))
        for name in _RESOURCES
    }
    return _steps(
        tasks.steps(),
        "time_us",
        "next_us",
        tasks_waiting=is_waiting,
        tasks_running=is_running,
        **requests,
    )


def _compute_usage_deltas(task_usage: DataFrame) -> DataFrame:
    time_columns = ("start_time_us", "end_time_us")
    usage_columns = {"cpu_used": "cpu_rate", "memory_used": "canonical_memory_usage"}
    valid_usage = task_usage.filter(F.col("end_time_us") > F.col("start_time_us"))
    measurements = deduplicate_measurements(
        valid_usage, *time_columns, *usage_columns.values()
    )
    return _steps(
        measurements,
        *time_columns,
        **{name: F.col(column) for name, column in usage_columns.items()},
    )

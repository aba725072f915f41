"""Event type codes and column expressions for failure metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Task and job event codes, with their names in the same order.
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL = range(6)
EVENT_NAMES = ("SUBMIT", "SCHEDULE", "EVICT", "FAIL", "FINISH", "KILL")
FAILURE_TYPES = (EVICT, FAIL, KILL)

# Machine event codes.
MACHINE_ADDED, MACHINE_REMOVED, MACHINE_UPDATED = range(3)


def event_name(type_col: str = "event_type") -> Column:
    """Map an event code to its name, or to null if the code is unknown or null."""
    return F.when(
        F.col(type_col).between(SUBMIT, KILL), F.lit(list(EVENT_NAMES))[F.col(type_col)]
    )


def is_failure(type_col: str = "event_type") -> Column:
    """Return true for EVICT, FAIL and KILL events and false otherwise. The result is never null."""
    return F.col(type_col).isNotNull() & F.col(type_col).isin(*FAILURE_TYPES)


def is_terminal_event(type_col: str = "event_type") -> Column:
    """Return true for events that end a run, whether it succeeded or failed."""
    return F.col(type_col).between(EVICT, KILL)


def failure_totals() -> list[Column]:
    """Return aggregate expressions for ``total_events`` (all event types) and ``total_fail_count``."""
    return [
        F.count("*").alias("total_events"),
        F.count_if(is_failure()).alias("total_fail_count"),
    ]


def counts_by_failure_type() -> list[Column]:
    """Return aggregate expressions for ``total_events``, ``fail_count``, ``evict_count`` and ``kill_count``."""
    event_type = F.col("event_type")
    return [
        F.count("*").alias("total_events"),
        F.count_if(event_type == FAIL).alias("fail_count"),
        F.count_if(event_type == EVICT).alias("evict_count"),
        F.count_if(event_type == KILL).alias("kill_count"),
    ]


def fail_rate(
    failures: Column | str = "total_fail_count", events: Column | str = "total_events"
) -> Column:
    """Return the ratio of failures to events, or 0 if there are no events."""
    return F.coalesce(F.try_divide(failures, events), F.lit(0.0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]

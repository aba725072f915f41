"""Reconstruct each task's lifecycle from its events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import KILL, SCHEDULE, is_terminal_event
from faultlens.operators.events import drop_null_keys
from faultlens.operators.ordered import WindowScan, OrderedGroups, first_after
from faultlens.schemas import TASK_KEY

EVENT_ORDER = ("time_us", "seq")


def filter_lifecycle_events(
    task_events: DataFrame, first_type: int = SCHEDULE
) -> DataFrame:
    """Keep events with a non-null task key and timestamp, and an event type from ``first_type`` through KILL."""
    return drop_null_keys(task_events, [*TASK_KEY, "time_us"]).filter(
        F.col("event_type").between(first_type, KILL)
    )


class TaskHistories:
    """Each task's lifecycle events, ordered by time and then file position. Downstream steps share one shuffle."""

    def __init__(self, task_events: DataFrame, first_type: int = SCHEDULE):
        self.events = filter_lifecycle_events(task_events, first_type)
        self.tasks = OrderedGroups.measure(self.events, TASK_KEY, EVENT_ORDER)

    def steps(self, **scans: WindowScan) -> DataFrame:
        """Return every event with ``next_us`` and ``next_type`` from the task's next event, plus any ``scans``."""
        next_event_scans = {
            "next_us": first_after("time_us"),
            "next_type": first_after("event_type"),
        }
        return self.tasks.annotate(
            self.tasks.spread(self.events), **next_event_scans, **scans
        )

    def attempts(self, **scans: WindowScan) -> DataFrame:
        """Return the SCHEDULE rows of ``steps`` with each attempt's ``end_us``, ``duration_us`` and ``outcome``.

        All three are null unless the immediately following event is terminal.
        """
        has_ended = is_terminal_event("next_type")
        schedule_events = self.steps(**scans).filter(F.col("event_type") == SCHEDULE)
        return schedule_events.withColumns(
            {
                "end_us": F.when(has_ended, F.col("next_us")),
                "duration_us": F.when(has_ended, F.col("next_us") - F.col("time_us")),
                "outcome": F.when(has_ended, F.col("next_type")),
            }
        )

    def ended_attempts(self, **scans: WindowScan) -> DataFrame:
        """Return the ``attempts`` that have an outcome."""
        return self.attempts(**scans).filter(F.col("outcome").isNotNull())

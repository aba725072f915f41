"""Cleanse task events for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import KILL, SCHEDULE, SUBMIT, is_terminal_event
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.operators.ordered import OrderedGroups, last_before
from faultlens.schemas import TABLE_SCHEMAS, TASK_KEY, TRACE_LAYOUTS, to_ddl, names
from faultlens.sinks.table import Table, TableSpec

CLEAN_EVENTS = TableSpec(
    f"seq bigint, {to_ddl(TRACE_LAYOUTS['task_events'])}, copies bigint, filled_fields int"
)
REJECTED_EVENTS = TableSpec(f"{TABLE_SCHEMAS['task_events']}, reason string")

_FIELDS = names(TRACE_LAYOUTS["task_events"])
_REQUIRED_COLUMNS = ("time_us", *TASK_KEY)
_FORWARD_FILL_COLUMNS = (
    "user_hash",
    "scheduling_class",
    "priority",
    "cpu_request",
    "memory_request",
)


def cleanse(task_events: DataFrame, target: Table, quarantine: Table) -> None:
    """Overwrite a ``CLEAN_EVENTS`` table with ``clean_events`` output and a ``REJECTED_EVENTS`` table with invalid rows."""
    target.replace(clean_events(task_events))
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"no_{name}") for name in _REQUIRED_COLUMNS)
    )
    quarantine.replace(
        task_events.withColumn("reason", reason).filter(F.isnotnull("reason"))
    )


def clean_events(task_events: DataFrame) -> DataFrame:
    """Drop rows with a null task key or timestamp, deduplicate, and forward-fill nulls within each task.

    Null task attributes take the last non-null value. A terminal event without a machine ID inherits it from the
    previous lifecycle event, if that is a ``SCHEDULE``.
    """
    valid_events = drop_null_keys(task_events, _REQUIRED_COLUMNS)
    deduplicated = valid_events.groupBy(_FIELDS).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    state = F.when(
        F.col("event_type").between(SUBMIT, KILL), F.struct("event_type", "machine_id")
    )
    fill_scans = {
        f"earlier_{name}": last_before(name) for name in _FORWARD_FILL_COLUMNS
    }
    events = OrderedGroups.measure(valid_events, TASK_KEY, EVENT_ORDER).annotate(
        deduplicated, previous=last_before(state), **fill_scans
    )

    ends_attempt = is_terminal_event() & (F.col("previous.event_type") == SCHEDULE)
    fill_values = dict(zip(_FORWARD_FILL_COLUMNS, map(F.col, fill_scans))) | {
        "machine_id": F.when(ends_attempt, F.col("previous.machine_id"))
    }
    filled_count = sum(
        (F.isnull(name) & value.isNotNull()).cast("int")
        for name, value in fill_values.items()
    )
    filled_columns = {
        name: F.coalesce(name, value) for name, value in fill_values.items()
    }
    return events.withColumns({**filled_columns, "filled_fields": filled_count}).select(
        "seq", *_FIELDS, "copies", "filled_fields"
    )

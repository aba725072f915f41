"""Row-level transformations on typed events. All support both batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import from_epoch, timestamp_or_now
from faultlens.functions.events import event_name, is_failure
from faultlens.schemas import MACHINE_JOB_KEY, TRACE_LAYOUTS


def drop_null_keys(df: DataFrame, keys: Sequence[str] = MACHINE_JOB_KEY) -> DataFrame:
    """Drop rows where any of ``keys`` is null. Unlike ``dropna``, the predicate is pushed down to the Parquet scan."""
    return df.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def filter_placed_events(task_events: DataFrame) -> DataFrame:
    """Keep trace events with a non-null timestamp, machine ID and job ID."""
    return drop_null_keys(task_events, ["time_us", *MACHINE_JOB_KEY])


def with_event_time(events: DataFrame, column: str, unit: str) -> DataFrame:
    """Add ``event_ts`` from a Unix epoch column in ``s``, ``ms`` or ``us``."""
    return events.withColumn("event_ts", from_epoch(column, unit))


def with_event_classification(events: DataFrame) -> DataFrame:
    """Add the ``event_name`` and ``is_failure`` columns."""
    return events.withColumns({"event_name": event_name(), "is_failure": is_failure()})


def with_ingest_time(task_events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Replace ``time_us`` with the ingestion time, ``time_ms``, so that the streaming job accepts historical events.

    ``now`` defaults to the current time, evaluated once per batch.
    """
    return task_events.withColumn(
        "time_us", F.unix_millis(timestamp_or_now(now))
    ).withColumnRenamed("time_us", "time_ms")


def audit_mandatory_fields(df: DataFrame, table: str) -> DataFrame:
    """Add ``missing_fields``, listing each trace row's null mandatory fields, and an ``is_complete`` flag."""
    mandatory = [field.name for field in TRACE_LAYOUTS[table] if field.mandatory]
    missing = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in mandatory))
    )
    return df.withColumn("missing_fields", missing).withColumn(
        "is_complete", F.size("missing_fields") == 0
    )

"""Task-level streaming views: current status, and failures shortly after placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, floor_to
from faultlens.functions.events import FAIL, KILL, SCHEDULE, SUBMIT, is_failure
from faultlens.operators.lines import live_events
from faultlens.schemas import TASK_KEY
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.history import (
    BY_HOUR,
    deduplicate_events,
    hour_partition_filter,
)
from faultlens.streaming.runner import (
    EVERY_SECOND,
    Batch,
    RunReport,
    run_batches,
    run_upserts,
)

TASK_STATUS = TableSpec(
    "job_id bigint, task_index bigint, last_ts timestamp, last_type bigint, machine_id bigint, "
    "failures bigint, last_failure_ts timestamp",
    key=TASK_KEY,
    self_compacting=True,
)
EARLY_FAILURES = TableSpec(
    "job_id bigint, task_index bigint, machine_id bigint, scheduled_ts timestamp, failed_ts timestamp, ran_ms bigint",
    self_compacting=True,
)
SEEN_EVENTS = TableSpec(
    "job_id bigint, task_index bigint, machine_id bigint, event_type bigint, event_ts timestamp, hour_no bigint",
    partition_by=BY_HOUR,
    self_compacting=True,
)

_PLACEMENT_KEY = (*TASK_KEY, "machine_id")


def task_status(messages: DataFrame) -> DataFrame:
    """Return the latest event and failure statistics for each task, regardless of arrival order.

    Timestamp ties are broken by the lowest event type, because a retry is submitted at the same time as the failure.
    """
    events = live_events(
        messages, required=TASK_KEY, optional=["event_type", "machine_id"]
    )
    machine_id = F.col("machine_id")
    sort_key = F.struct(
        -F.col("time_ms"), "event_type", machine_id.isNull(), machine_id
    )
    latest_event = F.min(sort_key)
    return (
        events.filter(F.col("event_type").between(SUBMIT, KILL))
        .groupBy(*TASK_KEY)
        .agg(
            F.max("event_ts").alias("last_ts"),
            latest_event["event_type"].alias("last_type"),
            latest_event["machine_id"].alias("machine_id"),
            F.count_if(is_failure()).alias("failures"),
            F.max(F.when(is_failure(), F.col("event_ts"))).alias("last_failure_ts"),
        )
    )


def run_task_status(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
) -> RunReport:
    """Upsert changed tasks into a ``TASK_STATUS`` table. There is no watermark, so state retains one row per task."""
    return run_upserts(
        task_status(topic.stream(spark)),
        TASK_STATUS.at(spark, target).append,
        checkpoint,
        trigger,
    )


def early_failures(
    placements: DataFrame, failures: DataFrame, within_s: int = 60
) -> DataFrame:
    """Join SCHEDULE events to FAIL events for the same task and machine up to ``within_s`` seconds later.

    The join key includes a time bucket, which reduces skew from crash-looping tasks and limits comparisons to
    events that are close in time.
    """
    within_ms = within_s * 1_000
    bucket = floor_to(F.unix_millis("event_ts"), within_ms)

    def build_join_side(
        events: DataFrame, event_type: int, ts_alias: str, buckets: Column
    ) -> DataFrame:
        filtered = events.filter(F.col("event_type") == event_type)
        return filtered.select(
            *_PLACEMENT_KEY,
            F.col("event_ts").alias(ts_alias),
            F.explode(buckets).alias("bucket"),
        )

    scheduled = build_join_side(placements, SCHEDULE, "scheduled_ts", F.array(bucket))
    failed = build_join_side(
        failures, FAIL, "failed_ts", F.array(bucket - within_ms, bucket)
    )
    pairs = scheduled.join(failed, [*_PLACEMENT_KEY, "bucket"]).drop("bucket")
    duration_ms = F.unix_millis("failed_ts") - F.unix_millis("scheduled_ts")
    return pairs.withColumn("ran_ms", duration_ms).filter(
        F.col("ran_ms").between(0, within_ms)
    )


def run_early_failure_alerts(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    within_s: int = 60,
) -> RunReport:
    """Append each distinct ``early_failures`` pair to an ``EARLY_FAILURES`` table exactly once.

    SCHEDULE and FAIL events are persisted alongside the table, so they can arrive in either order with any delay.
    """
    seen_table = SEEN_EVENTS.at(spark, f"{target}/seen")
    alerts_table = EARLY_FAILURES.at(spark, target)

    def append_alerts(batch: Batch) -> bool:
        new_events = deduplicate_events(seen_table, batch.rows, batch.label)
        candidates = seen_table.read(
            partitions=hour_partition_filter(
                new_events, F.unix_micros("event_ts"), within_s * SECOND_US
            )
        )
        pairs = early_failures(new_events, candidates, within_s).union(
            early_failures(candidates, new_events, within_s)
        )
        return alerts_table.append(pairs.distinct(), batch.label)

    events = live_events(topic.stream(spark), required=_PLACEMENT_KEY).filter(
        F.col("event_type").isin(SCHEDULE, FAIL)
    )
    return run_batches(
        events.select(*_PLACEMENT_KEY, "event_type", "event_ts"),
        append_alerts,
        checkpoint,
        trigger,
    )

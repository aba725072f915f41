"""The main streaming job, which aggregates live task events into failure metrics, and its variants."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, floor_timestamp, timestamp_or_now
from faultlens.functions.fingerprint import fingerprint
from faultlens.operators.events import drop_null_keys
from faultlens.operators.latest import get_latest_per_key
from faultlens.operators.lines import arrival_lag_ms, live_events
from faultlens.operators.lookup import Lookup
from faultlens.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    Windowing,
    compute_failure_metrics,
    compute_window_rates,
)
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.sinks.archive import ArchiveSpec
from faultlens.sinks.metrics_store import DocumentSink
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.history import BY_HOUR, add_window_counts, deduplicate_events
from faultlens.streaming.runner import (
    EVERY_SECOND,
    Batch,
    RunReport,
    count_by_window,
    run_batches,
    run_queries,
    run_upserts,
)

_RATES_DDL = "total_events bigint, total_fail_count bigint, fail_rate double"
_GROUP_KEY_DDL = "window_start timestamp, machine_id bigint, job_id bigint"
_BY_DATE = ("window_date",)

CHANGE_FEED = TableSpec(
    f"delivery_hour timestamp, {_GROUP_KEY_DDL}, {_RATES_DDL}, window_date date",
    partition_by=_BY_DATE,
    self_compacting=True,
)
CLOSED_WINDOWS = ArchiveSpec(
    f"{_GROUP_KEY_DDL}, closed_hour timestamp, {_RATES_DDL}, window_date date",
    partition_by=_BY_DATE,
)
SEEN_MESSAGES = TableSpec(
    "event_ts timestamp, machine_id bigint, job_id bigint, event_type bigint, hash_1 bigint, hash_2 bigint, "
    "hour_no bigint",
    partition_by=BY_HOUR,
    self_compacting=True,
)
DEDUPLICATED_METRICS = TableSpec(
    f"{_GROUP_KEY_DDL}, {_RATES_DDL}, hour_no bigint",
    ("window_start", *MACHINE_JOB_KEY),
    partition_by=BY_HOUR,
    self_compacting=True,
)
PLATFORM_METRICS = TableSpec(
    f"window_start timestamp, platform_id string, {_RATES_DDL}, hour_no bigint",
    key=("window_start", "platform_id"),
    partition_by=BY_HOUR,
    self_compacting=True,
)


def run_metrics_job(
    spark: SparkSession,
    topic: Topic,
    target: DocumentSink,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
    max_ahead_s: int | None = None,
) -> RunReport:
    """Upsert failure counts and rates per machine, job and sliding window into ``target``.

    A late event still updates its open windows but is dropped from closed ones, whose state has been evicted;
    the report counts such events. Reusing a checkpoint resumes the job, while a new one replays the topic.

    A single far-future timestamp can advance the watermark past every open window. ``max_ahead_s`` prevents this
    by filtering out events timestamped more than that many seconds after their arrival.
    """
    events = live_events(topic.stream(spark))
    if max_ahead_s is not None:
        events = events.filter(arrival_lag_ms() >= -max_ahead_s * 1_000)
    documents = compute_failure_metrics(count_by_window(events, windowing), windowing)
    return run_upserts(documents, target.upsert, checkpoint, trigger)


def run_change_feed(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
) -> RunReport:
    """Append the full updated totals of each changed group to a ``CHANGE_FEED`` table after every micro-batch.

    ``delivery_hour`` is the arrival hour of the latest message counted in the group.
    """
    events = windowing.watermark(
        count_by_window(live_events(topic.stream(spark)), windowing)
    )
    delivery_hour = floor_timestamp(F.max("broker_ts"), HOUR_US).alias("delivery_hour")
    changes = compute_window_rates(events, MACHINE_JOB_KEY, windowing, delivery_hour)
    return run_upserts(
        changes, CHANGE_FEED.at(spark, target).append, checkpoint, trigger
    )


def run_window_archive(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
    now: datetime | None = None,
) -> RunReport:
    """Append each window to a ``CLOSED_WINDOWS`` archive once, when the watermark finalizes it.

    ``closed_hour`` is the hour in which it was finalized. When replaying old messages, pass their time as ``now``.
    """
    events = windowing.watermark(
        count_by_window(live_events(topic.stream(spark)), windowing)
    )
    closed_hour = floor_timestamp(timestamp_or_now(now), HOUR_US)
    closed_windows = compute_window_rates(
        events, MACHINE_JOB_KEY, windowing
    ).withColumn("closed_hour", closed_hour)
    return run_queries(
        spark, {checkpoint: CLOSED_WINDOWS.writer(closed_windows, target)}, trigger
    )[0]


def run_deduplicated_metrics(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
) -> RunReport:
    """Upsert metrics into a ``DEDUPLICATED_METRICS`` table, deduplicating messages with byte-identical payloads.

    Every payload's fingerprint is stored alongside the table, so events and duplicates can arrive arbitrarily late.
    """
    seen_table = SEEN_MESSAGES.at(spark, f"{target}/seen")
    totals_table = DEDUPLICATED_METRICS.at(spark, target)

    def process_batch(batch: Batch) -> bool:
        new_events = deduplicate_events(seen_table, batch.rows, batch.label)
        return add_window_counts(
            totals_table,
            compute_window_rates(new_events, MACHINE_JOB_KEY, windowing),
            batch.label,
        )

    hash_cols = dict(
        zip(("hash_1", "hash_2"), fingerprint("payload").values(), strict=True)
    )
    events = live_events(topic.stream(spark)).withColumns(hash_cols)
    return run_batches(
        events.select("event_ts", *MACHINE_JOB_KEY, "event_type", *hash_cols),
        process_batch,
        checkpoint,
        trigger,
    )


def run_platform_metrics(
    spark: SparkSession,
    topic: Topic,
    load_machine_events: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
    refresh_s: float = 60,
) -> RunReport:
    """Upsert failure rates per window and hardware platform into a ``PLATFORM_METRICS`` table, keeping late events.

    Each event is enriched with its machine's latest platform in the inventory at processing time, or null for an
    unknown machine. ``load_machine_events`` reads the inventory and is called once per ``refresh_s``-second period.
    """
    totals_table = PLATFORM_METRICS.at(spark, target)

    @lru_cache(maxsize=1)
    def get_platform_lookup(refresh_bucket: float) -> Lookup:
        valid_events = drop_null_keys(
            load_machine_events(), ["machine_id", "time_us", "platform_id"]
        )
        return Lookup(
            get_latest_per_key(valid_events, ["machine_id"], ["time_us", "seq"]).select(
                "machine_id", "platform_id"
            )
        )

    def process_batch(batch: Batch) -> bool:
        enriched_events = get_platform_lookup(time.monotonic() // refresh_s).join(
            batch.rows, ["machine_id"]
        )
        return add_window_counts(
            totals_table,
            compute_window_rates(enriched_events, ["platform_id"], windowing),
            batch.label,
        )

    events = live_events(topic.stream(spark)).select(
        "event_ts", "machine_id", "event_type"
    )
    return run_batches(events, process_batch, checkpoint, trigger)

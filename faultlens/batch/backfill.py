"""Backfill the main job's metrics from a recorded trace, in one batch or incrementally by shard."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import (
    EPOCH,
    HOUR_US,
    SECOND_US,
    floor_to,
    from_iso_string,
)
from faultlens.functions.events import fail_rate, failure_totals
from faultlens.operators.events import (
    filter_placed_events,
    drop_null_keys,
    with_event_time,
)
from faultlens.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    Windowing,
    aggregate_windows,
    compute_failure_metrics,
)
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sinks.table import Table, TableSpec

_WINDOW_KEY = ("window_start_us", *MACHINE_JOB_KEY)
_COUNT_COLUMNS = ("total_events", "total_fail_count", "shard_count")
_SHARD_LABEL_PREFIX = "shard-"

SHARD_METRICS = TableSpec(
    "window_start_us bigint, machine_id bigint, job_id bigint, total_events bigint, total_fail_count bigint, "
    "fail_rate double, shard_count bigint, hour_start_us bigint",
    key=_WINDOW_KEY,
    partition_by=("hour_start_us",),
    self_compacting=True,
)
# Boundary events: those within one window length of the start or end of each backfill.
LOAD_ENDS = TableSpec(
    "event_ts timestamp, machine_id bigint, job_id bigint, event_type bigint"
)


def backfill_metrics(
    events: DataFrame,
    unit: str,
    target: MetricsTable,
    window_config: Windowing = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Compute and store metrics, taking event time from ``time_us`` or ``time_ms`` according to ``unit``.

    Documents are upserted, so reruns are idempotent and other windows are unaffected. Adjacent time ranges can be
    loaded in any order: each load saves its boundary events in a side table, so windows spanning two loads include
    events from both. A load never lowers the event count of a window that it only partially covers.
    """
    timed_events = drop_null_keys(
        with_event_time(events, f"time_{unit}", unit), ["event_ts", *MACHINE_JOB_KEY]
    )
    timed_events = timed_events.select(
        "event_ts",
        *(F.col(name).cast("bigint") for name in (*MACHINE_JOB_KEY, "event_type")),
    )
    time_us = F.unix_micros("event_ts")
    size_us = window_config.size_s * SECOND_US
    first_us, last_us = timed_events.agg(F.min(time_us), F.max(time_us)).first()
    if first_us is None:
        return

    boundary_table = LOAD_ENDS.at(events.sparkSession, f"{target.table.path}/load_ends")
    other_load_events = boundary_table.read().filter(
        ~time_us.between(first_us, last_us)
    )
    boundary_table.replace(
        other_load_events.union(
            timed_events.filter(~time_us.between(first_us + size_us, last_us - size_us))
        )
    )

    documents = compute_failure_metrics(timed_events, window_config)
    if target.table.live_folders():
        start_us = F.unix_micros(from_iso_string("window_start"))
        overlaps_load = start_us.between(first_us - size_us + 1, last_us)
        crosses_boundary = overlaps_load & ~start_us.between(
            first_us, last_us - size_us + 1
        )
        bounds_us = (first_us - size_us, first_us, last_us - size_us, last_us)
        dates = {
            str((EPOCH + timedelta(microseconds=bound_us)).date())
            for bound_us in bounds_us
        }
        stored = target.table.read(
            crosses_boundary,
            partitions=lambda partition: partition["window_date"] in dates,
        )
        documents = compute_failure_metrics(
            timed_events.union(other_load_events), window_config
        ).filter(overlaps_load)
        stored_has_more_events = [
            documents["doc_id"] == stored["doc_id"],
            documents["total_events"] < stored["total_events"],
        ]
        documents = documents.join(stored, stored_has_more_events, "left_anti")
    target.upsert(documents)


def merge_shards(
    task_events: DataFrame,
    target: Table,
    window_config: Windowing = DEFAULT_WINDOW_CONFIG,
) -> list[int]:
    """Merge unprocessed shards into a ``SHARD_METRICS`` table in order, and return their shard numbers.

    Processed shards are skipped, and only stored windows overlapping a shard's time range are read. Each shard's
    counts and its processed marker are committed atomically, so an interruption never causes double counting.
    """
    processed_shards = [
        int(label.removeprefix(_SHARD_LABEL_PREFIX))
        for label in target.labels()
        if label.startswith(_SHARD_LABEL_PREFIX)
    ]
    new_events = task_events.filter(~F.col("shard_no").isin(processed_shards))
    new_shards = sorted(
        new_events.groupBy("shard_no")
        .agg(F.min("time_us"), F.max("time_us"))
        .fillna(0)
        .collect()
    )
    for shard_no, first_us, last_us in new_shards:
        counts = _aggregate_shard(
            task_events.filter(F.col("shard_no") == shard_no), window_config
        )
        stored = _read_windows_between(
            target, first_us - window_config.size_s * SECOND_US, last_us
        )
        target.append(
            _add_stored_counts(counts, stored), f"{_SHARD_LABEL_PREFIX}{shard_no}"
        )
    return [shard.shard_no for shard in new_shards]


def _aggregate_shard(shard: DataFrame, window_config: Windowing) -> DataFrame:
    timed_events = drop_null_keys(
        with_event_time(filter_placed_events(shard), "time_us", "us"), ["event_ts"]
    )
    counts = aggregate_windows(
        timed_events, MACHINE_JOB_KEY, window_config, *failure_totals()
    )
    start_us = F.unix_micros("window.start").alias("window_start_us")
    return counts.select(start_us, "*", F.lit(1).alias("shard_count")).drop("window")


def _read_windows_between(table: Table, first_us: int, last_us: int) -> DataFrame:
    return table.read(
        F.col("window_start_us").between(first_us, last_us),
        partitions=lambda partition: first_us - HOUR_US
        < int(partition["hour_start_us"])
        <= last_us,
    )


def _add_stored_counts(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored counts to each window in ``counts`` and return the updated totals."""
    totals = (
        (counts[name] + F.coalesce(stored[name], F.lit(0))).alias(name)
        for name in _COUNT_COLUMNS
    )
    merged = counts.join(stored, list(_WINDOW_KEY), "left").select(
        *_WINDOW_KEY, *totals
    )
    return merged.withColumns(
        {
            "fail_rate": fail_rate(),
            "hour_start_us": floor_to("window_start_us", HOUR_US),
        }
    )

"""Plans that ingest, validate, replay and backfill a recorded trace."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.analytics.tasks import sample_tasks
from faultlens.batch.backfill import SHARD_METRICS, backfill_metrics, merge_shards
from faultlens.batch.cleanse import CLEAN_EVENTS, REJECTED_EVENTS, cleanse
from faultlens.batch.trace import export_event_log, ingest_shards, replay_trace
from faultlens.operators import metrics
from faultlens.operators.events import (
    audit_mandatory_fields,
    with_event_classification,
    with_ingest_time,
    with_event_time,
)
from faultlens.operators.retime import ReplayPacing, with_event_delays
from faultlens.schemas import TASK_KEY
from faultlens.session import create_scratch_folder
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.files import Folder
from faultlens.sources.restore import restore_trace_files
from faultlens.sources.shards import scan_trace
from faultlens.sources.tables import read_table

REPLAY_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)


def _read_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_events")


def trace_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shards 160 to 164 into six typed tables and report null counts for every field."""
    trace_dir = create_scratch_folder(spark, "trace")
    restore_trace_files(read_table(spark, data_dir, "trace_lines"), trace_dir)
    return ingest_shards(spark, trace_dir, create_scratch_folder(spark, "typed-trace"))


def trace_scan_task_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all compressed ``task_usage`` shards into typed columns."""
    trace_dir = create_scratch_folder(spark, "trace")
    table_name = "task_usage"
    Folder(spark, f"{trace_dir}/{table_name}").create_if_absent()
    lines = read_table(spark, data_dir, "trace_lines")
    restore_trace_files(
        lines.filter(F.substring_index("file_path", "/", 1) == table_name), trace_dir
    )
    return scan_trace(spark, trace_dir, table_name).drop("seq")


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each task event with its event type name and a failure flag."""
    return with_event_classification(
        _read_task_events(spark, data_dir).select(
            "seq", "job_id", "machine_id", "event_type"
        )
    )


def mandatory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mandatory fields missing from each task event."""
    return audit_mandatory_fields(
        _read_task_events(spark, data_dir), "task_events"
    ).select("seq", "missing_fields", "is_complete")


def stamp_ingest_time(
    spark: SparkSession, data_dir: str, now: datetime | None = REPLAY_ORIGIN
) -> DataFrame:
    """Replace each task event's recorded timestamp with the ingestion time ``now``."""
    return with_ingest_time(_read_task_events(spark, data_dir).drop("shard_no"), now)


def event_gaps_and_delays(
    spark: SparkSession, data_dir: str, rate: float = 0.01
) -> DataFrame:
    """Compute the gap to the next event in file order and the corresponding replay delay at ``rate``."""
    return with_event_delays(
        _read_task_events(spark, data_dir).select("seq", "time_us"), ReplayPacing(rate)
    )


def trace_replay_to_log(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = REPLAY_ORIGIN,
    rate: float = 1.0,
) -> DataFrame:
    """Replay the trace to an event log starting at ``origin`` and return the events with their new timestamps."""
    replay = replay_trace(
        _read_task_events(spark, data_dir),
        origin,
        rate,
        create_scratch_folder(spark, "log"),
    )
    return replay.events.select("seq", "time_ms", *TASK_KEY, "machine_id", "event_type")


def event_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trace as an event log with its original timestamps and return the log lines."""
    scratch_dir = create_scratch_folder(spark, "export")
    return export_event_log(
        _read_task_events(spark, data_dir),
        f"{scratch_dir}/log",
        f"{scratch_dir}/rejects",
    )


def replay_task_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of tasks with their full event histories to reduce replay cost."""
    return sample_tasks(_read_task_events(spark, data_dir)).select(
        "seq", "time_us", *TASK_KEY, "machine_id", "event_type"
    )


def failure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main job's failure metric documents for the full trace without storing them."""
    return metrics.compute_failure_metrics(
        with_event_time(_read_task_events(spark, data_dir), "time_us", "us")
    )


def trace_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the main job's failure metrics for the full trace and return the stored documents."""
    table = MetricsTable(spark, create_scratch_folder(spark, "metrics"))
    backfill_metrics(_read_task_events(spark, data_dir), "us", table)
    return table.documents()


def trace_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each shard's windowed counts into a table and return its rows."""
    table = SHARD_METRICS.at(spark, create_scratch_folder(spark, "shard-metrics"))
    merge_shards(_read_task_events(spark, data_dir), table)
    return table.read().drop("hour_start_us")


def trace_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate task events, forward-fill nulls and quarantine invalid rows, then store and return the clean rows."""
    scratch_dir = create_scratch_folder(spark, "cleanse")
    clean_table = CLEAN_EVENTS.at(spark, f"{scratch_dir}/clean")
    cleanse(
        _read_task_events(spark, data_dir),
        clean_table,
        REJECTED_EVENTS.at(spark, f"{scratch_dir}/quarantine"),
    )
    return clean_table.read().drop(
        "missing_info", "disk_space_request", "different_machines_restriction"
    )

"""Run the streaming jobs to completion over archived messages and log lines."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.batch.trace import replay_trace
from faultlens.functions.clock import EPOCH, HOUR_US, floor_to
from faultlens.operators.lines import decode_payload, parse_messages
from faultlens.plans.trace import REPLAY_ORIGIN
from faultlens.schemas import WIRE_LAYOUT, names
from faultlens.session import create_scratch_folder
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.files import Folder
from faultlens.sources.restore import deliver_in_batches, restore_log_files
from faultlens.sources.tables import read_table, table_path
from faultlens.sources.topic import FolderTopic, Topic, open_topic
from faultlens.streaming import (
    bursts,
    heavy_hitters,
    landing,
    metrics,
    scoring,
    silence,
    tasks,
)
from faultlens.streaming.end_to_end import catch_up
from faultlens.streaming.producer import publish_log
from faultlens.streaming.runner import AVAILABLE_NOW
from faultlens.streaming.stamping import publish_stamped

PRODUCER_START = datetime(2024, 3, 11, 2, tzinfo=UTC)

_MIXED_DELIVERIES = 3
_REHEARSAL_BATCHES = 3


def _create_stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    """Return target and checkpoint paths in a new scratch folder."""
    folder = create_scratch_folder(spark, job)
    return f"{folder}/target", f"{folder}/checkpoint"


def _open_archived_topic(spark: SparkSession, data_dir: str) -> Topic:
    """Open the archived messages as a topic without copying them."""
    archive = Folder(spark, table_path(data_dir, "topic_messages"))
    if not archive.exists():
        raise FileNotFoundError(archive.path)
    return FolderTopic(archive.path)


def _replay_hourly_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[Topic, datetime]]:
    """Append messages to a topic one arrival hour at a time, yielding the topic and hour after each batch."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    arrival_hour = floor_to(F.unix_micros("broker_ts"), HOUR_US)
    for hour_us in deliver_in_batches(
        read_table(spark, data_dir, "topic_messages"), arrival_hour, topic.path
    ):
        yield topic, EPOCH + timedelta(microseconds=hour_us)


def _replay_unordered_batches(spark: SparkSession, data_dir: str) -> Iterator[Topic]:
    """Append messages to a topic in batches that each span the full time range, yielding the topic after each."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    batch_key = F.pmod("msg_offset", F.lit(_MIXED_DELIVERIES))
    for _ in deliver_in_batches(
        read_table(spark, data_dir, "topic_messages"), batch_key, topic.path
    ):
        yield topic


def _prepare_log_folder(spark: SparkSession, data_dir: str) -> str:
    folder = f"{create_scratch_folder(spark, 'log')}/files"
    restore_log_files(read_table(spark, data_dir, "log_lines"), folder)
    return folder


def stream_failure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and rates per machine, job and sliding window over the whole topic."""
    target, checkpoint = _create_stream_paths(spark, "metrics")
    table = MetricsTable(spark, target)
    metrics.run_metrics_job(
        spark, _open_archived_topic(spark, data_dir), table, checkpoint, AVAILABLE_NOW
    )
    return table.documents()


def stream_metrics_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the metrics job from its checkpoint for each hourly batch, so late events miss closed windows."""
    target, checkpoint = _create_stream_paths(spark, "metrics")
    for topic, _ in _replay_hourly_batches(spark, data_dir):
        metrics.run_metrics_job(
            spark, topic, MetricsTable(spark, target), checkpoint, AVAILABLE_NOW
        )
    return MetricsTable(spark, target).documents()


def stream_metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of updated totals for the groups that changed in each hourly batch."""
    target, checkpoint = _create_stream_paths(spark, "change-feed")
    for topic, _ in _replay_hourly_batches(spark, data_dir):
        metrics.run_change_feed(spark, topic, target, checkpoint, AVAILABLE_NOW)
    return metrics.CHANGE_FEED.read(spark, target).drop("window_date")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return finalized windows, each with the arrival hour of the batch that closed it."""
    target, checkpoint = _create_stream_paths(spark, "closed-windows")
    for topic, arrival_hour in _replay_hourly_batches(spark, data_dir):
        metrics.run_window_archive(
            spark, topic, target, checkpoint, AVAILABLE_NOW, now=arrival_hour
        )
    return metrics.CLOSED_WINDOWS.read(spark, target).drop("window_date")


def stream_dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure metrics after deduplicating resent messages."""
    target, checkpoint = _create_stream_paths(spark, "deduplicated-metrics")
    metrics.run_deduplicated_metrics(
        spark, _open_archived_topic(spark, data_dir), target, checkpoint, AVAILABLE_NOW
    )
    return metrics.DEDUPLICATED_METRICS.read(spark, target).drop("hour_no")


def stream_platform_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming failure rates per window and hardware platform."""
    target, checkpoint = _create_stream_paths(spark, "platform-metrics")
    read_inventory = partial(read_table, spark, data_dir, "machine_events")
    metrics.run_platform_metrics(
        spark,
        _open_archived_topic(spark, data_dir),
        read_inventory,
        target,
        checkpoint,
        AVAILABLE_NOW,
    )
    return metrics.PLATFORM_METRICS.read(spark, target).drop("hour_no")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's failures into bursts separated by gaps of more than two minutes."""
    target, checkpoint = _create_stream_paths(spark, "bursts")
    for topic in _replay_unordered_batches(spark, data_dir):
        bursts.run_burst_detection(spark, topic, target, checkpoint, AVAILABLE_NOW)
    return bursts.read_bursts(spark, target)


def stream_early_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that failed on a machine within a minute of being scheduled on it."""
    target, checkpoint = _create_stream_paths(spark, "early-failures")
    tasks.run_early_failure_alerts(
        spark, _open_archived_topic(spark, data_dir), target, checkpoint, AVAILABLE_NOW
    )
    return tasks.EARLY_FAILURES.read(spark, target)


def stream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and failure count for each task."""
    target, checkpoint = _create_stream_paths(spark, "task-status")
    for topic in _replay_unordered_batches(spark, data_dir):
        tasks.run_task_status(spark, topic, target, checkpoint, AVAILABLE_NOW)
    return tasks.TASK_STATUS.read(spark, target)


def approx_top_failing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with at least 1% of all failures, using a fixed-size heavy-hitters sketch."""
    target, checkpoint = _create_stream_paths(spark, "failure-summary")
    for topic in _replay_unordered_batches(spark, data_dir):
        heavy_hitters.run_failure_summary(
            spark, topic, target, checkpoint, AVAILABLE_NOW
        )
    return heavy_hitters.read_top_jobs(spark, target)


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as typed events and return the quarantined messages with their rejection reasons."""
    target, checkpoint = _create_stream_paths(spark, "landing")
    quarantine = f"{target}/quarantine"
    landing.run_landing(
        spark,
        _open_archived_topic(spark, data_dir),
        f"{target}/events",
        quarantine,
        checkpoint,
        AVAILABLE_NOW,
    )
    return landing.QUARANTINE.read(spark, quarantine)


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message arrivals per five-second interval, with a running total."""
    target, checkpoint = _create_stream_paths(spark, "arrivals")
    landing.run_arrival_counter(
        spark, _open_archived_topic(spark, data_dir), target, checkpoint, AVAILABLE_NOW
    )
    return landing.read_arrivals(spark, target)


def log_tail_publish(
    spark: SparkSession, data_dir: str, start_time: datetime = PRODUCER_START
) -> DataFrame:
    """Publish the lines of the log files closed after ``start_time``, and return the topic's messages."""
    target, checkpoint = _create_stream_paths(spark, "producer")
    topic = open_topic(target)
    publish_log(
        spark,
        _prepare_log_folder(spark, data_dir),
        topic,
        checkpoint,
        AVAILABLE_NOW,
        start_time,
    )
    byte_count = F.octet_length("payload").cast("bigint")
    return topic.read(spark).select(
        decode_payload().alias("message_text"), byte_count.alias("byte_count")
    )


def log_to_machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log files through the topic and metrics table, and return a failure summary per machine."""
    target, checkpoints = _create_stream_paths(spark, "end-to-end")
    topic = open_topic(f"{target}/topics")
    summary_df = catch_up(
        spark,
        _prepare_log_folder(spark, data_dir),
        topic,
        f"{target}/metrics",
        checkpoints,
    )
    return summary_df.select("machine_id", "doc_count", "avg_fail_rate", "total_fails")


def trace_replay_metrics(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = REPLAY_ORIGIN,
    rate: float = 1_000.0,
) -> DataFrame:
    """Simulate the live pipeline by replaying a recorded trace through the log and topic into the metrics table.

    At the default ``rate``, short gaps between events keep their recorded length. The metrics job consumes the topic
    in several bounded micro-batches, as it would when processing a backlog.
    """
    target, checkpoints = _create_stream_paths(spark, "rehearsal")
    replay_trace(
        read_table(spark, data_dir, "task_events"), origin, rate, f"{target}/log"
    )
    files_per_batch = (
        1 + len(Folder(spark, f"{target}/log").names()) // _REHEARSAL_BATCHES
    )
    topic = open_topic(f"{target}/topics?maxFilesPerTrigger={files_per_batch}")
    catch_up(spark, f"{target}/log", topic, f"{target}/metrics", checkpoints)
    return MetricsTable(spark, f"{target}/metrics").documents()


def stamped_trace_publish(
    spark: SparkSession, data_dir: str, origin: datetime = REPLAY_ORIGIN
) -> DataFrame:
    """Timestamp each trace shard with its ingest time, log and publish it, and return the topic's events.

    For deterministic results, the clock is fixed at ``origin`` plus ``shard_no`` seconds.
    """
    target, checkpoints = _create_stream_paths(spark, "stamping")
    input_dir = f"{target}/trace"
    topic = open_topic(f"{target}/topics")
    for shard_no in deliver_in_batches(
        read_table(spark, data_dir, "task_events"), F.col("shard_no"), input_dir
    ):
        now = origin + timedelta(seconds=shard_no)
        publish_stamped(
            spark,
            input_dir,
            f"{target}/log",
            topic,
            f"{target}/rejects",
            checkpoints,
            lambda now=now: now,
        )
    return parse_messages(topic.read(spark)).select(names(WIRE_LAYOUT))


def stream_silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for machines with no messages for over 30 minutes, including when their messages resumed."""
    target, checkpoint = _create_stream_paths(spark, "silence")
    for topic, _ in _replay_hourly_batches(spark, data_dir):
        silence.run_silence_alerts(spark, topic, target, checkpoint, AVAILABLE_NOW)
    return silence.SILENCE_ALERTS.read(spark, target)


def stream_placement_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model on the trace, score each placement as it arrives, and label it with its actual outcome."""
    target, checkpoint = _create_stream_paths(spark, "placement-risk")
    scoring.train_placement_model(
        read_table(spark, data_dir, "task_events"), f"{target}/model"
    )
    for topic, _ in _replay_hourly_batches(spark, data_dir):
        scoring.run_placement_scoring(
            spark,
            topic,
            f"{target}/model",
            f"{target}/scores",
            checkpoint,
            AVAILABLE_NOW,
        )
    return scoring.read_labelled_scores(
        spark, _open_archived_topic(spark, data_dir), f"{target}/scores"
    )

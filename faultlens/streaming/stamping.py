"""Replay a recorded trace into the streaming job, stamping each event with its ingestion time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from faultlens.operators.events import with_ingest_time
from faultlens.sinks.event_log import append_lines, encode_log_line, set_aside
from faultlens.sources.tables import stream_folder
from faultlens.sources.topic import Topic
from faultlens.streaming.producer import publish_log
from faultlens.streaming.runner import AVAILABLE_NOW, Batch, run_batches


@dataclass
class StampReport:
    """Counts of messages published (``sent``) and original events quarantined (``set_aside``) in one run."""

    sent: int = 0
    set_aside: int = 0


def publish_stamped(
    spark: SparkSession,
    task_events_path: str,
    log_folder: str,
    topic: Topic,
    rejects_folder: str,
    checkpoint_root: str,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StampReport:
    """Timestamp events from new Parquet files in ``task_events_path``, log them, and publish the new log lines.

    ``clock`` is called once per batch. A batch logged before a restart keeps its original timestamp. If an event's
    ``user_hash`` cannot be encoded in a log line, it is omitted and the original is quarantined in ``rejects_folder``.
    """
    report = StampReport()

    def log_batch(batch: Batch) -> bool:
        report.set_aside += set_aside(batch.rows, rejects_folder, batch.label)
        return append_lines(
            with_ingest_time(batch.rows, clock()).select(encode_log_line()),
            log_folder,
            batch.label,
        )

    run_batches(
        stream_folder(spark, task_events_path, "task_events"),
        log_batch,
        f"{checkpoint_root}/stamping",
        AVAILABLE_NOW,
    )
    report.sent = publish_log(
        spark, log_folder, topic, f"{checkpoint_root}/producer", AVAILABLE_NOW
    ).sent
    return report

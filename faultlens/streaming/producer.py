"""Producer job that publishes lines from a log directory to a topic."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import EPOCH, to_unix_micros
from faultlens.sources.event_log import stream_log
from faultlens.sources.files import Folder
from faultlens.sources.topic import Topic
from faultlens.streaming.runner import EVERY_SECOND, Batch, run_batches

log = logging.getLogger(__name__)


@dataclass
class DeliveryReport:
    """Message counts for one producer run. ``failed`` counts a message once per failed delivery attempt."""

    sent: int = 0
    failed: int = 0


def first_start_time(spark: SparkSession, checkpoint: str) -> datetime:
    """Return when the producer first ran with ``checkpoint``, recording the current time on first use.

    Pass this as ``start_time`` to tail a log without skipping files closed while the producer was down.
    """
    marker_dir = Folder(spark, checkpoint) / "first_start"
    if not marker_dir.names():
        marker_dir.touch(str(to_unix_micros(datetime.now(UTC))))
    return EPOCH + timedelta(microseconds=int(marker_dir.names()[0]))


def publish_log(
    spark: SparkSession,
    log_dir: str,
    topic: Topic,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    start_time: datetime | None = None,
    attempts: int = 3,
    max_files_per_batch: int | None = None,
) -> DeliveryReport:
    """Publish each log line as a keyless message, reading only files closed after ``start_time`` if it is set.

    Lines are trimmed but not parsed. Failed deliveries are logged and retried. After ``attempts`` failed tries
    of one batch the job fails, and a restart resumes from that batch.
    """
    if attempts < 1:
        raise ValueError("a batch needs at least one attempt")
    report = DeliveryReport()

    def publish_batch(batch: Batch) -> bool:
        for attempt in range(1, attempts + 1):
            observation = Observation()
            lines = batch.rows.observe(observation, F.count("*").alias("lines"))
            try:
                is_new = topic.publish(lines, batch.label, batch.number)
            except Exception as error:
                failed_count = batch.rows.count()
                report.failed += failed_count
                log.error(
                    "attempt %d to deliver %d messages failed: %s",
                    attempt,
                    failed_count,
                    error,
                )
                if attempt == attempts:
                    raise
            else:
                report.sent += observation.get["lines"] if is_new else 0
                return is_new

    try:
        run_batches(
            stream_log(spark, log_dir, start_time, max_files_per_batch),
            publish_batch,
            checkpoint,
            trigger,
        )
    finally:
        log.info("sent %d messages; %d deliveries failed", report.sent, report.failed)
    return report

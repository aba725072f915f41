"""Run streaming queries, report their progress, and write micro-batches exactly once."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from faultlens.functions.clock import SECOND_US, floor_to, to_unix_micros
from faultlens.operators.metrics import Windowing
from faultlens.session import is_local
from faultlens.sources.files import Folder

log = logging.getLogger(__name__)

EVERY_SECOND = "1 second"
# Trigger that processes all available data and then stops.
AVAILABLE_NOW = "available-now"

_REPORT_EVERY_S = 5
_MIN_CLUSTER_PARTITIONS = 200
_WINDOW_COUNTS = "events_by_window"
_MAX_SLIDES = 70_000
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STARTING = threading.Lock()


class Batch(NamedTuple):
    """A micro-batch. ``label`` is its idempotency key: stable across retries and unique across checkpoints."""

    rows: DataFrame
    label: str
    number: int


@dataclass
class RunReport:
    """Metrics for one run of a streaming job.

    ``late_events`` missed at least one of their windows and ``lost_events`` missed all; see ``count_by_window``.
    ``late_rows`` is Spark's count of rows dropped by the watermark, measured after partial aggregation.
    """

    batches: int = 0
    input_rows: int = 0
    late_events: int = 0
    lost_events: int = 0
    late_rows: int = 0
    state_rows: int = 0
    last_batch_no: int = -1
    watermark: datetime | None = None

    def update(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.batchId > self.last_batch_no
                and "addBatch" in progress.durationMs
            ):
                self.last_batch_no = progress.batchId
                self.batches += 1
                self.input_rows += progress.numInputRows
                self.late_rows += sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                self.state_rows = sum(
                    state.numRowsTotal for state in progress.stateOperators
                )
                self._count_late_events(progress)

    def _count_late_events(self, progress: StreamingQueryProgress) -> None:
        if "watermark" not in progress.eventTime:
            return
        # Spark filters late events using the previous batch's watermark.
        previous_watermark, self.watermark = self.watermark, datetime.fromisoformat(
            progress.eventTime["watermark"]
        )
        watermark_us = to_unix_micros(previous_watermark or self.watermark)
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            observed = (
                json.loads(progress.json).get("observedMetrics", {}).get(_WINDOW_COUNTS)
            )
            for group in observed["groups"] if observed else ():
                self.late_events += group["count"] * (group["item"] <= watermark_us)
                self.lost_events += group["count"] * (
                    group["item"] + observed["until_last_end_us"] <= watermark_us
                )


def count_by_window(events: DataFrame, windowing: Windowing) -> DataFrame:
    """Observe per-batch event counts by first window end, which ``RunReport`` uses to count late events.

    The counts are computed within the job's existing tasks. They are exact for up to 70,000 distinct slides per batch.
    """
    slide_us = windowing.slide_s * SECOND_US
    first_window_end = floor_to(F.unix_micros("event_ts"), slide_us) + slide_us
    window_counts = F.call_function(
        "approx_top_k", first_window_end, F.lit(_MAX_SLIDES), F.lit(_MAX_SLIDES)
    )
    last_window_offset = F.lit(windowing.size_s * SECOND_US - slide_us)
    return events.observe(
        _WINDOW_COUNTS,
        window_counts.alias("groups"),
        last_window_offset.alias("until_last_end_us"),
    )


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[Batch], bool],
    checkpoint: str,
    trigger: str,
    mode: str = "append",
) -> RunReport:
    """Call ``write_batch`` on each micro-batch. It must return False if it skips a retried batch without reading it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "batches cannot be told apart while PYSPARK_PIN_THREAD is false"
            )
        if not write_batch(Batch(batch_df, f"{query_id}-{batch_id}", batch_id)):
            # Spark only commits a batch's state when its rows are consumed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return run_queries(stream.sparkSession, {checkpoint: writer}, trigger)[0]


def run_upserts(
    changes: DataFrame,
    upsert: Callable[[DataFrame, str], bool],
    checkpoint: str,
    trigger: str,
) -> RunReport:
    """Run in update mode, calling ``upsert`` with the full aggregates of the groups changed by each micro-batch."""
    return run_batches(
        changes,
        lambda batch: upsert(batch.rows, batch.label),
        checkpoint,
        trigger,
        mode="update",
    )


def run_queries(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], trigger: str
) -> list[RunReport]:
    """Run one query per checkpoint concurrently until all terminate, one fails or the caller is interrupted.

    Logs cumulative metrics every five seconds and on exit, with a warning for any new late events.
    """
    trigger_args = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    runs: list[tuple[StreamingQuery, RunReport]] = []

    def report_progress(stage: str) -> None:
        for query, report in runs:
            late_before = report.late_events
            report.update(query)
            log.info(
                "%s: %d rows read %s, %d events late",
                query.id,
                report.input_rows,
                stage,
                report.late_events,
            )
            if report.late_events > late_before:
                log.warning(
                    "%s: %d late events missed closed windows",
                    query.id,
                    report.late_events - late_before,
                )

    try:
        for checkpoint, writer in writers.items():
            with _temporary_defaults(
                spark, _default_settings(spark, checkpoint, trigger)
            ):
                runs.append(
                    (
                        writer.option("checkpointLocation", checkpoint)
                        .trigger(**trigger_args)
                        .start(),
                        RunReport(),
                    )
                )
        # Poll every query on each iteration, without short-circuiting, so that any query failure is raised.
        while sum(
            not query.awaitTermination(_REPORT_EVERY_S / len(runs)) for query, _ in runs
        ):
            report_progress("so far")
    finally:
        for query, _ in runs:
            query.stop()
        report_progress("in all")
    return [report for _, report in runs]


def _default_settings(
    spark: SparkSession, checkpoint: str, trigger: str
) -> dict[str, str]:
    """Return the default Spark settings for a query. Explicit session settings take precedence."""
    checkpoint_dir = Folder(spark, checkpoint)
    is_available_now_restart = (
        trigger == AVAILABLE_NOW and (checkpoint_dir / "state").exists()
    )
    settings = {
        # RocksDB stores state on executor disks, so state can far exceed executor memory.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
        # Changelog checkpointing writes only each batch's changes. Disable it for repeated short runs, which end
        # before Spark takes a snapshot and would each have to replay the changelogs of all previous runs.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
            not is_available_now_restart
        ),
        # An isolated class loader would recompile the query's generated code on every restart.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Every state partition writes files in every batch, and the partition count is fixed on the first run.
    cores = spark.sparkContext.defaultParallelism
    settings["spark.sql.shuffle.partitions"] = str(
        cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    )
    if checkpoint_dir.is_local():
        # On local disk the default manager spawns several processes per rename, although renames are already atomic.
        manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
    return settings


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query retains the settings it started with."""
    with _STARTING:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""Tests for the streaming metrics job and its variants across micro-batches and restarts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.topic import open_topic
from faultlens.streaming import metrics
from faultlens.streaming.runner import AVAILABLE_NOW
from tests.crashes import crash_after_write
from tests.rows import START, START_MS, frame, send, values, wire_line

SCHEDULE, EVICT, FAIL, FINISH, KILL = range(1, 6)


def window_start_seconds():
    return F.unix_seconds(F.col("window_start").cast("timestamp")) - START_MS // 1_000


def totals(df) -> dict[int, tuple[int, int]]:
    """Return event and failure counts keyed by window start, in seconds from ``START``."""
    rows = values(df, window_start_seconds(), "total_events", "total_fail_count")
    assert len(rows) == len({second for second, *_ in rows})
    return {second: (events, failures) for second, events, failures in rows}


def test_late_events_update_only_open_windows(spark, topic, target, checkpoint):
    def process_events(*events):
        send(topic, *(wire_line(*event) for event in events))
        report = metrics.run_metrics_job(
            spark, topic, MetricsTable(spark, target), checkpoint, AVAILABLE_NOW
        )
        return report.input_rows, report.late_rows, report.state_rows

    assert process_events((10, FAIL), (20, SCHEDULE)) == (2, 0, 4)
    assert process_events((100, FINISH)) == (1, 0, 5)
    assert process_events((15, KILL), (300, SCHEDULE)) == (2, 2, 4)
    assert process_events((15, EVICT)) == (1, 4, 4)

    idle_report = metrics.run_metrics_job(
        spark, topic, MetricsTable(spark, target), checkpoint, AVAILABLE_NOW
    )
    assert idle_report.batches == 0
    assert totals(MetricsTable(spark, target).documents()) == {
        **{-90: (2, 1), -60: (2, 1), -30: (3, 2), 0: (4, 2)},
        **dict.fromkeys((30, 60, 90, 210, 240, 270, 300), (1, 0)),
    }


def test_retry_is_idempotent_and_dropped_event_does_not_advance_watermark(
    spark, topic, target, checkpoint
):
    def run_job():
        metrics.run_metrics_job(
            spark, topic, MetricsTable(spark, target), checkpoint, AVAILABLE_NOW
        )

    send(topic, wire_line(10, FAIL), wire_line(10**6, FAIL, machine=""))
    with crash_after_write():
        run_job()
    send(topic, wire_line(11, FINISH))
    run_job()
    assert totals(MetricsTable(spark, target).documents()) == dict.fromkeys(
        (-90, -60, -30, 0), (2, 1)
    )


@pytest.mark.parametrize(("max_ahead_s", "counted_job"), [(None, 1), (60, 2)])
def test_far_future_event_closes_earlier_windows_unless_filtered(
    spark, topic, target, checkpoint, max_ahead_s, counted_job
):
    table = MetricsTable(spark, target)
    for line in (wire_line(10**6, FAIL, job=1), wire_line(60, FAIL, job=2)):
        send(topic, line)
        metrics.run_metrics_job(
            spark, topic, table, checkpoint, AVAILABLE_NOW, max_ahead_s=max_ahead_s
        )
    assert values(table.documents(), "job_id") == [(counted_job,)] * 4


def test_default_trigger_keeps_processing_new_messages(spark, topic, checkpoint):
    observed = []

    class RecordingSink:
        def upsert(self, documents, label):
            observed.extend({total for total, _ in totals(documents).values()})
            if observed == [1]:
                observed.append("sent another")
                send(topic, wire_line(11, FAIL))
            if observed[-1:] == [2]:
                raise RuntimeError("seen enough")
            return True

    send(topic, wire_line(10, FAIL))
    with pytest.raises(StreamingQueryException, match="seen enough"):
        metrics.run_metrics_job(spark, topic, RecordingSink(), checkpoint)
    assert observed == [1, "sent another", 2]
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_retry_does_not_duplicate_change_feed_rows(
    spark, topic, target, checkpoint
):
    send(topic, wire_line(10, FAIL))
    with crash_after_write():
        metrics.run_change_feed(spark, topic, target, checkpoint, AVAILABLE_NOW)
    metrics.run_change_feed(spark, topic, target, checkpoint, AVAILABLE_NOW)
    assert totals(metrics.CHANGE_FEED.read(spark, target)) == dict.fromkeys(
        (-90, -60, -30, 0), (1, 1)
    )


def test_window_is_archived_once_when_it_closes(spark, topic, target, checkpoint):
    for hour, second in enumerate((10, 60, 90)):
        send(topic, wire_line(second, FAIL))
        metrics.run_window_archive(
            spark,
            topic,
            target,
            checkpoint,
            AVAILABLE_NOW,
            now=START + timedelta(hours=hour),
        )
    archived = values(spark.read.parquet(target), window_start_seconds(), "closed_hour")
    assert archived == [
        (-90, START + timedelta(hours=1)),
        (-60, START + timedelta(hours=2)),
    ]


def test_deduplicates_messages_across_restarts(spark, topic, target, checkpoint):
    line = wire_line(10, FAIL)
    for lines in ([line] * 500, [line, line.replace(",7,", ",7.0,")]):
        send(topic, *lines)
        metrics.run_deduplicated_metrics(
            spark, topic, target, checkpoint, AVAILABLE_NOW
        )
    assert totals(metrics.DEDUPLICATED_METRICS.read(spark, target)) == dict.fromkeys(
        (-90, -60, -30, 0), (2, 2)
    )


def test_platform_metrics_resume_above_broadcast_threshold(
    spark, spark_at_scale, topic, target, checkpoint
):
    for session in (spark, spark_at_scale):
        inventory = partial(
            frame,
            session,
            "machine_events",
            [{"time_us": 0, "machine_id": 7, "platform_id": "p"}],
        )
        send(topic, wire_line(10, FAIL), wire_line(10, FINISH, machine=8))
        metrics.run_platform_metrics(
            session, topic, inventory, target, checkpoint, AVAILABLE_NOW
        )
    rates = values(
        metrics.PLATFORM_METRICS.read(spark, target),
        "platform_id",
        "total_events",
        "fail_rate",
    )
    assert rates == [(None, 2, 0.0)] * 4 + [("p", 2, 1.0)] * 4


def test_report_counts_individual_late_events(spark, topic, target, checkpoint):
    for seconds in ([300], [10] * 1_000 + [269] * 7 + [270] * 3):
        send(topic, *(wire_line(second, FAIL) for second in seconds))
        report = metrics.run_metrics_job(
            spark, topic, MetricsTable(spark, target), checkpoint, AVAILABLE_NOW
        )
    assert (report.late_events, report.lost_events) == (1_007, 1_000)


def test_deduplicated_metrics_count_new_events_regardless_of_lateness(
    spark, topic, target, checkpoint
):
    def run_job():
        metrics.run_deduplicated_metrics(
            spark, topic, target, checkpoint, AVAILABLE_NOW
        )

    send(topic, wire_line(10, FAIL), wire_line(400 * 86_400, FAIL, job=2))
    run_job()
    send(topic, wire_line(10, FAIL), wire_line(11, FINISH))
    with crash_after_write():
        run_job()
    run_job()
    job_metrics = metrics.DEDUPLICATED_METRICS.read(spark, target).filter(
        "job_id = 100"
    )
    assert totals(job_metrics) == dict.fromkeys((-90, -60, -30, 0), (2, 1))


def test_running_job_refreshes_machine_inventory(spark, tmp_path, target, checkpoint):
    topic = open_topic(f"{tmp_path}?maxFilesPerTrigger=1")
    records = (
        {"time_us": 0, "machine_id": machine, "platform_id": "p"} for machine in (6, 7)
    )
    inventories = (frame(spark, "machine_events", [record]) for record in records)
    for _ in range(2):
        send(topic, wire_line(10, FAIL))
    metrics.run_platform_metrics(
        spark,
        topic,
        inventories.__next__,
        target,
        checkpoint,
        AVAILABLE_NOW,
        refresh_s=0.001,
    )
    rates = values(
        metrics.PLATFORM_METRICS.read(spark, target), "platform_id", "total_events"
    )
    assert rates == [(None, 1)] * 4 + [("p", 1)] * 4

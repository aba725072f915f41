"""The further streaming jobs keep their results right across batches, restarts and retries."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from faultlens.functions.events import FAIL, KILL, SCHEDULE, SUBMIT
from faultlens.sinks.metrics_store import METRIC_WRITES_SPEC
from faultlens.sinks.table import Table
from faultlens.sources.tables import stream_folder
from faultlens.sources.topic import open_topic
from faultlens.streaming import (
    bursts,
    documents,
    heavy_hitters,
    landing,
    runner,
    silence,
    tasks,
)
from faultlens.streaming.runner import AVAILABLE_NOW
from tests.crashes import crash_after_write
from tests.rows import START, add_file, document_write, send, values, wire_line


def at(second: float):
    return START + timedelta(seconds=second)


def test_every_message_lands_or_is_quarantined_exactly_once(
    spark, topic, target, checkpoint
):
    events = f"{target}/events"
    quarantine = f"{target}/quarantine"
    # The broken messages are made up for this test.
    first = [wire_line(0, 99), None, "", "junk"]
    second = [
        wire_line(86_400, FAIL),
        wire_line(0, FAIL, job=""),
        wire_line(0, FAIL, machine=""),
    ]
    for lines in (first, second):
        send(topic, *lines)
        landing.run_landing(spark, topic, events, quarantine, checkpoint, AVAILABLE_NOW)

    landed = values(spark.read.parquet(events), "event_date", "event_type")
    assert landed == [(at(0).date(), 99), (at(86_400).date(), FAIL)]
    reasons = [reason for (reason,) in values(spark.read.parquet(quarantine), "reason")]
    assert reasons == ["empty", "empty", "no_job", "no_machine", "no_time"]


def test_arrivals_add_up_across_a_retry_and_the_total_is_reported(
    spark, topic, target, checkpoint, caplog
):
    send(topic, "a", None)
    with crash_after_write():
        landing.run_arrival_counter(spark, topic, target, checkpoint, AVAILABLE_NOW)
    send(topic, "")
    with caplog.at_level(logging.INFO, "faultlens"):
        landing.run_arrival_counter(spark, topic, target, checkpoint, AVAILABLE_NOW)
    assert "3 rows read in all" in caplog.text
    assert values(landing.read_arrivals(spark, target)) == [(START, 3, 3)]


def test_a_backlog_can_be_worked_off_in_bounded_batches(
    spark, tmp_path, target, checkpoint
):
    topic = open_topic(f"{tmp_path}?maxFilesPerTrigger=2")
    for _ in range(3):
        send(topic, "a")
    report = landing.run_arrival_counter(
        spark, topic, target, checkpoint, AVAILABLE_NOW
    )
    assert (report.batches, report.input_rows) == (2, 3)


def test_a_late_failure_joins_two_bursts_and_an_earlier_one_moves_the_start(
    spark, topic, target, checkpoint
):
    def run():
        bursts.run_burst_detection(spark, topic, target, checkpoint, AVAILABLE_NOW)

    seconds = (-500, 0, 240, 360.001)
    send(
        topic,
        *(wire_line(second, FAIL) for second in seconds),
        wire_line(0, KILL, machine=8),
    )
    run()
    send(
        topic,
        wire_line(120, KILL, job=2),
        wire_line(-60, FAIL),
        wire_line(300, SCHEDULE),
    )
    with crash_after_write():
        run()
    run()
    assert values(bursts.read_bursts(spark, target)) == [
        (7, at(-500), at(-500), 1, 1),
        (7, at(-60), at(240), 4, 2),
        (7, at(360.001), at(360.001), 1, 1),
        (8, at(0), at(0), 1, 1),
    ]


def test_early_failures_match_across_restarts_whichever_event_comes_first(
    spark, topic, target, checkpoint
):
    first = [wire_line(59, SCHEDULE, task=1), wire_line(30, FAIL, task=2)]
    first += [
        wire_line(400 * 86_400, kind, task=10 + kind) for kind in (SCHEDULE, FAIL)
    ]
    failures = [
        wire_line(second, FAIL, task=1) for second in (58.999, 59, 119, 119, 119.001)
    ]
    for lines in (
        first,
        [
            *first,
            *failures,
            wire_line(0, SCHEDULE, task=2),
            wire_line(60, FAIL, machine=8, task=1),
        ],
    ):
        send(topic, *lines)
        tasks.run_early_failure_alerts(spark, topic, target, checkpoint, AVAILABLE_NOW)
    alerts = tasks.EARLY_FAILURES.read(spark, target)
    assert values(alerts, "task_index", "ran_ms") == [(1, 0), (1, 60_000), (2, 30_000)]


def test_an_older_event_adds_a_failure_but_leaves_the_status(
    spark, topic, target, checkpoint
):
    send(topic, wire_line(9_000, FAIL), wire_line(9_000, SUBMIT, machine=""))
    with crash_after_write():
        tasks.run_task_status(spark, topic, target, checkpoint, AVAILABLE_NOW)
    send(topic, wire_line(0, KILL))
    tasks.run_task_status(spark, topic, target, checkpoint, AVAILABLE_NOW)
    assert values(tasks.TASK_STATUS.read(spark, target)) == [
        (100, 0, at(9_000), SUBMIT, None, 2, at(9_000))
    ]


def test_a_small_summary_still_finds_the_heavy_jobs(spark, topic, target, checkpoint):
    counters = 20
    batches = (
        [1] * 90 + [2] * 5 + list(range(100, 200)),
        [2] * 60 + list(range(150, 295)),
    )

    def run():
        heavy_hitters.run_failure_summary(
            spark, topic, target, checkpoint, AVAILABLE_NOW, counters
        )

    send(
        topic,
        *(wire_line(0, FAIL, job=job) for job in batches[0]),
        wire_line(0, SCHEDULE, job=1),
    )
    with crash_after_write(method="replace"):
        run()
    send(topic, *(wire_line(0, FAIL, job=job) for job in batches[1]))
    run()

    truth = Counter(batches[0] + batches[1])
    summary = heavy_hitters.FAILURE_SUMMARY.read(spark, target)
    assert summary.count() <= counters + 1
    found = values(
        heavy_hitters.read_top_jobs(spark, target, share=0.15, counters=counters)
    )
    assert [(job, total) for job, _, total in found] == [(1, 400), (2, 400)]
    assert all(
        0 <= truth[job] - estimate <= total / counters for job, estimate, total in found
    )
    with pytest.raises(ValueError, match="cannot find"):
        heavy_hitters.read_top_jobs(spark, target, share=0.01, counters=counters)


def test_the_greatest_write_wins_whenever_it_arrives(
    spark, tmp_path, target, checkpoint
):
    def run():
        writes = stream_folder(spark, str(tmp_path / "inbox"), "metric_writes")
        documents.run_document_sink(writes, target, checkpoint, AVAILABLE_NOW)

    add_file(tmp_path / "inbox", "metric_writes", [document_write(5, events=2)])
    with crash_after_write():
        run()
    add_file(
        tmp_path / "inbox",
        "metric_writes",
        [document_write(3, events=9), document_write(1, index="other")],
    )
    run()
    assert values(
        METRIC_WRITES_SPEC.read(spark, target), "write_id", "total_events"
    ) == [(1, 4), (5, 2)]


@pytest.mark.parametrize("nth", [1, 2], ids=["between its two writes", "after both"])
def test_a_job_summary_takes_back_replaced_writes_even_if_it_crashes(
    spark, tmp_path, target, checkpoint, nth
):
    def run():
        writes = stream_folder(spark, str(tmp_path / "inbox"), "metric_writes")
        documents.run_job_summary(writes, target, checkpoint, AVAILABLE_NOW)

    add_file(
        tmp_path / "inbox",
        "metric_writes",
        [document_write(10 + job, job=job) for job in (1, 2, 3)],
    )
    run()
    lower = document_write(20, job=1, events=2, failures=(0, 0, 0))
    outdated = document_write(0, job=2, events=99)
    add_file(
        tmp_path / "inbox",
        "metric_writes",
        [lower, outdated, document_write(21, machine=8, job=1)],
    )
    with crash_after_write(nth):
        run()
    run()

    summary = documents.JOB_SUMMARY.at(spark, target)
    assert values(summary.read()) == [
        (1, 2, 1, 6, 1, 1 / 6),
        (2, 1, 1, 4, 1, 0.25),
        (3, 1, 1, 4, 1, 0.25),
    ]
    assert summary.history().filter("job_id = 3").count() == 1


def test_the_count_so_far_is_reported_while_the_job_runs(
    spark, tmp_path, target, checkpoint, caplog, monkeypatch
):
    monkeypatch.setattr(runner, "_REPORT_EVERY_S", 0.02)
    topic = open_topic(f"{tmp_path}?maxFilesPerTrigger=1")
    for _ in range(3):
        send(topic, "a", "b")
    with caplog.at_level(logging.INFO, "faultlens"):
        landing.run_arrival_counter(spark, topic, target, checkpoint, AVAILABLE_NOW)
    for report in (" 2 rows read so far", " 4 rows read so far", " 6 rows read in all"):
        assert report in caplog.text


def test_a_lagging_partition_closes_its_alert_and_invents_no_silence(
    spark, topic, target, checkpoint
):
    def deliver(*heard):
        messages = (
            {"broker_ts": at(60 * minute), "payload": wire_line(0, FAIL, machine)}
            for minute, machine in heard
        )
        add_file(topic.path, "topic_messages", messages)
        silence.run_silence_alerts(spark, topic, target, checkpoint, AVAILABLE_NOW)
        return values(
            silence.SILENCE_ALERTS.read(spark, target),
            "machine_id",
            F.isnull("heard_again_ts"),
        )

    assert deliver((0, 1), (0, 2), (20, 2), (40, 2)) == [(1, True)]
    assert deliver((29, 1), (5, 2)) == [(1, False)]
    assert deliver((50, 1), (50, 2)) == [(1, False)]


def test_a_silence_is_raised_once_even_while_its_machine_is_absent_and_closed_later(
    spark, topic, target, checkpoint
):
    def deliver(*heard):
        messages = (
            {"broker_ts": at(60 * minute), "payload": wire_line(0, FAIL, machine)}
            for minute, machine in heard
        )
        add_file(topic.path, "topic_messages", messages)

    def run():
        silence.run_silence_alerts(spark, topic, target, checkpoint, AVAILABLE_NOW)

    deliver((0, 1), (0, 2), (30, 2), (31, ""))
    with crash_after_write():
        run()
    deliver((70, 1), (70, 3), (100, ""))
    run()
    alerts = values(silence.SILENCE_ALERTS.read(spark, target))
    assert alerts == [(1, at(0), at(4_200), at(0)), (2, at(1_800), None, at(3_600))]


def test_a_batch_reads_nothing_of_earlier_days(
    spark, tmp_path, topic, target, checkpoint, monkeypatch
):
    def run_day(day: int):
        send(
            topic, wire_line(day * 86_400, SCHEDULE), wire_line(day * 86_400 + 1, FAIL)
        )
        add_file(
            tmp_path / "inbox", "metric_writes", [document_write(day, at(day * 86_400))]
        )
        writes = stream_folder(spark, str(tmp_path / "inbox"), "metric_writes")
        documents.run_job_summary(
            writes, f"{target}/summary", f"{checkpoint}/summary", AVAILABLE_NOW
        )
        for job in (bursts.run_burst_detection, tasks.run_early_failure_alerts):
            job(
                spark,
                topic,
                f"{target}/{job.__name__}",
                f"{checkpoint}/{job.__name__}",
                AVAILABLE_NOW,
            )

    def scan_and_note(table, parts, scan=Table._scan):
        parts = list(parts)
        hours.update(part.folder.partition("hour_no=")[2] for part in parts)
        return scan(table, parts)

    run_day(0)
    hours = set()
    monkeypatch.setattr(Table, "_scan", scan_and_note)
    run_day(1)
    assert hours == {"", str(int(at(86_400).timestamp()) // 3_600)}

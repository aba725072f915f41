"""Tests for publishing log files to the topic. All log lines are synthetic."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from faultlens.operators.lines import decode_payload
from faultlens.sources.files import Folder
from faultlens.sources.topic import FolderTopic
from faultlens.streaming.producer import DeliveryReport, first_start_time, publish_log
from faultlens.streaming.runner import AVAILABLE_NOW
from faultlens.streaming.stamping import StampReport, publish_stamped
from tests.crashes import crash_after_write
from tests.rows import START, START_MS, add_file, values


class FlakyTopic:
    def __init__(self, topic: FolderTopic, refusals: int):
        self.topic, self.refusals = topic, refusals

    def publish(self, *args) -> bool:
        self.refusals -= 1
        if self.refusals >= 0:
            raise ConnectionError("broker unreachable")
        return self.topic.publish(*args)


@pytest.fixture
def log(tmp_path) -> str:
    (tmp_path / "log").mkdir()
    return str(tmp_path / "log")


def write_closed_log_file(log_dir: str, offset_s: int, text: str) -> None:
    path = Path(log_dir) / f"{offset_s}.log"
    path.write_bytes(text.encode())
    os.utime(path, ((START + timedelta(seconds=offset_s)).timestamp(),) * 2)


def sent(spark, topic) -> list[str]:
    return [text for (text,) in values(topic.read(spark), decode_payload())]


def test_logs_closed_after_start_time_are_published_once_across_restarts(
    spark, log, topic, checkpoint
):
    def run():
        return publish_log(
            spark, log, topic, checkpoint, AVAILABLE_NOW, start_time=START
        ).sent

    write_closed_log_file(log, 0, "there at the start\n")
    write_closed_log_file(log, 1, " a\r\n\n\xa0a\t\n")
    assert run() == 3
    write_closed_log_file(log, 2, "zoë")
    assert (run(), run()) == (1, 0)
    assert sent(spark, topic) == ["", "a", "a", "zoë"]
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 4
    )


def test_batch_delivered_before_crash_is_not_republished(spark, log, topic, checkpoint):
    write_closed_log_file(log, 1, "a\nb\n")
    with crash_after_write(owner=FolderTopic, method="publish"):
        publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW, attempts=1)
    publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW)
    assert sent(spark, topic) == ["a", "b"]


def test_failed_deliveries_are_reported_and_retried(
    spark, log, topic, checkpoint, caplog
):
    write_closed_log_file(log, 1, "a\nb\n")
    flaky_topic = FlakyTopic(topic, refusals=3)
    with pytest.raises(StreamingQueryException, match="broker unreachable"):
        publish_log(spark, log, flaky_topic, checkpoint, AVAILABLE_NOW, attempts=2)
    assert "attempt 2 to deliver 2 messages failed" in caplog.text

    assert publish_log(
        spark, log, flaky_topic, checkpoint, AVAILABLE_NOW
    ) == DeliveryReport(sent=2, failed=2)
    assert sent(spark, topic) == ["a", "b"]


def test_producer_tolerates_missing_log_directory(spark, tmp_path, topic, checkpoint):
    assert (
        publish_log(spark, str(tmp_path / "later"), topic, checkpoint, AVAILABLE_NOW)
        == DeliveryReport()
    )


def test_first_start_time_is_persisted(spark, checkpoint):
    assert (
        START
        < first_start_time(spark, checkpoint)
        == first_start_time(spark, checkpoint)
    )


def test_late_files_are_published_regardless_of_age(spark, log, topic, checkpoint):
    for offset_s, line in ((400 * 86_400, "new"), (392 * 86_400, "old"), (1, "older")):
        write_closed_log_file(log, offset_s, line)
        publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW)
    assert sent(spark, topic) == ["new", "old", "older"]


def test_close_time_in_path_overrides_file_mtime(spark, log, topic, checkpoint):
    for offset_us in (0, 1):
        (folder := Path(log, f"closed_us={START_MS * 1_000 + offset_us}")).mkdir()
        (folder / "written-just-now.log").write_text(str(offset_us))
    publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW, start_time=START)
    assert sent(spark, topic) == ["1"]


def test_partially_published_batch_resumes_without_duplicates(
    spark, log, topic, checkpoint
):
    for offset_s, line in enumerate("abc"):
        write_closed_log_file(log, offset_s, line)
    with crash_after_write(owner=Folder, method="move_to"):
        publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW, attempts=1)
    assert sent(spark, topic) == ["a"]
    publish_log(spark, log, topic, checkpoint, AVAILABLE_NOW)
    assert sent(spark, topic) == ["a", "b", "c"]


def test_stamped_events_keep_original_timestamp_across_restart(
    spark, tmp_path, log, topic, target, checkpoint
):
    def run(offset_s: int) -> StampReport:
        now = START + timedelta(seconds=offset_s)
        return publish_stamped(
            spark, str(tmp_path / "trace"), log, topic, target, checkpoint, lambda: now
        )

    add_file(tmp_path / "trace", "task_events", [{"job_id": 1, "user_hash": "a,b"}])
    with crash_after_write(2, owner=Folder, method="move_to"):
        run(0)
    add_file(tmp_path / "trace", "task_events", [{"job_id": 2, "user_hash": "c"}])
    assert run(5) == StampReport(sent=2, set_aside=1)
    assert sent(spark, topic) == [
        f"{START_MS},,1,,,,,,,,,,",
        f"{START_MS + 5_000},,2,,,,c,,,,,,",
    ]
    assert values(spark.read.parquet(target), "user_hash") == [("a,b",)]

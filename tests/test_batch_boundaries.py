"""Test that streaming results on edge-case data do not depend on batch boundaries, restarting after each batch."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from faultlens.plans import live_sql, store_sql
from faultlens.sinks import table as table_module
from faultlens.sources.restore import deliver_in_batches
from faultlens.sources.tables import read_table, stream_folder
from faultlens.streaming import bursts, documents, landing, metrics, tasks
from faultlens.streaming.runner import AVAILABLE_NOW
from tests.compare import assert_same_rows, run_sql
from tests.rows import add_file

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(table_module, "_BATCHES_PER_COMPACTION", 2)


def deliver_table_batches(
    spark, data_dir: str, table_name: str, source_dir: str
) -> Iterator[int]:
    """Deliver the table in hash-partitioned batches with out-of-order event times, followed by an empty file."""
    df = read_table(spark, data_dir, table_name)
    yield from deliver_in_batches(
        df, F.pmod(F.hash(*df.columns), F.lit(NUM_BATCHES)), source_dir
    )
    add_file(source_dir, table_name, [])
    yield NUM_BATCHES


@pytest.mark.parametrize(
    ("run", "read", "sql"),
    [
        (
            bursts.run_burst_detection,
            bursts.read_bursts,
            live_sql.STREAM_FAILURE_BURSTS,
        ),
        (
            tasks.run_early_failure_alerts,
            tasks.EARLY_FAILURES.read,
            live_sql.STREAM_EARLY_FAILURES,
        ),
        (landing.run_arrival_counter, landing.read_arrivals, live_sql.INGEST_COUNTERS),
        (
            metrics.run_deduplicated_metrics,
            metrics.DEDUPLICATED_METRICS.read,
            live_sql.STREAM_DEDUP_METRICS,
        ),
    ],
    ids=["bursts", "early failures", "arrivals", "deduplicated metrics"],
)
def test_topic_jobs_match_reference_sql_across_restarts(
    spark, odd_data, topic, target, checkpoint, run, read, sql
):
    for _ in deliver_table_batches(spark, odd_data, "topic_messages", topic.path):
        run(spark, topic, target, checkpoint, AVAILABLE_NOW)
    assert_same_rows(
        read(spark, target).drop("hour_no").toArrow(), run_sql(sql, odd_data)
    )


def test_job_summary_matches_reference_sql_across_restarts(
    spark, odd_data, tmp_path, target, checkpoint
):
    source_dir = str(tmp_path / "inbox")
    for _ in deliver_table_batches(spark, odd_data, "metric_writes", source_dir):
        documents.run_job_summary(
            stream_folder(spark, source_dir, "metric_writes"),
            target,
            checkpoint,
            AVAILABLE_NOW,
        )
    summary = documents.JOB_SUMMARY.read(spark, target)
    assert_same_rows(summary.toArrow(), run_sql(store_sql.STREAM_JOB_SUMMARY, odd_data))

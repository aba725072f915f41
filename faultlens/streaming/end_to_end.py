"""End-to-end pipeline: from log files, through the topic and metrics table, to a per-machine summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics.dashboard import machine_summary
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.topic import Topic
from faultlens.streaming.metrics import run_metrics_job
from faultlens.streaming.producer import publish_log
from faultlens.streaming.runner import AVAILABLE_NOW


def catch_up(
    spark: SparkSession,
    log_dir: str,
    topic: Topic,
    metrics_root: str,
    checkpoint_root: str,
) -> DataFrame:
    """Publish new log files, aggregate new messages into metrics, and summarize the stored metrics by machine.

    Each stage has its own checkpoint, so it resumes on restart regardless of the other stage's progress.
    """
    metrics_table = MetricsTable(spark, metrics_root)
    publish_log(spark, log_dir, topic, f"{checkpoint_root}/producer", AVAILABLE_NOW)
    run_metrics_job(
        spark, topic, metrics_table, f"{checkpoint_root}/metrics", AVAILABLE_NOW
    )
    return machine_summary(metrics_table.documents())

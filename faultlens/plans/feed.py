"""Data quality, latency and windowing analyses of the topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics import feed
from faultlens.operators.lines import parse_messages
from faultlens.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def parse_wire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed task event. Malformed fields become null, and no messages are dropped."""
    return parse_messages(_read_messages(spark, data_dir)).drop("broker_ts", "payload")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that the watermark drops from some or all of their windows, assuming hourly batches."""
    return feed.late_events(_read_messages(spark, data_dir))


def fast_clock_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines with clock skew: event times later than arrival times, which advance the watermark early."""
    return feed.detect_clock_skew(_read_messages(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and failures each candidate watermark delay would drop, assuming one batch per second."""
    return feed.compare_watermark_delays(_read_messages(spark, data_dir))


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare document counts and failure rate variability across window sizes."""
    return feed.compare_window_sizes(_read_messages(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of ingest lag (event time to arrival) per topic partition and hour."""
    return feed.compute_ingest_lag(_read_messages(spark, data_dir))


def log_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the topic, counting undelivered lines and surplus messages per minute."""
    return feed.reconcile(
        read_table(spark, data_dir, "log_lines"), _read_messages(spark, data_dir)
    )

"""Queries for failure correlation and root cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics import evictions, incidents, root_causes
from faultlens.schemas import TRACE_LAYOUTS
from faultlens.sources.tables import read_table


def eviction_preemptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each evicted task to the higher-priority task that preempted it."""
    return evictions.find_preemptors(read_table(spark, data_dir, "task_events"))


def eviction_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each eviction back to the root eviction of its cascade."""
    return evictions.find_eviction_cascades(read_table(spark, data_dir, "task_events"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated failures linked by machine or job into incidents."""
    return incidents.find_failure_incidents(read_table(spark, data_dir, "task_events"))


def failure_spike_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all likely root causes of each cluster-wide spike in the failure rate."""
    return root_causes.find_root_causes(
        **{name: read_table(spark, data_dir, name) for name in TRACE_LAYOUTS}
    )

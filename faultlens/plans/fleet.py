"""Machine-level failure analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics import (
    attributes,
    capacity,
    constraints,
    cordons,
    machines,
    usage,
)
from faultlens.session import create_scratch_folder
from faultlens.sources.tables import read_table, read_tables


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, mean uptime and task failure count per machine."""
    return machines.compute_reliability(
        *read_tables(spark, data_dir, "machine_events", "task_events")
    )


def failure_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per hardware platform, using each machine's platform as of the event time."""
    return machines.compute_fail_rate_by_platform(
        *read_tables(spark, data_dir, "task_events", "machine_events")
    )


def machine_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine removal's downtime, plus the failures and affected jobs in the following minute."""
    return machines.compute_removal_impact(
        *read_tables(spark, data_dir, "machine_events", "task_events")
    )


def correlated_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistically significant clusters of machine removals seconds apart, and count subsequent failures."""
    return machines.find_correlated_outages(
        *read_tables(spark, data_dir, "machine_events", "task_events")
    )


def machine_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute periods in which a machine's failure count spikes above its previous-hour baseline."""
    return machines.detect_failure_spikes(read_table(spark, data_dir, "task_events"))


def machine_peak_commitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent tasks and peak requested CPU per machine."""
    return machines.compute_peak_allocation(
        *read_tables(spark, data_dir, "task_events", "machine_events")
    )


def machine_load_and_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each machine's measured load with its failure rate per five-minute period."""
    return usage.join_load_and_failures(
        *read_tables(spark, data_dir, "task_usage", "task_events")
    )


def machine_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of machine attribute values with their validity intervals (SCD Type 2)."""
    history_table = attributes.ATTRIBUTE_HISTORY.at(
        spark, create_scratch_folder(spark, "attribute-history")
    )
    history_table.replace(
        attributes.attribute_history(read_table(spark, data_dir, "machine_attributes"))
    )
    return history_table.read()


def failure_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per machine attribute value, using the value as of the event time."""
    return attributes.compute_fail_rate_by_attribute(
        *read_tables(spark, data_dir, "task_events", "machine_attributes")
    )


def constraint_eligible_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's failures and the machines that satisfy its constraints."""
    tables = read_tables(
        spark, data_dir, "task_constraints", "machine_attributes", "task_events"
    )
    return constraints.eligible_machines(*tables)


def cluster_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory capacity, requests and usage, plus pending tasks and evictions, per five-minute period."""
    return capacity.compute_utilization(
        *read_tables(spark, data_dir, "machine_events", "task_events", "task_usage")
    )


def machine_cordon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs that would have been blocked by a 30-minute machine cordon after five failures in two minutes."""
    return cordons.backtest_cordons(read_table(spark, data_dir, "task_events"))

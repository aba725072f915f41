"""Failure metrics by job, user and scheduling setting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import (
    KILL,
    SUBMIT,
    counts_by_failure_type,
    fail_rate,
    failure_totals,
    is_failure,
    sum_columns,
)
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.operators.ordered import with_ordered_scans, sum_before
from faultlens.schemas import MACHINE_JOB_KEY, TASK_KEY
from faultlens.session import materialize


def compute_job_totals(task_events: DataFrame) -> DataFrame:
    """Compute ``total_events`` and ``total_fail_count`` per job, counting only events that have a machine ID."""
    return drop_null_keys(task_events).groupBy("job_id").agg(*failure_totals())


def summarize_job_outcomes(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Return the owner, submit time, latest state and task failure counts for every job in either table."""
    is_valid_event = F.isnotnull("time_us") & F.col("event_type").between(SUBMIT, KILL)
    latest_event = F.max(
        F.when(is_valid_event, F.struct(*EVENT_ORDER, "event_type", "user_hash"))
    )
    job_states = drop_null_keys(job_events, ["job_id"]).groupBy("job_id")
    job_states = job_states.agg(
        latest_event["user_hash"].alias("user_hash"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias(
            "submit_us"
        ),
        latest_event["event_type"].alias("last_type"),
    )

    task_totals = drop_null_keys(task_events, ["job_id"]).groupBy(*TASK_KEY)
    task_totals = task_totals.agg(
        F.bool_or(is_failure()).alias("failed"),
        F.count("machine_id").alias("total_events"),
        F.count_if(is_failure() & F.isnotnull("machine_id")).alias("total_fail_count"),
    )
    job_totals = task_totals.groupBy("job_id").agg(
        F.count("task_index").alias("task_count"),
        F.count_if(F.col("failed") & F.isnotnull("task_index")).alias("failed_tasks"),
        *sum_columns("total_events", "total_fail_count"),
    )
    return (
        job_states.join(job_totals, "job_id", "full")
        .fillna(0, job_totals.columns[1:])
        .withColumn("fail_rate", fail_rate())
    )


def build_failure_cube(task_events: DataFrame) -> DataFrame:
    """Cube failures by priority and scheduling class. ``grouped_by`` distinguishes subtotals from null values."""
    grouping_level = F.lit(["both", "priority", "scheduling_class", "none"])[
        F.grouping_id()
    ].alias("grouped_by")
    count_cols = ["total_events", "fail_count", "evict_count", "kill_count"]
    base_counts = (
        drop_null_keys(task_events)
        .groupBy("priority", "scheduling_class")
        .agg(*counts_by_failure_type())
    )
    cube = base_counts.cube("priority", "scheduling_class").agg(
        grouping_level, *sum_columns(*count_cols)
    )
    rate = fail_rate(F.col("fail_count") + F.col("evict_count") + F.col("kill_count"))
    return cube.select(
        "grouped_by",
        "priority",
        "scheduling_class",
        *count_cols,
        rate.alias("fail_rate"),
    )


def rank_users_by_failures(task_events: DataFrame) -> DataFrame:
    """Rank all users by descending failure count, with the cumulative share of failures at each rank."""
    events_by_user = drop_null_keys(
        task_events, [*MACHINE_JOB_KEY, "user_hash"]
    ).groupBy("user_hash")
    user_totals = materialize(
        events_by_user.agg(
            F.count_distinct("job_id").alias("job_count"), *failure_totals()
        )
    )
    fail_count = F.col("total_fail_count")
    ranked = with_ordered_scans(
        user_totals.withColumn("most_first", -fail_count),
        [],
        ["most_first", "user_hash"],
        users_ahead=sum_before(F.lit(1)),
        failures_ahead=sum_before(fail_count),
    )
    return ranked.select(
        "user_hash",
        (F.col("users_ahead") + 1).alias("rank_no"),
        "job_count",
        "total_events",
        fail_count,
        fail_rate().alias("fail_rate"),
        F.try_divide(
            F.col("failures_ahead") + fail_count,
            user_totals.agg(F.sum(fail_count)).scalar(),
        ).alias("cumulative_share"),
    )


def compute_recurring_job_regressions(
    job_events: DataFrame, task_events: DataFrame, baseline_runs: int = 5
) -> DataFrame:
    """Compare the failure rate of each run of a recurring job with that of its previous ``baseline_runs`` runs.

    The baseline is the difference of two running totals, so a job with many runs can still be split across partitions.
    """
    name_col = "logical_job_name"
    submissions = drop_null_keys(job_events, ["job_id", "time_us", name_col]).filter(
        F.col("event_type") == SUBMIT
    )
    first_submit = F.min(F.struct(*EVENT_ORDER, name_col))
    jobs = submissions.groupBy("job_id").agg(
        first_submit[name_col].alias(name_col),
        first_submit["time_us"].alias("submit_us"),
    )
    runs = materialize(jobs.join(compute_job_totals(task_events), "job_id"))

    running_totals = with_ordered_scans(
        runs,
        [name_col],
        ["submit_us", "job_id"],
        run_no=sum_before(F.lit(1)),
        events_before=sum_before("total_events"),
        failures_before=sum_before("total_fail_count"),
    )
    lagged_totals = running_totals.select(
        name_col,
        (F.col("run_no") + baseline_runs).alias("run_no"),
        F.col("events_before").alias("old_events"),
        F.col("failures_before").alias("old_failures"),
    )
    joined = running_totals.join(lagged_totals, [name_col, "run_no"], "left").fillna(
        0, ["old_events", "old_failures"]
    )
    baseline_rate = F.try_divide(
        F.col("failures_before") - F.col("old_failures"),
        F.col("events_before") - F.col("old_events"),
    )
    return joined.select(
        *runs.columns,
        fail_rate().alias("fail_rate"),
        baseline_rate.alias("baseline_rate"),
        F.try_divide(fail_rate(), baseline_rate).alias("rate_ratio"),
    )

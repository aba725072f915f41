"""Plans that analyze failures by task, job and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics import jobs, patterns, reach, tasks, usage
from faultlens.session import create_scratch_folder
from faultlens.sources.tables import read_table, read_tables


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task attempt with its machine, duration and outcome."""
    return tasks.attempts(read_table(spark, data_dir, "task_events"))


def task_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state transition and flag whether it is valid in a complete task history."""
    return tasks.count_transitions(read_table(spark, data_dir, "task_events"))


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with three or more consecutive failures and count the machines involved."""
    return tasks.find_crash_loops(read_table(spark, data_dir, "task_events"))


def reschedule_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how quickly tasks are rescheduled after an eviction, failure or kill."""
    return tasks.compute_reschedule_delays(read_table(spark, data_dir, "task_events"))


def task_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per priority, queue wait times and the number of tasks that fail while queued."""
    return tasks.compute_queue_waits(read_table(spark, data_dir, "task_events"))


def retry_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare task completions lost against runtime saved for each candidate retry limit."""
    return tasks.compare_retry_limits(read_table(spark, data_dir, "task_events"))


def attempt_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per scheduling class, the probability that a task runs a given number of minutes without failing."""
    return tasks.compute_survival_curve(read_table(spark, data_dir, "task_events"))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate task runtime quantiles by scheduling class and outcome."""
    return tasks.estimate_runtime_quantiles(read_table(spark, data_dir, "task_events"))


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's owner, latest state and task failures."""
    return jobs.summarize_job_outcomes(
        *read_tables(spark, data_dir, "job_events", "task_events")
    )


def failure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by priority and scheduling class, including all subtotals."""
    return jobs.build_failure_cube(read_table(spark, data_dir, "task_events"))


def user_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by failure count and include the cumulative share of all failures."""
    return jobs.rank_users_by_failures(read_table(spark, data_dir, "task_events"))


def recurring_job_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the failure rate of each run of a recurring job with its five previous runs."""
    return jobs.compute_recurring_job_regressions(
        *read_tables(spark, data_dir, "job_events", "task_events")
    )


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of user, machine and settings with frequent failures and an elevated failure rate."""
    return patterns.mine_failure_patterns(read_table(spark, data_dir, "task_events"))


def wasted_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU time and memory time each job consumed, by attempt outcome."""
    return usage.compute_wasted_resources(
        *read_tables(spark, data_dir, "task_events", "task_usage")
    )


def memory_pressure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempt outcomes by the ratio of used to requested memory."""
    return usage.compute_memory_pressure(
        *read_tables(spark, data_dir, "task_events", "task_usage")
    )


def approx_failure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly distinct counts of tasks, jobs and machines with failures from stored sketches."""
    sketch_table = reach.REACH_SKETCHES.at(spark, create_scratch_folder(spark, "reach"))
    sketch_table.replace(
        reach.build_hourly_sketches(read_table(spark, data_dir, "task_events"))
    )
    return reach.estimate_failure_reach(sketch_table.read())

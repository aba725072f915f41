"""Task lifecycle analytics: attempts, retries, crash loops and survival. All functions take ``task_events``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, SECOND_US
from faultlens.functions.events import (
    EVICT,
    FAIL,
    FINISH,
    KILL,
    SCHEDULE,
    SUBMIT,
    is_failure,
    sum_columns,
)
from faultlens.functions.percentiles import estimate_percentiles
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER, TaskHistories
from faultlens.operators.ordered import (
    first_after,
    with_ordered_scans,
    last_before,
    sum_after,
    sum_before,
)
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize

# Valid next states for each state, assuming a complete event history.
VALID_TRANSITIONS = {
    SUBMIT: (SCHEDULE, FAIL, KILL),
    SCHEDULE: (EVICT, FAIL, FINISH, KILL),
    EVICT: (SUBMIT,),
    FAIL: (SUBMIT,),
    FINISH: (SUBMIT,),
    KILL: (SUBMIT,),
}

_SAMPLE_BUCKETS = 1_000_000


def attempts(task_events: DataFrame) -> DataFrame:
    """Return each task attempt, numbered from 1, with its machine and, if it has ended, its duration and outcome."""
    prior_attempt_count = sum_before((F.col("event_type") == SCHEDULE).cast("int"))
    task_attempts = TaskHistories(task_events).attempts(earlier=prior_attempt_count)
    return task_attempts.select(
        F.col("seq").alias("start_seq"),
        *TASK_KEY,
        (F.col("earlier") + 1).alias("attempt_no"),
        "machine_id",
        F.col("time_us").alias("start_us"),
        "end_us",
        "duration_us",
        "outcome",
    )


def transitions(task_events: DataFrame) -> DataFrame:
    """Return each task's state transitions as ``from_type`` and ``to_type``."""
    steps = (
        TaskHistories(task_events, first_type=SUBMIT)
        .steps()
        .filter(F.isnotnull("next_type"))
    )
    return steps.select(
        *TASK_KEY,
        F.col("event_type").alias("from_type"),
        F.col("next_type").alias("to_type"),
    )


def count_transitions(task_events: DataFrame) -> DataFrame:
    """Count occurrences of each state transition. Invalid transitions indicate missing or duplicate events."""
    per_task = (
        transitions(task_events).groupBy(*TASK_KEY, "from_type", "to_type").count()
    )
    counts = per_task.groupBy("from_type", "to_type").agg(
        F.sum("count").alias("transitions"), F.count("*").alias("task_count")
    )
    valid_next_states = F.array(
        *(F.lit(list(VALID_TRANSITIONS[state])) for state in range(KILL + 1))
    )[F.col("from_type")]
    return counts.select(
        "*",
        (
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type"))
        ).alias("share"),
        F.array_contains(valid_next_states, F.col("to_type")).alias("is_legal"),
    )


def find_crash_loops(task_events: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find sequences of consecutive task attempts that end in FAIL, with the distinct machine count for each."""
    histories = TaskHistories(task_events)
    is_crash = F.col("outcome") == FAIL
    # Crashes in one loop share the same preceding non-FAIL attempt, which serves as the grouping key.
    task_attempts = histories.tasks.annotate(
        histories.ended_attempts(),
        last_break=last_before(F.when(~is_crash, F.col("seq"))),
    )
    loops = task_attempts.filter(is_crash).groupBy(*TASK_KEY, "last_break")
    return (
        loops.agg(
            F.min(F.struct(*EVENT_ORDER))["seq"].alias("first_seq"),
            F.min("time_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            F.count("*").alias("attempts"),
            F.count_distinct("machine_id").alias("machine_count"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .select(
            "first_seq", *TASK_KEY, "start_us", "end_us", "attempts", "machine_count"
        )
    )


def compute_reschedule_delays(task_events: DataFrame) -> DataFrame:
    """Compute reschedule counts and exact p50 and p95 delays per failure type and priority.

    Percentiles come from a cumulative histogram because Spark's exact percentile buffers a whole group in one task.
    """
    group_cols = ["event_type", "priority"]
    is_rescheduled = F.col("next_type") == SCHEDULE
    delay = F.when(is_rescheduled, F.col("next_us") - F.col("time_us")).alias(
        "delay_us"
    )
    failures = (
        TaskHistories(task_events)
        .steps(next_place=first_after(F.struct("machine_id")))
        .filter(is_failure())
    )
    histogram = failures.groupBy(*group_cols, delay).agg(
        F.count("*").alias("failures"),
        F.count_if(is_rescheduled).alias("rescheduled"),
        F.count_if(
            is_rescheduled & (F.col("machine_id") == F.col("next_place.machine_id"))
        ).alias("same_machine"),
    )
    cumulative = with_ordered_scans(
        materialize(histogram),
        group_cols,
        ["delay_us"],
        faster=sum_before("rescheduled"),
        slower=sum_after("rescheduled"),
    )

    def percentile(percent: int) -> Column:
        cumulative_count = F.col("faster") + F.col("rescheduled")
        reaches_percentile = 100 * cumulative_count >= percent * (
            cumulative_count + F.col("slower")
        )
        return F.min(F.when(reaches_percentile, F.col("delay_us"))).alias(
            f"p{percent}_delay_us"
        )

    return cumulative.groupBy(*group_cols).agg(
        *sum_columns("failures", "rescheduled", "same_machine"),
        percentile(50),
        percentile(95),
    )


def compute_queue_waits(task_events: DataFrame) -> DataFrame:
    """Compute queue wait times and counts of failures before scheduling, per priority.

    ``failed_waiting`` failures have no machine ID, so the windowed metrics exclude them. A failure that has one
    implies a missing SCHEDULE event and counts as ``failed_on_machine``.
    """
    is_scheduled = F.col("next_type") == SCHEDULE
    wait_us = F.when(is_scheduled, F.col("next_us") - F.col("time_us"))
    steps = TaskHistories(task_events, first_type=SUBMIT).steps(
        next_has_machine=first_after(F.isnotnull("machine_id"))
    )
    submissions = steps.filter(F.col("event_type") == SUBMIT)
    return submissions.groupBy("priority").agg(
        F.count("*").alias("submissions"),
        F.count_if(is_scheduled).alias("placed"),
        F.count_if(is_failure("next_type") & ~F.col("next_has_machine")).alias(
            "failed_waiting"
        ),
        F.count_if(is_failure("next_type") & F.col("next_has_machine")).alias(
            "failed_on_machine"
        ),
        F.avg(wait_us).alias("mean_wait_us"),
        F.max(wait_us).alias("max_wait_us"),
    )


def compare_retry_limits(task_events: DataFrame) -> DataFrame:
    """Summarize attempt outcomes by ``earlier_failures``, and the effect of stopping retries at each count.

    Stopping at a given count would lose the finishes, and save the failed runtime, of that row and all later rows.
    """
    is_finished = F.col("outcome") == FINISH
    task_attempts = TaskHistories(task_events).ended_attempts(
        earlier_failures=sum_before(is_failure().cast("int"))
    )
    counts = task_attempts.groupBy("earlier_failures").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_finished).alias("finishes"),
        F.sum(
            F.when(is_finished, 0.0).otherwise(F.col("duration_us") / SECOND_US)
        ).alias("failed_seconds"),
    )
    suffix_sums = {
        "later_finishes": sum_after("finishes"),
        "later_seconds": sum_after("failed_seconds"),
    }
    return with_ordered_scans(
        materialize(counts), [], ["earlier_failures"], **suffix_sums
    ).select(
        "earlier_failures",
        "attempts",
        (F.col("finishes") / F.col("attempts")).alias("finish_rate"),
        (F.col("finishes") + F.col("later_finishes")).alias("finishes_lost"),
        (F.col("failed_seconds") + F.col("later_seconds")).alias("seconds_saved"),
    )


def compute_survival_curve(task_events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of attempts per scheduling class, by minute of runtime.

    Attempts that finish, restart or outlast the trace are censored. The windows process one row per minute of runtime.
    """
    trace_end_us = task_events.agg(F.max("time_us")).scalar()
    run_minutes = F.floor(
        (F.coalesce("next_us", trace_end_us) - F.col("time_us")) / MINUTE_US
    ).alias("run_minutes")
    task_attempts = drop_null_keys(
        TaskHistories(task_events).attempts(), ["scheduling_class"]
    )
    duration_counts = task_attempts.groupBy("scheduling_class", run_minutes).agg(
        F.count("*").alias("stopped"),
        F.count_if(is_failure("outcome")).alias("failures"),
    )
    class_window = Window.partitionBy("scheduling_class")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("stopped").over(class_window.orderBy(F.desc("run_minutes")))
    )
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        class_window.orderBy("run_minutes")
    )
    return risk_table.select(
        "scheduling_class",
        "run_minutes",
        "at_risk",
        "failures",
        survival.alias("survival"),
    )


def estimate_runtime_quantiles(task_events: DataFrame) -> DataFrame:
    """Estimate attempt duration percentiles per outcome and scheduling class."""
    grouped_attempts = (
        TaskHistories(task_events)
        .ended_attempts()
        .groupBy("outcome", "scheduling_class")
    )
    return grouped_attempts.agg(
        F.count("*").alias("attempts"),
        *estimate_percentiles("duration_us", [50, 90, 99], "us"),
    )


def sample_tasks(task_events: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return all events for a ``fraction`` of tasks, sampled deterministically by hashing the task key."""
    bucket = F.pmod(F.xxhash64(*TASK_KEY), F.lit(_SAMPLE_BUCKETS))
    return drop_null_keys(task_events, TASK_KEY).filter(
        bucket < fraction * _SAMPLE_BUCKETS
    )

"""Predict the failure risk of task attempts and jobs, using only information available at their start time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import (
    FAILURE_TYPES,
    SUBMIT,
    is_terminal_event,
    is_failure,
)
from faultlens.models.fitting import (
    fit_logistic,
    log_odds,
    smoothed_mean,
    with_outcome_history,
)
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER, TaskHistories
from faultlens.operators.ordered import first_after, with_ordered_scans, last_before
from faultlens.schemas import MACHINE_JOB_KEY, TASK_KEY
from faultlens.session import materialize

_PRIOR_FAILURE_RATE = 0.5
_PRIOR_WEIGHT = 4.0


def predict_attempt_risk(task_events: DataFrame, cutoff_us: int) -> DataFrame:
    """Return the ``failed`` label and predicted ``risk`` of each ended attempt started at or after ``cutoff_us``.

    A logistic regression is trained on attempts that ended before the cutoff. Its features are the scheduling
    settings, the outcome of the task's previous attempt, and the historical failure rates of the job and machine.
    """
    attempts = TaskHistories(task_events).ended_attempts(
        previous=last_before(F.struct("time_us", "event_type"))
    )
    labeled_attempts = attempts.select(
        *EVENT_ORDER,
        *TASK_KEY,
        "machine_id",
        "priority",
        "scheduling_class",
        "cpu_request",
        "memory_request",
        F.when(
            F.col("previous.time_us") < F.col("time_us"), F.col("previous.event_type")
        ).alias("previous_type"),
        "end_us",
        is_failure("outcome").alias("failed"),
    )
    labeled_attempts = _with_failure_history(labeled_attempts, MACHINE_JOB_KEY)

    features = [
        *(
            log_odds(smoothed_mean(key, _PRIOR_FAILURE_RATE, _PRIOR_WEIGHT))
            for key in MACHINE_JOB_KEY
        ),
        *(F.col("previous_type") == code for code in FAILURE_TYPES),
        *map(F.col, ("priority", "scheduling_class", "cpu_request", "memory_request")),
    ]
    risk = fit_logistic(
        labeled_attempts.filter(F.col("end_us") < cutoff_us), F.col("failed"), features
    )
    holdout = labeled_attempts.filter(F.col("time_us") >= cutoff_us)
    return holdout.select(
        F.col("seq").alias("start_seq"), *TASK_KEY, "failed", risk.alias("risk")
    )


def predict_job_risk(job_events: DataFrame, cutoff_us: int) -> DataFrame:
    """Return the ``failed`` label and predicted ``risk`` of each ended job submitted at or after ``cutoff_us``.

    A logistic regression is trained on jobs that ended before the cutoff, using the historical failure rates of
    the user and program. An unseen program falls back to its user's rate, and an unseen user to a prior of 0.5.
    """
    jobs = _with_failure_history(
        _get_ended_jobs(job_events), ["user_hash", "logical_job_name"]
    )
    user_rate = smoothed_mean("user_hash", _PRIOR_FAILURE_RATE, _PRIOR_WEIGHT)
    program_rate = smoothed_mean("logical_job_name", user_rate, _PRIOR_WEIGHT)
    features = [log_odds(user_rate), log_odds(program_rate), F.col("scheduling_class")]
    risk = fit_logistic(
        jobs.filter(F.col("end_us") < cutoff_us), F.col("failed"), features
    )
    return jobs.filter(F.col("time_us") >= cutoff_us).select(
        "job_id", "failed", risk.alias("risk")
    )


def _with_failure_history(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add point-in-time failure history for each of ``keys``, from the rows that had ended by each row's start."""
    outcomes = materialize(outcomes)
    return materialize(
        with_outcome_history(
            outcomes, outcomes.withColumn("time_us", F.col("end_us")), keys, "failed"
        )
    )


def _get_ended_jobs(job_events: DataFrame) -> DataFrame:
    """Return each ended job's first submission, with ``end_us`` and ``failed`` from the next terminal event."""
    is_submit = F.col("event_type") == SUBMIT
    events = drop_null_keys(job_events, ["job_id", "time_us"]).filter(
        is_submit | is_terminal_event()
    )
    outcome = F.when(
        is_terminal_event(),
        F.struct(F.col("time_us").alias("end_us"), is_failure().alias("failed")),
    )
    submissions = with_ordered_scans(
        events, ["job_id"], EVENT_ORDER, ending=first_after(outcome)
    ).filter(is_submit)
    first_submission = F.min(
        F.struct(
            *EVENT_ORDER, "user_hash", "logical_job_name", "scheduling_class", "ending"
        )
    )
    jobs = (
        drop_null_keys(submissions, ["ending"])
        .groupBy("job_id")
        .agg(first_submission.alias("first"))
    )
    return jobs.select("job_id", "first.*", "first.ending.*").drop("ending")

"""Predict the peak memory of new tasks to flag undersized memory requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, floor_to
from faultlens.models.fitting import smoothed_mean, with_outcome_history
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize

_PRIOR_WEIGHT = 0.5
_PRIOR_SHARE = 0.5


def predict_peak_memory(
    task_events: DataFrame, task_usage: DataFrame, cutoff_us: int
) -> DataFrame:
    """Return requested, peak and predicted memory for tasks with usage data first seen at or after ``cutoff_us``.

    The prediction is the request times the typical peak-to-request ratio. The ratio is estimated from the running
    peaks of the job's earlier tasks, falling back to the user's tasks and then to all tasks before the cutoff.
    Those tasks may not have peaked yet, so it is calibrated by the median actual-to-estimated ratio before the cutoff.

    Ratios are averaged as ``peak / (peak + request)``, which is bounded by 1 even for faulty measurements.
    """
    usage = drop_null_keys(task_usage, [*TASK_KEY, "maximum_memory_usage"])
    peaks = usage.groupBy(*TASK_KEY).agg(
        F.max("maximum_memory_usage").alias("peak_memory"),
        F.max(
            F.when(F.col("end_time_us") < cutoff_us, F.col("maximum_memory_usage"))
        ).alias("peak_by_cutoff"),
    )
    tasks = materialize(_get_first_requests(task_events).join(peaks, list(TASK_KEY)))
    deltas = materialize(_compute_peak_increments(tasks, usage))
    is_new = F.col("time_us") >= cutoff_us
    train_df = deltas.filter(F.col("time_us") + MINUTE_US <= cutoff_us)
    share_sum, task_count = train_df.agg(
        F.zeroifnull(F.sum("rise")), F.count_if(~F.col("revises"))
    ).first()
    global_share = (share_sum + _PRIOR_SHARE) / (task_count + 1)

    enriched = materialize(
        with_outcome_history(
            tasks, deltas, ["user_hash", "job_id"], "rise", is_revision="revises"
        )
    )
    share = smoothed_mean(
        "job_id", smoothed_mean("user_hash", global_share, _PRIOR_WEIGHT), _PRIOR_WEIGHT
    )
    estimate = F.col("memory_request") * share / (1 - share)
    correction = (
        enriched.filter(~is_new)
        .agg(F.percentile_approx(F.try_divide("peak_by_cutoff", estimate), 0.5))
        .first()[0]
    )
    prediction = (estimate * (correction or 1.0)).alias("predicted_memory")
    return enriched.filter(is_new).select(
        *TASK_KEY, "memory_request", "peak_memory", prediction
    )


def _get_first_requests(task_events: DataFrame) -> DataFrame:
    requests = drop_null_keys(task_events, [*TASK_KEY, "time_us"]).filter(
        F.col("memory_request") > 0
    )
    first_request = F.min(F.struct(*EVENT_ORDER, "memory_request", "user_hash")).alias(
        "first"
    )
    return requests.groupBy(*TASK_KEY).agg(first_request).select(*TASK_KEY, "first.*")


def _compute_peak_increments(tasks: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute per-minute increases in each task's running maximum share. The window processes one row per minute.

    A measurement is only available once it has ended and its task has appeared, so it cannot leak into that task's
    own prediction.
    """
    joined = drop_null_keys(usage, ["end_time_us"]).join(tasks, list(TASK_KEY))
    minute = floor_to(F.greatest("time_us", "end_time_us"), MINUTE_US).alias("time_us")
    memory_used = F.col("maximum_memory_usage").cast("double")
    share = F.max(memory_used / (memory_used + F.col("memory_request"))).alias("share")
    history_window = (
        Window.partitionBy(*TASK_KEY)
        .orderBy("time_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shares = (
        joined.groupBy(*TASK_KEY, "user_hash", minute)
        .agg(share)
        .withColumn("earlier", F.max("share").over(history_window))
    )
    deltas = shares.withColumns(
        {
            "rise": F.col("share") - F.zeroifnull("earlier"),
            "revises": F.isnotnull("earlier"),
        }
    )
    return deltas.filter(~F.col("revises") | (F.col("rise") > 0))

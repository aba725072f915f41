"""Train and persist a failure model from a recorded trace, and use it to score streaming placements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US
from faultlens.functions.events import KILL, SCHEDULE, is_terminal_event, is_failure
from faultlens.models.fitting import (
    log_odds,
    predict_probability,
    fit_logistic_weights,
    smoothed_mean,
    with_outcome_history,
)
from faultlens.operators.lifecycle import TaskHistories
from faultlens.operators.lines import live_events
from faultlens.operators.ordered import first_after, with_ordered_scans
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.history import BY_HOUR, hour_no, hour_partition_filter
from faultlens.streaming.runner import EVERY_SECOND, Batch, RunReport, run_batches

PLACEMENT_MODEL = TableSpec("weights array<double>")
PLACEMENT_SCORES = TableSpec(
    "partition_id bigint, msg_offset bigint, job_id bigint, task_index bigint, machine_id bigint, risk double, "
    "hour_no bigint",
    partition_by=BY_HOUR,
    self_compacting=True,
)
# Attempt outcomes, partitioned by arrival hour. ``time_us`` is the later of event time and arrival time.
TERMINAL_EVENTS = TableSpec(
    "job_id bigint, task_key bigint, machine_id bigint, time_us bigint, failed boolean, hour_no bigint",
    partition_by=BY_HOUR,
    self_compacting=True,
)

_POSITION_COLUMNS = ["partition_id", "msg_offset"]
_HISTORY_KEYS = ["job_id", "task_key", "machine_id"]
_TASK_FEATURE_COLUMNS = ["priority", "scheduling_class"]
_PRIOR_WEIGHT = 4.0


def train_placement_model(task_events: DataFrame, path: str) -> None:
    """Fit a logistic model of placement failure and write it to the ``PLACEMENT_MODEL`` table at ``path``.

    Features are the task's priority and scheduling class, plus prior outcomes for the same job, task and machine.
    The model stores no IDs, so it can score jobs and machines that are absent from the training trace.
    """
    histories = TaskHistories(task_events)
    attempts = histories.ended_attempts().select(
        *_history_key_columns(), "time_us", *_TASK_FEATURE_COLUMNS, "outcome"
    )
    outcomes = histories.events.filter(is_terminal_event()).select(
        *_history_key_columns(), "time_us", is_failure().alias("failed")
    )
    examples = materialize(
        with_outcome_history(materialize(attempts), outcomes, _HISTORY_KEYS, "failed")
    )
    weights = fit_logistic_weights(examples, is_failure("outcome"), _feature_columns())
    spark = task_events.sparkSession
    PLACEMENT_MODEL.at(spark, path).replace(
        spark.range(1, numPartitions=1).select(F.lit(weights).alias("weights"))
    )


def run_placement_scoring(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    history_hours: int = 12,
) -> RunReport:
    """Append each placement's failure risk to a ``PLACEMENT_SCORES`` table exactly once. Scores are never updated.

    A score uses only outcomes that precede the placement in both event time and arrival time. The lookback window
    is ``history_hours``, which should roughly match the duration of the training trace.
    """
    model_row = PLACEMENT_MODEL.read(spark, model_path).first()
    if model_row is None:
        raise FileNotFoundError(f"no placement model at {model_path}")
    risk = predict_probability(model_row.weights, _feature_columns()).alias("risk")
    scores_table = PLACEMENT_SCORES.at(spark, target)
    outcomes_table = TERMINAL_EVENTS.at(spark, f"{target}/endings")
    event_us = F.unix_micros("event_ts")
    arrival_us = F.unix_micros("broker_ts")

    def score_batch(batch: Batch) -> bool:
        events = materialize(batch.rows)
        outcome_columns = (
            F.greatest(event_us, arrival_us).alias("time_us"),
            is_failure().alias("failed"),
            hour_no(arrival_us),
        )
        outcomes_table.append(
            events.filter(is_terminal_event()).select(*_HISTORY_KEYS, *outcome_columns),
            batch.label,
        )
        placements = events.filter(F.col("event_type") == SCHEDULE).withColumn(
            "time_us", F.least(event_us, arrival_us)
        )
        recent_outcomes = outcomes_table.read(
            partitions=hour_partition_filter(
                placements, arrival_us, history_hours * HOUR_US
            )
        )
        features = with_outcome_history(
            placements, recent_outcomes, _HISTORY_KEYS, "failed"
        )
        scores_table.append(
            features.select(
                *_POSITION_COLUMNS, *TASK_KEY, "machine_id", risk, hour_no(arrival_us)
            ),
            batch.label,
        )
        return True

    events = _parse_lifecycle_events(
        topic.stream(spark), "machine_id", *_TASK_FEATURE_COLUMNS
    )
    projected = events.select(
        *_POSITION_COLUMNS,
        *_history_key_columns(),
        "task_index",
        "event_type",
        "event_ts",
        "broker_ts",
        *_TASK_FEATURE_COLUMNS,
    )
    return run_batches(projected, score_batch, checkpoint, trigger)


def read_labelled_scores(spark: SparkSession, topic: Topic, target: str) -> DataFrame:
    """Return the stored scores with a ``failed`` label, which is null unless the task's next event is terminal."""
    events = materialize(
        _parse_lifecycle_events(topic.read(spark)).select(
            *_POSITION_COLUMNS, *TASK_KEY, "time_ms", "event_type"
        )
    )
    transitions = with_ordered_scans(
        events,
        TASK_KEY,
        ["time_ms", *_POSITION_COLUMNS],
        next_type=first_after("event_type"),
    )
    labels = transitions.filter(
        (F.col("event_type") == SCHEDULE) & is_terminal_event("next_type")
    )
    labels = labels.select(*_POSITION_COLUMNS, is_failure("next_type").alias("failed"))
    labelled = PLACEMENT_SCORES.read(spark, target).join(
        labels, _POSITION_COLUMNS, "left"
    )
    return labelled.select(
        *_POSITION_COLUMNS, *TASK_KEY, "machine_id", "failed", "risk"
    )


def _parse_lifecycle_events(messages: DataFrame, *fields: str) -> DataFrame:
    return live_events(messages, TASK_KEY, ["event_type", *fields]).filter(
        F.col("event_type").between(SCHEDULE, KILL)
    )


def _history_key_columns() -> list[Column | str]:
    return ["job_id", F.xxhash64(*TASK_KEY).alias("task_key"), "machine_id"]


def _feature_columns() -> list[Column]:
    job_rate = smoothed_mean("job_id", 0.5, _PRIOR_WEIGHT)
    task_rate = smoothed_mean("task_key", job_rate, _PRIOR_WEIGHT)
    return [
        *map(
            log_odds,
            (job_rate, task_rate, smoothed_mean("machine_id", 0.5, _PRIOR_WEIGHT)),
        ),
        F.col("task_key_sum") > 0,
        *map(F.col, _TASK_FEATURE_COLUMNS),
    ]

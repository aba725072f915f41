"""Tests for ML models: prediction coverage, accuracy on held-out rows and absence of data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US
from faultlens.functions.events import FAIL, KILL, SCHEDULE, SUBMIT, is_terminal_event
from faultlens.models import forecast, memory, profiles, risk
from faultlens.plans import live, live_sql, models, models_sql
from faultlens.sources.tables import read_table, read_tables
from faultlens.streaming import scoring
from faultlens.streaming.runner import AVAILABLE_NOW
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_after_write
from tests.rows import START, add_file, frame, values, wire_line, write_tables

MODELS = {
    "attempts": (models.predict_attempt_failure, models_sql.HELD_OUT_ATTEMPTS, "risk"),
    "jobs": (models.predict_job_outcome, models_sql.HELD_OUT_JOBS, "risk"),
    "placements": (live.stream_placement_risk, live_sql.LABELLED_PLACEMENTS, "risk"),
    "periods": (
        models.forecast_machine_failures,
        models_sql.HELD_OUT_MACHINE_PERIODS,
        "forecast",
    ),
    "memory": (
        models.predict_task_memory,
        models_sql.HELD_OUT_TASK_PEAKS,
        "predicted_memory",
    ),
    "profiles": (
        models.cluster_job_profiles,
        f"SELECT job_id, fail_rate FROM ({models_sql.JOB_FEATURES})",
        "profile",
    ),
}
MAX_ESTIMATES = {"risk": 1, "forecast": 1e9, "predicted_memory": 1e9, "profile": 3}
NOW_US = models.CUTOFF_US + 90 * MINUTE_US


def run_and_validate_model(spark, data_dir: str, model: str) -> pd.DataFrame:
    """Return the model's output, asserting that rows match the reference SQL and all predictions are in range."""
    query, sql, prediction_col = MODELS[model]
    result = query(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns(prediction_col), run_sql(sql, data_dir))
    pdf = result.to_pandas()
    assert pdf[prediction_col].between(0, MAX_ESTIMATES[prediction_col]).all()
    return pdf


def area_under_roc(pdf: pd.DataFrame) -> float:
    positives = pdf.failed.sum()
    negatives = (~pdf.failed).sum()
    return (pdf.risk.rank()[pdf.failed].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_future_kills(events):
    """Set the type of every terminal event at or after ``NOW_US`` to ``KILL``."""
    kill_override = F.when((F.col("time_us") >= NOW_US) & is_terminal_event(), KILL)
    return events.withColumn("event_type", kill_override.otherwise(F.col("event_type")))


def assert_same_estimates(before, after, *columns) -> None:
    """Assert that the last column matches for rows present in both results, keyed by the preceding columns."""
    first, second = (
        {row[:-1]: row[-1] for row in values(result, *columns)}
        for result in (before, after)
    )
    common_keys = sorted(first.keys() & second.keys())
    assert len(common_keys) >= 3
    assert [first[key] for key in common_keys] == pytest.approx(
        [second[key] for key in common_keys], rel=1e-6
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_tables(
    spark, spark_at_scale, odd_data, tmp_path, model
):
    run_and_validate_model(spark_at_scale, odd_data, model)
    assert run_and_validate_model(spark, write_tables(tmp_path), model).empty


@pytest.mark.parametrize(
    ("model", "least_area"), [("attempts", 0.62), ("jobs", 0.65), ("placements", 0.65)]
)
def test_risk_models_meet_minimum_auc_on_held_out_rows(
    spark, large_data, model, least_area
):
    auc = area_under_roc(
        run_and_validate_model(spark, large_data, model)
        .dropna(subset="failed")
        .astype({"failed": bool})
    )
    assert auc >= least_area


def test_forecast_outperforms_constant_baseline(spark, large_data):
    pdf = run_and_validate_model(spark, large_data, "periods")
    actual = np.log1p(pdf.failures)
    assert np.mean((np.log1p(pdf.forecast) - actual) ** 2) < np.var(actual)


def test_memory_model_outperforms_request_baseline_and_flags_most_overruns(
    spark, large_data
):
    pdf = run_and_validate_model(spark, large_data, "memory")
    mae = (
        pdf[["predicted_memory", "memory_request"]]
        .sub(pdf.peak_memory, axis="index")
        .abs()
        .mean()
    )
    assert mae.predicted_memory <= 0.8 * mae.memory_request
    exceeds_request, flagged = (
        pdf[name] > pdf.memory_request for name in ("peak_memory", "predicted_memory")
    )
    assert (
        flagged[exceeds_request].mean() >= 0.55
        and exceeds_request[flagged].mean() >= 0.7
    )
    assert pdf.predicted_memory.mean() == pytest.approx(
        pdf.peak_memory.mean(), rel=0.07
    )


def test_four_profiles_explain_at_least_40_percent_of_variance(spark, large_data):
    features = (
        run_sql(models_sql.JOB_FEATURES, large_data)
        .to_pandas()
        .set_index("job_id")[list(profiles.USAGE_METRICS)]
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    profile = (
        run_and_validate_model(spark, large_data, "profiles")
        .set_index("job_id")
        .profile
    )
    residuals = scaled - scaled.groupby(profile).transform("mean")
    assert set(profile) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (scaled**2).to_numpy().sum()


def test_jobs_with_equal_features_share_a_profile(spark):
    usage = frame(
        spark,
        "task_usage",
        (
            {"job_id": job, **dict.fromkeys(profiles.USAGE_METRICS, 0.1)}
            for job in range(6)
        ),
    )
    assert (
        len(
            set(
                values(
                    profiles.job_profiles(usage, frame(spark, "task_events", [])),
                    "profile",
                )
            )
        )
        == 1
    )


def test_future_outcomes_do_not_leak_into_attempt_risk(spark, small_data):
    events = read_table(spark, small_data, "task_events")
    started = events.where(F.col("time_us") < NOW_US).select(
        F.col("seq").alias("start_seq")
    )
    before, after = (
        risk.predict_attempt_risk(df, models.CUTOFF_US)
        for df in (events, with_future_kills(events))
    )
    assert_same_estimates(before.join(started, "start_seq"), after, "start_seq", "risk")


def test_future_outcomes_do_not_leak_into_job_risk(spark, small_data):
    events = read_table(spark, small_data, "job_events")
    submitted = events.where(
        (F.col("time_us") < NOW_US) & (F.col("event_type") == SUBMIT)
    )
    before, after = (
        risk.predict_job_risk(df, models.CUTOFF_US)
        for df in (events, with_future_kills(events))
    )
    assert_same_estimates(
        before.join(submitted, "job_id", "left_semi"), after, "job_id", "risk"
    )


def test_current_and_future_periods_do_not_leak_into_forecast(spark, small_data):
    events = read_table(spark, small_data, "task_events")
    scenarios = (events, with_future_kills(events))
    before, after = (
        forecast.machine_failure_forecast(df, models.CUTOFF_US) for df in scenarios
    )
    started_periods = before.where(F.col("period_start_us") <= NOW_US)
    assert_same_estimates(
        started_periods, after, "machine_id", "period_start_us", "forecast"
    )


def test_task_usage_does_not_leak_into_its_own_memory_prediction(spark, small_data):
    events, usage = read_tables(spark, small_data, "task_events", "task_usage")
    before = memory.predict_peak_memory(events, usage, models.CUTOFF_US)
    job, task, predicted = values(before, "job_id", "task_index", "predicted_memory")[
        -1
    ]

    is_target = (F.col("job_id") == job) & (F.col("task_index") == task)
    perturbed = usage.withColumn(
        "maximum_memory_usage",
        F.when(is_target, 9).otherwise(F.col("maximum_memory_usage")),
    )
    after = memory.predict_peak_memory(events, perturbed, models.CUTOFF_US).where(
        is_target
    )
    assert values(after, "peak_memory", "predicted_memory") == [
        (9, pytest.approx(predicted))
    ]


def test_live_scoring_uses_only_failures_with_earlier_event_and_arrival_times(
    spark, topic, target, checkpoint
):
    def make_message(
        job: int, event_type: int, event_time_s: int, arrival_time_s: int
    ) -> dict:
        line = wire_line(event_time_s, event_type, machine=job, job=job)
        return {"broker_ts": START + timedelta(seconds=arrival_time_s), "payload": line}

    def run_job():
        scoring.run_placement_scoring(
            spark, topic, f"{target}/model", target, checkpoint, AVAILABLE_NOW
        )

    job_rate_only_model = spark.range(1).select(
        F.lit([0.0, 1.0] + [0.0] * 5).alias("weights")
    )
    scoring.PLACEMENT_MODEL.at(spark, f"{target}/model").replace(job_rate_only_model)
    add_file(
        topic.path,
        "topic_messages",
        [make_message(1, FAIL, 0, 0), make_message(2, FAIL, 900, 0)],
    )
    run_job()
    placements = [make_message(job, SCHEDULE, 600, 600) for job in (1, 2, 3)]
    add_file(topic.path, "topic_messages", [make_message(3, FAIL, 0, 900), *placements])
    with crash_after_write(2):
        run_job()
    run_job()
    risks = values(scoring.PLACEMENT_SCORES.read(spark, target), "job_id", "risk")
    assert risks == [(1, pytest.approx(3 / 5)), (2, 0.5), (3, 0.5)]

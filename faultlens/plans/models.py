"""Plans that fit and apply models on a recorded trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.models import anomalies, blame, forecast, markov, memory, profiles, risk
from faultlens.sources.tables import read_table, read_tables

# Train/test split: predictive models train on data before this timestamp and score the rest.
CUTOFF_US = 820_800_000_000


def machine_job_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a failure factor for each machine and job, controlling for job placement."""
    return blame.compute_blame_factors(read_table(spark, data_dir, "task_events"))


def task_finish_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per job, the probability that a submitted task finishes, allowing for retries."""
    return markov.finish_probability(read_table(spark, data_dir, "task_events"))


def machine_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each machine's failure, eviction and kill rates deviate from the fleet average."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, "task_events"))


def cluster_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into four resource profiles and include each job's failure rate."""
    return profiles.job_profiles(
        *read_tables(spark, data_dir, "task_usage", "task_events")
    )


def predict_attempt_failure(
    spark: SparkSession, data_dir: str, cutoff_us: int = CUTOFF_US
) -> DataFrame:
    """Predict the risk that a newly scheduled task will be evicted, fail or be killed."""
    return risk.predict_attempt_risk(
        read_table(spark, data_dir, "task_events"), cutoff_us
    )


def predict_job_outcome(
    spark: SparkSession, data_dir: str, cutoff_us: int = CUTOFF_US
) -> DataFrame:
    """Predict the risk that a newly submitted job will fail."""
    return risk.predict_job_risk(read_table(spark, data_dir, "job_events"), cutoff_us)


def forecast_machine_failures(
    spark: SparkSession, data_dir: str, cutoff_us: int = CUTOFF_US
) -> DataFrame:
    """Forecast each machine's task failure count for the next ten minutes."""
    return forecast.machine_failure_forecast(
        read_table(spark, data_dir, "task_events"), cutoff_us
    )


def predict_task_memory(
    spark: SparkSession, data_dir: str, cutoff_us: int = CUTOFF_US
) -> DataFrame:
    """Predict the peak memory usage of each new task."""
    return memory.predict_peak_memory(
        *read_tables(spark, data_dir, "task_events", "task_usage"), cutoff_us
    )

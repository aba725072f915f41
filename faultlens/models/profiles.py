"""Cluster jobs into workload profiles by resource usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.analytics.jobs import compute_job_totals
from faultlens.analytics.usage import deduplicate_measurements
from faultlens.functions.events import fail_rate
from faultlens.operators.events import drop_null_keys
from faultlens.session import materialize

USAGE_METRICS = (
    "cpu_rate",
    "canonical_memory_usage",
    "disk_io_time",
    "cycles_per_instruction",
)

_LOG_OFFSET = 1e-4
_MIN_STDDEV = 1e-9


def job_profiles(
    task_usage: DataFrame, task_events: DataFrame, n_profiles: int = 4, seed: int = 1
) -> DataFrame:
    """Return the k-means ``profile`` and failure rate of each job that has all four ``USAGE_METRICS``.

    The features are the standardized logarithms of the job's mean metrics. Measurements are deduplicated first.
    """
    log_means = (
        F.log(F.avg(metric) + _LOG_OFFSET).alias(metric) for metric in USAGE_METRICS
    )
    usage = deduplicate_measurements(
        drop_null_keys(task_usage, ["job_id"]), "job_id", *USAGE_METRICS
    )
    jobs = materialize(
        drop_null_keys(usage.groupBy("job_id").agg(*log_means), USAGE_METRICS)
    )

    stat_exprs = (
        F.array(F.avg(metric), F.stddev_pop(metric)) for metric in USAGE_METRICS
    )
    job_count, *stats = jobs.agg(F.count("*"), *stat_exprs).first()
    if job_count > 1:
        scaled = (
            (F.col(metric) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for metric, (mean, stddev) in zip(USAGE_METRICS, stats, strict=True)
        )
        features = jobs.select(
            "job_id", array_to_vector(F.array(*scaled)).alias("features")
        )
        clustered = (
            KMeans(k=n_profiles, seed=seed, tol=1e-2, predictionCol="profile")
            .fit(features)
            .transform(features)
        )
    else:
        clustered = jobs.withColumn("profile", F.lit(0))
    jobs_with_totals = clustered.join(compute_job_totals(task_events), "job_id", "left")
    return jobs_with_totals.select("job_id", "profile", fail_rate().alias("fail_rate"))

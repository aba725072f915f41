"""Aggregations for the dashboard panels. Every function expects the latest version of each document.

Windows overlap, so unless noted otherwise, a sum over documents counts each event up to four times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, floor_timestamp, from_iso_string
from faultlens.functions.events import fail_rate, sum_columns
from faultlens.operators.metrics import DEFAULT_WINDOW_CONFIG, Windowing
from faultlens.schemas import MACHINE_JOB_KEY

ONE_MINUTE = timedelta(minutes=1)
TEN_MINUTES = timedelta(minutes=10)
ONE_HOUR = timedelta(hours=1)


def is_non_overlapping(documents: DataFrame) -> Column:
    """Return whether a window starts at a multiple of its size. Matching windows form a tumbling series.

    The default window size is assumed if there is no ``window_end`` column.
    """
    start, end = (
        F.unix_seconds(from_iso_string(bound))
        for bound in ("window_start", "window_end")
    )
    size = (
        end - start
        if "window_end" in documents.columns
        else F.lit(DEFAULT_WINDOW_CONFIG.size_s)
    )
    return F.pmod(start, size) == 0


def _time_bucket(interval: timedelta, name: str = "bucket_start") -> Column:
    return floor_timestamp(
        from_iso_string("window_start"), interval // timedelta(microseconds=1)
    ).alias(name)


def _count_and_mean_rate() -> list[Column]:
    return [F.count("*").alias("doc_count"), F.avg("fail_rate").alias("avg_fail_rate")]


def _total_fails() -> Column:
    return F.sum("total_fail_count").alias("total_fails")


def _weighted_fail_rate() -> Column:
    return fail_rate(F.sum("total_fail_count"), F.sum("total_events")).alias(
        "weighted_fail_rate"
    )


def terms_buckets(documents: DataFrame) -> DataFrame:
    """Count documents per machine and per job."""
    terms = documents.unpivot([], list(MACHINE_JOB_KEY), "field_name", "term")
    return terms.groupBy("field_name", "term").agg(F.count("*").alias("doc_count"))


def machine_summary(documents: DataFrame) -> DataFrame:
    """Compute each machine's unweighted and event-weighted failure rates, and failures with and without overlap."""
    non_overlapping_fails = F.when(
        is_non_overlapping(documents), F.col("total_fail_count")
    ).otherwise(0)
    return documents.groupBy("machine_id").agg(
        *_count_and_mean_rate(),
        _total_fails(),
        _weighted_fail_rate(),
        F.sum(non_overlapping_fails).alias("non_overlapping_fails"),
    )


def busiest_machines(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` machines by document count, ranked from 1. Failures do not affect the order."""
    order = (F.desc("doc_count"), "machine_id")
    top_machines = machine_summary(documents).orderBy(*order).limit(size)
    rank = F.row_number().over(Window.orderBy(*order))
    return top_machines.select(
        rank.alias("rank_no"), "machine_id", "doc_count", "avg_fail_rate", "total_fails"
    )


def rate_over_time(documents: DataFrame, interval: timedelta = ONE_MINUTE) -> DataFrame:
    """Compute the unweighted mean failure rate per non-empty time bucket."""
    return documents.groupBy(_time_bucket(interval)).agg(*_count_and_mean_rate())


def rate_breakdown(
    documents: DataFrame, interval: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute ``rate_over_time`` per machine, per job and per machine-job pair in a single aggregation."""
    grouping_sets = [
        ["bucket_start", *dimensions]
        for dimensions in (["machine_id"], ["job_id"], MACHINE_JOB_KEY)
    ]
    breakdown = (
        F.when(F.grouping("job_id") == 1, "machine")
        .when(F.grouping("machine_id") == 1, "job")
        .otherwise("machine_job")
    )
    return (
        documents.select(_time_bucket(interval), *MACHINE_JOB_KEY, "fail_rate")
        .groupingSets(grouping_sets, "bucket_start", *MACHINE_JOB_KEY)
        .agg(breakdown.alias("breakdown"), *_count_and_mean_rate())
        .select(
            "breakdown", "bucket_start", *MACHINE_JOB_KEY, "doc_count", "avg_fail_rate"
        )
    )


def counts_over_time(
    documents: DataFrame, interval: timedelta = ONE_MINUTE
) -> DataFrame:
    """Sum the failure, eviction, kill and combined counts per non-empty time bucket."""
    counts = sum_columns("fail_count", "evict_count", "kill_count", "total_fail_count")
    return documents.groupBy(_time_bucket(interval)).agg(*counts)


def rate_by_machine_job(documents: DataFrame) -> DataFrame:
    """Compute the unweighted and event-weighted mean failure rates per machine-job pair."""
    return documents.groupBy(*MACHINE_JOB_KEY).agg(
        *_count_and_mean_rate(), _weighted_fail_rate()
    )


def failure_share(documents: DataFrame, by: str = "job_id") -> DataFrame:
    """Compute each group's failure count and share of the total. The share is null if the total is zero."""
    totals = documents.groupBy(by).agg(_total_fails())
    return totals.withColumn(
        "share", F.try_divide("total_fails", totals.agg(F.sum("total_fails")).scalar())
    )


def top_jobs_by_hour(documents: DataFrame, size: int = 5) -> DataFrame:
    """Return each hour's top jobs by failure count, plus an "other" row with a null job id for the remaining jobs.

    Filtering directly on the rank lets Spark keep only ``size`` jobs per hour and task before the shuffle. The
    "other" row is the hourly total minus the top jobs, so the remaining jobs never need to be ranked.
    """
    hourly_totals = documents.groupBy(
        _time_bucket(ONE_HOUR, "hour_start"), "job_id"
    ).agg(_total_fails())
    failing_jobs = hourly_totals.filter(F.col("total_fails") > 0).withColumn(
        "job_count", F.lit(1).cast("bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("total_fails"), "job_id")
    )
    top_jobs = failing_jobs.withColumn("rank_no", rank).filter(F.col("rank_no") <= size)

    negated_top_jobs = top_jobs.withColumns(
        {name: -F.col(name) for name in ("job_count", "total_fails")}
    ).drop("rank_no")
    other_jobs = (
        failing_jobs.unionByName(negated_top_jobs)
        .groupBy("hour_start")
        .agg(*sum_columns("job_count", "total_fails"))
    )
    other_jobs = other_jobs.filter(F.col("job_count") > 0).withColumn(
        "rank_no", F.lit(size + 1)
    )
    combined = top_jobs.unionByName(other_jobs, allowMissingColumns=True)
    return combined.select(
        "hour_start", "rank_no", "job_id", "job_count", "total_fails"
    )


def find_alert_episodes(
    documents: DataFrame,
    min_rate: float = 0.5,
    min_failures: int = 2,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Return one alert per run of consecutive windows in which a machine-job pair meets both thresholds.

    Each pair has at most one document per slide, so its partition size does not grow with the event rate.
    """
    breaches = documents.filter(
        (F.col("fail_rate") >= min_rate) & (F.col("total_fail_count") >= min_failures)
    )
    with_start = breaches.withColumn(
        "start_us", F.unix_micros(from_iso_string("window_start"))
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*MACHINE_JOB_KEY).orderBy("start_us"))
        .cast("bigint")
    )
    runs = with_start.withColumn(
        "run", F.col("start_us") - row_number * windowing.slide_s * SECOND_US
    )
    episodes = runs.groupBy(*MACHINE_JOB_KEY, "run").agg(
        F.timestamp_micros(F.min("start_us")).alias("episode_start"),
        F.timestamp_micros(F.max("start_us") + windowing.size_s * SECOND_US).alias(
            "episode_end"
        ),
        F.count("*").alias("window_count"),
        F.max("fail_rate").alias("peak_fail_rate"),
    )
    return episodes.drop("run")

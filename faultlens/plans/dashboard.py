"""Search and dashboard queries over the stored metrics documents."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.analytics import dashboard, search
from faultlens.analytics.views import Chart, Condition, Search, compute_all
from faultlens.schemas import METRICS_INDEX
from faultlens.sources.tables import read_table

SEARCH_TIME = datetime(2024, 3, 10, 4, tzinfo=UTC)


def _window_start_conditions(start_hour: int, end_hour: int) -> list[Condition]:
    bounds = ((">=", start_hour), ("<", end_hour))
    return [
        Condition("window_start", comparison, SEARCH_TIME.replace(hour=hour))
        for comparison, hour in bounds
    ]


CHARTS = (
    Chart(
        "rate",
        f"{METRICS_INDEX}*",
        timedelta(minutes=30),
        "mean",
        "fail_rate",
        "machine",
    ),
    Chart(
        "failures",
        "*_metrics",
        timedelta(minutes=5),
        "sum",
        "total_fail_count",
        "job",
        _window_start_conditions(0, 4),
    ),
    Chart("peak", "*", timedelta(minutes=1), "max", "total_events"),
)
_SOME_EVICTED = [Condition("evict_count", ">=", 1), Condition("fail_rate", "<", 1)]
_MIXED = [
    Condition("total_events", ">", 2),
    Condition("fail_rate", ">=", 0.25),
    Condition("fail_rate", "<=", 0.75),
]
_UNFINISHED = [Condition("window_end", ">", SEARCH_TIME + timedelta(minutes=2))]
SEARCHES = (
    Search("evictions", METRICS_INDEX, _SOME_EVICTED, "evict_count", descending=True),
    Search(
        "mixed",
        f"{METRICS_INDEX}*",
        [*_MIXED, *_window_start_conditions(1, 3)],
        "window_start",
    ),
    Search("future", "*", _UNFINISHED, "fail_rate", descending=True),
)


def _read_metric_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_writes")


def _read_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.get_current_documents(_read_metric_writes(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.get_current_counts(_read_metric_writes(spark, data_dir))


def metrics_scan(
    spark: SparkSession, data_dir: str, pattern: str = f"{METRICS_INDEX}*"
) -> DataFrame:
    """Return the current documents from all indices matching a wildcard pattern."""
    return search.scan_indices(_read_metric_writes(spark, data_dir), pattern)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current documents and total writes per index."""
    return search.count_documents(_read_metric_writes(spark, data_dir))


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of an unfiltered search."""
    return search.first_page(_read_current_documents(spark, data_dir))


def recent_failing_documents(
    spark: SparkSession, data_dir: str, now: datetime | None = SEARCH_TIME
) -> DataFrame:
    """Return all windows from the last hour with at least one failure."""
    return search.filter_recent_documents(
        _read_current_documents(spark, data_dir), F.col("fail_rate") > 0, now=now
    )


def top_failing_windows(
    spark: SparkSession, data_dir: str, now: datetime | None = SEARCH_TIME
) -> DataFrame:
    """Return the ten (machine, job) windows with the highest failure rate in the last hour."""
    return search.get_top_failing_windows(_read_current_documents(spark, data_dir), now)


def terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per machine and per job."""
    return dashboard.terms_buckets(_counts(spark, data_dir))


def machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's dashboard metrics, non-overlapping failure count and event-weighted failure rate."""
    return dashboard.machine_summary(_counts(spark, data_dir))


def top_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean failure rate and total failures for the ten machines with the most documents."""
    return dashboard.busiest_machines(_counts(spark, data_dir))


def fail_rate_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean failure rate per minute."""
    return dashboard.rate_over_time(_counts(spark, data_dir))


def fail_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean failure rate per ten-minute bucket by machine, by job and by (machine, job) pair."""
    return dashboard.rate_breakdown(_counts(spark, data_dir))


def failure_counts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum failure, eviction and kill counts per minute."""
    return dashboard.counts_over_time(_counts(spark, data_dir))


def fail_rate_by_machine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate for each (machine, job) pair."""
    return dashboard.rate_by_machine_job(_counts(spark, data_dir))


def failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's share of total failures."""
    return dashboard.failure_share(_counts(spark, data_dir))


def top_jobs_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five jobs by failure count per hour, grouping the remaining jobs into one bucket."""
    return dashboard.top_jobs_by_hour(_counts(spark, data_dir))


def failure_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive overlapping high-failure windows into alert episodes per machine and job."""
    return dashboard.find_alert_episodes(_counts(spark, data_dir))


def data_view_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three charts over wildcard views, each with its own time range, bucket width, breakdown and metric."""
    return compute_all(_read_metric_writes(spark, data_dir), CHARTS)


def saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits, ranked and counted, for three searches with their own indices, filters and sort order."""
    return compute_all(_read_metric_writes(spark, data_dir), SEARCHES)

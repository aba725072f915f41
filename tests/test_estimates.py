"""Test that approximate aggregations and samples stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from faultlens.analytics.tasks import sample_tasks
from faultlens.plans import feed, live, trace, workload
from faultlens.plans.shared_sql import ATTEMPTS, HAS_TASK, VALID_MESSAGES, PLACED_EVENTS
from faultlens.sources.tables import read_table
from tests.compare import run_sql
from tests.rows import values


@pytest.fixture(params=["odd_data", "large_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in run_sql(sql, data_dir).columns),
            strict=True,
        )
    )


def assert_percentiles(estimates, probabilities, sorted_values) -> None:
    """Assert that estimates are ordered, occur in the data and have a rank error of at most 0.5% plus one."""
    tolerance = 0.005 * len(sorted_values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_runtime_percentiles(spark, data_dir):
    sql = f"""WITH {ATTEMPTS} SELECT outcome, scheduling_class, list_sort(list(end_us - time_us))
              FROM runs WHERE outcome IS NOT NULL GROUP BY ALL"""
    durations = {
        (outcome, sched_class): runtimes
        for outcome, sched_class, runtimes in query_exact_rows(sql, data_dir)
    }
    groups = values(workload.approx_runtime_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in groups} == {
        key: len(runtimes) for key, runtimes in durations.items()
    }
    for row in groups:
        assert_percentiles(row[3:], (0.5, 0.9, 0.99), durations[row[:2]])


def test_ingest_lag_percentiles(spark, data_dir):
    sql = f"""WITH {VALID_MESSAGES} SELECT partition_id, hour_ms, list_sort(list(epoch_ms(broker_ts) - time_ms))
              FROM parsed WHERE time_ms IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    groups = values(feed.approx_ingest_lag(spark, data_dir))
    for row, (partition, hour_ms, lags) in zip(
        groups, query_exact_rows(sql, data_dir), strict=True
    ):
        assert (row[0], row[1].timestamp() * 1_000, *row[2:4]) == (
            partition,
            hour_ms,
            len(lags),
            lags[-1],
        )
        assert_percentiles(row[4:], (0.5, 0.95, 0.99), lags)


def test_failure_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {PLACED_EVENTS}, hits AS (
                  SELECT *, time_us // 3600000000 * 3600000000 AS hour, (job_id, task_index) AS task
                  FROM placed WHERE event_type IN (2, 3, 5) AND {HAS_TASK})
              SELECT hour, count(*), count(DISTINCT task), count(DISTINCT job_id), count(DISTINCT machine_id),
                     (SELECT count(DISTINCT task) FROM hits earlier WHERE earlier.hour <= hits.hour)
              FROM hits GROUP BY hour ORDER BY hour"""
    hourly_estimates = values(workload.approx_failure_reach(spark, data_dir))
    for estimated, exact in zip(
        hourly_estimates, query_exact_rows(sql, data_dir), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_top_failing_jobs_include_all_heavy_hitters_within_error_bounds(
    spark, data_dir
):
    sql = f"WITH {VALID_MESSAGES} SELECT job_id, count(*) FROM kept WHERE event_type IN (2, 3, 5) GROUP BY job_id"
    failures = dict(query_exact_rows(sql, data_dir))
    total = sum(failures.values())
    top_jobs = values(live.approx_top_failing_jobs(spark, data_dir))
    assert (
        {job for job, *_ in top_jobs}
        >= {job for job, count in failures.items() if count >= 0.01 * total}
        != set()
    )
    for job, estimate, reported_total in top_jobs:
        assert reported_total == total
        assert failures[job] >= 0.008 * total
        assert abs(estimate - failures[job]) <= 0.001 * total


def test_samples_ten_percent_of_tasks_per_job_with_full_histories(spark, data_dir):
    columns = "seq, time_us, job_id, task_index, machine_id, event_type"
    events = query_exact_rows(
        f"SELECT {columns} FROM task_events WHERE {HAS_TASK} ORDER BY seq", data_dir
    )
    sample = values(trace.replay_task_sample(spark, data_dir))
    tasks, sampled_tasks = ({row[2:4] for row in rows} for rows in (events, sample))
    assert sample == [row for row in events if row[2:4] in sampled_tasks]

    sizes = Counter(job for job, _ in tasks)
    sample_sizes = Counter(job for job, _ in sampled_tasks)
    for size, sample_size in [
        (len(tasks), len(sampled_tasks)),
        *((sizes[job], sample_sizes[job]) for job in sizes),
    ]:
        assert abs(sample_size - size / 10) <= 2 * math.sqrt(size) + 3


def test_task_sampling_is_independent_of_other_rows(spark, odd_data):
    events = read_table(spark, odd_data, "task_events")
    sampled_failures = sample_tasks(events.filter("event_type = 3").repartition(3), 0.5)
    assert values(sampled_failures, "seq") == values(
        sample_tasks(events, 0.5).filter("event_type = 3"), "seq"
    )

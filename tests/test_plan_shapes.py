"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from faultlens.plans import dashboard, feed, fleet, trace, workload


@pytest.fixture
def plan_of(spark, small_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(query) -> str:
        query(session, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (feed.parse_wire_events, 0),
        (trace.replay_task_sample, 0),
        (trace.failure_metrics, 1),
        (workload.task_attempts, 1),
        (workload.crash_loops, 1),
        (dashboard.top_failing_windows, 1),
        (dashboard.machine_summary, 2),
    ],
)
def test_queries_avoid_extra_shuffles_python_udfs_and_cross_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_failure_metrics_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of(trace.failure_metrics)
    assert (
        "ReadSchema: struct<time_us:bigint,job_id:bigint,machine_id:bigint,event_type:bigint>"
        in plan
    )
    assert "IsNotNull(machine_id)" in plan
    assert "partial_count" in plan


def test_search_pushes_down_filters_and_avoids_global_sort(plan_of):
    plan = plan_of(dashboard.top_failing_windows)
    assert "EqualTo(index_name,task_events_metrics)" in plan
    assert "GreaterThanOrEqual(window_start,2024-03-10T03:00:00.000Z)" in plan
    assert "TakeOrderedAndProject" in plan


def test_line_is_split_once_regardless_of_downstream_filters(plan_of):
    assert plan_of(feed.window_size_comparison).count("split(") == 1


def test_global_ordering_avoids_single_partition_sort(plan_of):
    plan = plan_of(trace.event_gaps_and_delays)
    assert "hashpartitioning(_slice" in plan
    assert not re.search("SinglePartition|NestedLoop", plan)


def test_platform_lookup_does_not_shuffle_events(plan_of):
    plan = plan_of(fleet.failure_rate_by_platform)
    assert (
        "Exchange"
        not in plan[plan.index("BroadcastHashJoin") : plan.index("task_events.parquet")]
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [(fleet.failure_rate_by_attribute, 4, 8), (workload.crash_loops, 1, 3)],
)
def test_plans_for_hot_groups_grow_only_linearly(
    spark_at_scale, small_data, capsys, query, scans, shuffles
):
    query(spark_at_scale, small_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") <= scans
    assert plan.count("Exchange hashpartitioning") <= shuffles

"""Tests with hand-computed results that cover ties, boundary values and nulls in each analysis."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from faultlens.analytics.constraints import EQUAL, GREATER, LESS, NOT_EQUAL
from faultlens.functions.clock import SECOND_US
from faultlens.functions.events import EVICT, FAIL, FINISH, KILL, SCHEDULE, SUBMIT
from faultlens.plans import causes, dashboard, feed, fleet, models, trace, workload
from tests.rows import START, document_write, values, wire_line, write_tables

ADDED, REMOVED, UPDATED = range(3)
MICROSECOND_S = 1 / SECOND_US


def us(seconds: float) -> int:
    return round(seconds * SECOND_US)


def at(offset_s: float):
    return START + timedelta(seconds=offset_s)


def task_event(
    time_s: float,
    event_type: int | None,
    task: int = 0,
    machine: int | None = 7,
    job=1,
    **fields,
) -> dict:
    ids = {"job_id": job, "task_index": task, "machine_id": machine}
    return {"time_us": us(time_s), "event_type": event_type, **ids, **fields}


def run(
    start_s: float, end_s: float, outcome: int, task: int = 0, machine: int | None = 7
) -> list[dict]:
    return [
        task_event(start_s, SCHEDULE, task, machine),
        task_event(end_s, outcome, task, machine),
    ]


def machine_event(time_s: float, event_type: int, machine: int = 7, **fields) -> dict:
    return {
        "time_us": us(time_s),
        "event_type": event_type,
        "machine_id": machine,
        **fields,
    }


def attribute(
    time_s: float, machine: int, value: str | None, deleted: bool | None = None
) -> dict:
    change = {
        "attribute_name": "a",
        "attribute_value": value,
        "attribute_deleted": deleted,
    }
    return {"time_us": us(time_s), "machine_id": machine, **change}


def usage_record(start_s: float, end_s: float, task: int = 0, **metrics) -> dict:
    ids = {"job_id": 1, "task_index": task, "machine_id": 7}
    return {"start_time_us": us(start_s), "end_time_us": us(end_s), **ids, **metrics}


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, *columns, **tables: values(
        query(spark, write_tables(tmp_path, **tables)), *columns
    )


def test_top_machines_rank_by_current_document_count_then_id_not_by_failures(result):
    writes = [document_write(machine, machine=machine) for machine in range(11)]
    writes += [
        document_write(20, machine=9, failures=(4, 0, 0)),
        document_write(21, machine=9, job=2, index="other"),
    ]
    writes += [document_write(22, machine=10, job=2, events=2, failures=(0, 0, 0))]
    expected = [
        (1, 10, 2, 0.125, 1),
        *((machine + 2, machine, 1, 0.25, 1) for machine in range(9)),
    ]
    assert result(dashboard.top_machines, metric_writes=writes) == expected


def test_alert_episode_ends_at_below_threshold_or_missing_window(result):
    windows = {0: (4, 2), 30: (3, 3), 60: (5, 2), 90: (2, 2), 150: (2, 2), 180: (1, 1)}
    writes = [
        document_write(s, at(s), events=total, failures=(failed, 0, 0))
        for s, (total, failed) in windows.items()
    ]
    expected = [
        (7, 100, at(0), at(150), 2, 1.0),
        (7, 100, at(90), at(210), 1, 1.0),
        (7, 100, at(150), at(270), 1, 1.0),
    ]
    assert result(dashboard.failure_alert_episodes, metric_writes=writes) == expected


def test_late_event_misses_windows_closed_by_watermark_of_earlier_batches(result):
    first_batch = [
        wire_line(330, FAIL),
        wire_line(0, FAIL),
        wire_line(9_999, FAIL, machine=""),
    ]
    second_batch = [
        wire_line(time_s, FAIL) for time_s in (300, 299.999, 210, 209.999, 9_999)
    ]
    arrivals = [(0, line) for line in first_batch] + [
        (3_600, line) for line in second_batch
    ]
    messages = [
        {"msg_offset": i, "broker_ts": at(s), "payload": line}
        for i, (s, line) in enumerate(arrivals)
    ]
    late_rows = result(
        feed.late_events,
        "msg_offset",
        "watermark_ts",
        "windows_missed",
        topic_messages=messages,
    )
    assert late_rows == [(4, at(300), 1), (5, at(300), 3), (6, at(300), 4)]


def test_eviction_cascade_requires_higher_priority_preemptor_within_one_second_at_each_step(
    result,
):
    events = [
        task_event(0, EVICT, task=1, machine=1, priority=9),
        task_event(10, EVICT, task=2, machine=2, priority=5),
        task_event(11, SCHEDULE, task=1, machine=2, priority=9),
        task_event(20, EVICT, task=3, machine=3, priority=1),
        task_event(20, EVICT, task=4, machine=3, priority=5),
        task_event(19 - MICROSECOND_S, EVICT, task=5, machine=3, priority=1),
        task_event(20, SCHEDULE, task=2, machine=3, priority=5),
    ]
    expected = [
        (0, None, 0, 0),
        (1, 0, 0, 1),
        (3, 1, 0, 2),
        (4, None, 4, 0),
        (5, None, 5, 0),
    ]
    assert result(causes.eviction_cascades, task_events=events) == expected
    preemptors = result(
        causes.eviction_preemptors,
        "evict_seq",
        "preemptor_seq",
        "lead_us",
        task_events=events,
    )
    assert preemptors == [
        (0, None, None),
        (1, 2, us(1)),
        (3, 6, 0),
        (4, None, None),
        (5, None, None),
    ]


def test_constraints_match_strings_exactly_and_treat_non_digit_values_as_zero_in_numeric_comparisons(
    result,
):
    attributes = [
        attribute(0, machine, value)
        for machine, value in enumerate(["2", "02", "10", "-1", "9", None])
    ]
    attributes.append(attribute(1, 4, "9", deleted=True))
    predicates = [
        [(EQUAL, "2")],
        [(NOT_EQUAL, None)],
        [(LESS, "2")],
        [(GREATER, "x")],
        [(GREATER, "1"), (LESS, "10")],
    ]
    constraints = [
        {
            "job_id": 1,
            "task_index": task,
            "attribute_name": "a",
            "comparison_operator": op,
            "attribute_value": value,
        }
        for task, task_predicates in enumerate(
            [*predicates, [(GREATER, "10")], [(9, "2")]]
        )
        for op, value in task_predicates
    ]
    tables = {
        "machine_attributes": attributes,
        "task_constraints": constraints,
        "task_events": [task_event(0, KILL)] * 2,
    }
    expected = [
        (1, 0, 1, 2),
        (1, 1, 4, 0),
        (1, 2, 3, 0),
        (1, 3, 3, 0),
        (1, 4, 2, 0),
        (1, 5, 0, 0),
    ]
    assert result(fleet.constraint_eligible_machines, **tables) == expected


def test_removal_impact_spans_sixty_seconds_and_downtime_ends_at_strictly_later_add(
    result,
):
    machine_events = [machine_event(100, REMOVED)] * 2 + [
        machine_event(100, ADDED),
        machine_event(120, ADDED),
        machine_event(150, REMOVED),
    ]
    events = [
        task_event(100 - MICROSECOND_S, FAIL),
        task_event(100, EVICT),
        task_event(110, FINISH),
        task_event(160, KILL, job=None),
    ]
    events += [task_event(160 + MICROSECOND_S, FAIL, job=2)] * 2
    expected = [(7, us(100), us(20), 2, 1, 1), (7, us(150), None, 3, 0, 1)]
    assert (
        result(
            fleet.machine_removal_impact,
            machine_events=machine_events,
            task_events=events,
        )
        == expected
    )


def test_injected_rack_outages_are_detected_among_100x_unrelated_removals(result):
    rng = random.Random(1)
    outage_starts = {1: 9_000, 2: 20_000}
    noise_times = (rng.uniform(0, 36_000) for _ in range(2_000))
    machine_events = [
        machine_event(s, REMOVED, 1_000 + i)
        for i, s in enumerate(noise_times)
        if min(abs(s - 9e3), abs(s - 2e4)) > 20
    ]
    machine_events += [
        machine_event(start + i / 5, REMOVED, 100 * rack + i)
        for rack, start in outage_starts.items()
        for i in range(10)
    ]
    machine_events += [
        machine_event(9_002, REMOVED, 100),
        *(machine_event(9_300, ADDED, 100 + i) for i in range(9)),
    ]
    events = [
        task_event(9_010, EVICT, machine=100),
        task_event(9_070, FAIL, machine=100),
        task_event(8_999, FAIL, machine=101),
    ]
    expected = [
        (us(9_000), us(9_002), 10, 1, us(300), 1, 1),
        (us(20_000), us(20_001.8), 10, 10, None, 0, 0),
    ]
    assert (
        result(
            fleet.correlated_outages, machine_events=machine_events, task_events=events
        )
        == expected
    )


def test_failure_counts_as_queued_only_when_machine_id_is_null(result):
    next_events = [
        (4, SCHEDULE, 7),
        (10, SCHEDULE, 7),
        (1, KILL, None),
        (1, FAIL, 7),
        (1, FINISH, None),
    ]
    events = [task_event(0, SUBMIT, task, None, priority=2) for task in range(6)]
    events += [
        task_event(time_s, event_type, task, machine)
        for task, (time_s, event_type, machine) in enumerate(next_events)
    ]
    assert result(workload.task_queue_waits, task_events=events) == [
        (2, 6, 2, 1, 1, us(7), us(10))
    ]


def test_retry_limit_trades_lost_finishes_for_saved_failed_runtime(result):
    events = [
        *run(0, 10, FAIL),
        *run(10, 13, EVICT),
        *run(20, 90, FINISH),
        *run(0, 50, FINISH, task=1),
    ]
    expected = [(0, 2, 0.5, 2, 13.0), (1, 1, 0.0, 1, 3.0), (2, 1, 1.0, 1, 0.0)]
    assert result(workload.retry_limit_tradeoff, task_events=events) == expected


def test_crash_loop_continues_past_unterminated_attempt_but_ends_at_eviction(result):
    events = [
        *run(0, 1, FAIL),
        task_event(2, SCHEDULE),
        *run(3, 4, FAIL, machine=8),
        *run(5, 6, FAIL, machine=None),
    ]
    events += [*run(7, 8, EVICT), *run(9, 10, FAIL), *run(11, 12, FAIL)]
    assert result(workload.crash_loops, task_events=events) == [
        (0, 1, 0, 0, us(6), 3, 2)
    ]


def test_spike_requires_at_least_five_failures_and_over_three_times_previous_hour_baseline(
    result,
):
    counts = {(1, 0): 4, (2, 0): 10, (2, 6): 5, (3, 0): 10, (3, 7): 5}
    events = [
        task_event(600 * period, FAIL, machine=machine)
        for (machine, period), n in counts.items()
        for _ in range(n)
    ]
    expected = [(2, 0, 10, 0.0), (3, 0, 10, 0.0), (3, us(4_200), 5, 0.0)]
    assert result(fleet.machine_failure_spikes, task_events=events) == expected


def test_event_joins_to_platform_as_of_event_time(result):
    platforms = [(10, "a"), (20, "a"), (30, "x"), (30, "b"), (40, None)]
    machine_events = [
        machine_event(time_s, UPDATED, platform_id=platform)
        for time_s, platform in platforms
    ]
    events = [
        task_event(9, FAIL),
        task_event(10, FAIL),
        task_event(30 - MICROSECOND_S, None),
        task_event(30, KILL),
        task_event(40, FINISH),
    ]
    expected = [(None, 1, 2, 1, 0.5), ("a", 1, 2, 1, 0.5), ("b", 1, 1, 1, 1.0)]
    assert (
        result(
            fleet.failure_rate_by_platform,
            machine_events=machine_events,
            task_events=events,
        )
        == expected
    )


def test_repeated_attribute_value_starts_new_interval_only_after_deletion(result):
    changes = [
        (0, "x", False),
        (1, "x", None),
        (2, "x", True),
        (3, "y", False),
        (3, "x", False),
        (4, None, False),
    ]
    attributes = [
        attribute(time_s, 7, value, deleted) for time_s, value, deleted in changes
    ]
    expected = [
        (7, "a", None, us(4), None),
        (7, "a", "x", 0, us(2)),
        (7, "a", "x", us(3), us(4)),
    ]
    assert (
        result(fleet.machine_attribute_history, machine_attributes=attributes)
        == expected
    )


def test_utilization_is_time_weighted_and_includes_empty_periods(result):
    machine_events = [
        machine_event(0, ADDED, cpu_capacity=1),
        machine_event(450, REMOVED),
        machine_event(500, UPDATED, cpu_capacity=9),
    ]
    machine_events.append(machine_event(1_050, ADDED, cpu_capacity=0.5))
    events = [
        task_event(300, SUBMIT),
        task_event(375, SCHEDULE, cpu_request=0.5),
        task_event(900, EVICT),
    ]
    usage = [usage_record(450, 750, cpu_rate=0.25)] * 2
    actual = result(
        fleet.cluster_utilization,
        machine_events=machine_events,
        task_events=events,
        task_usage=usage,
    )
    assert actual == [
        (us(300), 0.25, 0.75, 0.5, 0.375, 0.125, 0, 0, 0, 0),
        (us(600), 0, 1, 0, 0.5, 0.125, 0, 0, 0, 0),
        (us(900), 0, 0, 0.25, 0, 0, 0, 0, 0, 1),
    ]


def test_cordon_is_not_extended_and_next_cordon_can_start_at_expiry(result):
    end_times = [10, 20, 30, 40, 130, 131, *[1_900] * 5, 1_931]
    events = [
        row for task, end in enumerate(end_times) for row in run(0, end, FAIL, task)
    ]
    events += [
        *run(131, 9_000, KILL, 20),
        *run(132, 5_000, KILL, 21),
        *run(1_931 - MICROSECOND_S, 9_000, FINISH, 22),
    ]
    events += run(1_931, 9_000, FINISH, 23)
    assert result(fleet.machine_cordon_backtest, task_events=events) == [
        (7, us(131), 1, 1),
        (7, us(1_931), 0, 0),
    ]


def test_cleansing_deduplicates_and_fills_machine_id_only_directly_after_schedule(
    result,
):
    events = [task_event(0, SCHEDULE, priority=3)] * 2 + [
        task_event(1, 8, machine=None),
        task_event(2, FAIL, machine=None),
    ]
    events += [
        task_event(3, KILL, machine=None, priority=4),
        task_event(4, FAIL, job=None),
    ]
    rows = result(
        trace.trace_cleanse,
        "seq",
        "machine_id",
        "priority",
        "copies",
        "filled_fields",
        task_events=events,
    )
    assert rows == [
        (0, 7, 3, 2, 0),
        (2, None, 3, 1, 1),
        (3, 7, 3, 1, 2),
        (4, None, 4, 1, 0),
    ]


def test_only_first_terminal_event_after_schedule_ends_attempt(result):
    events = [
        task_event(0, FAIL),
        task_event(1, SCHEDULE),
        task_event(1, SCHEDULE, machine=None),
        task_event(2, SUBMIT),
        task_event(3, KILL),
    ]
    assert result(
        workload.task_attempts,
        task_events=[*events, task_event(4, FINISH), task_event(5, SCHEDULE)],
    ) == [
        (1, 1, 0, 1, 7, us(1), None, None, None),
        (2, 1, 0, 2, None, us(1), us(3), us(2), KILL),
        (6, 1, 0, 3, 7, us(5), None, None, None),
    ]


def test_transition_counts_skip_unknown_event_types_and_flag_self_transition_as_invalid(
    result,
):
    events = [
        task_event(0, event_type, task)
        for task, lifecycle in enumerate([(0, 1, 3, 0, 1, 1), (0, 1, 8, 4)])
        for event_type in lifecycle
    ]
    assert result(workload.task_transition_counts, task_events=events) == [
        (0, 1, 3, 2, 1.0, True),
        (1, 1, 1, 1, 1 / 3, False),
        (1, 3, 1, 1, 1 / 3, True),
        (1, 4, 1, 1, 1 / 3, True),
        (3, 0, 1, 1, 1.0, True),
    ]


def test_job_outcomes_include_jobs_from_either_table_and_exclude_null_machines_from_failure_rate(
    result,
):
    states = [
        (5, SUBMIT, "a"),
        (2, SUBMIT, "a"),
        (9, KILL, "b"),
        (9, FINISH, "c"),
        (10, 7, "d"),
    ]
    job_events = [
        *(
            task_event(time_s, event_type, user_hash=user)
            for time_s, event_type, user in states
        ),
        {"job_id": 3},
    ]
    events = [
        task_event(0, FAIL, 0, None),
        task_event(0, KILL, 1),
        task_event(0, None, None),
        task_event(0, FINISH, 0, None, job=2),
    ]
    assert result(workload.job_outcomes, job_events=job_events, task_events=events) == [
        (1, "c", us(2), FINISH, 2, 2, 2, 1, 0.5),
        (2, None, None, None, 1, 0, 0, 0, 0.0),
        (3, None, None, None, 0, 0, 0, 0, 0.0),
    ]


def test_failure_cube_distinguishes_null_group_from_subtotal(result):
    events = [
        task_event(0, FAIL, priority=1),
        task_event(0, FINISH, priority=1, scheduling_class=2),
        task_event(0, KILL, 0, None),
    ]
    assert result(workload.failure_cube, task_events=events) == [
        ("both", 1, None, 1, 1, 0, 0, 1.0),
        ("both", 1, 2, 1, 0, 0, 0, 0.0),
        ("none", None, None, 2, 1, 0, 0, 0.5),
        ("priority", 1, None, 2, 1, 0, 0, 0.5),
        ("scheduling_class", None, None, 1, 1, 0, 0, 1.0),
        ("scheduling_class", None, 2, 1, 0, 0, 0, 0.0),
    ]


def test_user_ranking_breaks_failure_count_ties_by_code_point(result):
    rows = [
        ("a", FAIL),
        ("B", KILL),
        ("c", EVICT),
        ("c", EVICT),
        ("d", FINISH),
        (None, FAIL),
    ]
    events = [
        task_event(0, event_type, job=job, user_hash=user)
        for job, (user, event_type) in enumerate(rows)
    ]
    columns = ("rank_no", "user_hash", "job_count", "cumulative_share")
    expected = [(1, "c", 2, 0.5), (2, "B", 1, 0.75), (3, "a", 1, 1.0), (4, "d", 1, 1.0)]
    assert (
        result(workload.user_failure_ranking, *columns, task_events=events) == expected
    )


def test_reschedule_delay_uses_discrete_percentiles_and_null_machine_ids_do_not_match(
    result,
):
    machine_pairs = [(7, 7), (7, 8), (None, None), (7, 8)]
    events = [
        task_event(0, FAIL, task, source)
        for task, (source, _) in enumerate(machine_pairs)
    ] + [task_event(0, FAIL, 4)] * 2
    events += [
        task_event(task + 1, SCHEDULE, task, target)
        for task, (_, target) in enumerate(machine_pairs)
    ]
    assert result(workload.reschedule_delay, task_events=events) == [
        (FAIL, None, 6, 4, 1, us(2), us(4))
    ]


def test_survival_curve_censors_finished_and_running_attempts(result):
    events = [task_event(0, SCHEDULE, task, scheduling_class=0) for task in range(4)]
    events += [
        task_event(59, FAIL, 0),
        task_event(60, FINISH, 1),
        task_event(119, KILL, 2),
        task_event(300, SCHEDULE, 9),
    ]
    expected = [(0, 0, 4, 1, 0.75), (0, 1, 3, 1, 0.5), (0, 5, 1, 0, 0.5)]
    assert result(workload.attempt_survival_curve, task_events=events) == list(
        map(pytest.approx, expected)
    )


def test_failure_pattern_requires_five_failures_and_min_lift_is_inclusive(result):
    counts = {(1, FAIL): 6, (1, FINISH): 2, (2, KILL): 4, (3, None): 8}
    events = [
        task_event(0, event_type, machine=machine)
        for (machine, event_type), count in counts.items()
        for _ in range(count)
    ]
    assert result(workload.failure_patterns, task_events=events) == [
        (None, 1, None, None, None, 8, 6, 0.75, 1.5)
    ]


def test_regression_baseline_uses_previous_five_job_runs(result):
    job_events = [
        task_event(0, SUBMIT, job=job, logical_job_name="nightly") for job in range(7)
    ]
    events = [task_event(0, FINISH if job % 6 else FAIL, job=job) for job in range(7)]
    columns = ("job_id", "baseline_rate", "rate_ratio")
    expected = [
        (0, None, None),
        *((job, 1 / job, 0.0) for job in range(1, 6)),
        (6, 0.0, None),
    ]
    assert (
        result(
            workload.recurring_job_regressions,
            *columns,
            job_events=job_events,
            task_events=events,
        )
        == expected
    )


def test_usage_record_is_fully_attributed_to_attempt_and_period_by_start_time(result):
    usage = [usage_record(290, 890, cpu_rate=0.5)] * 2 + [
        usage_record(300, 450, canonical_memory_usage=0.25)
    ]
    tables = {
        "task_usage": usage,
        "task_events": [*run(290, 300, FAIL), *run(300, 600, FINISH)],
    }
    assert result(workload.wasted_resources, **tables) == [
        (1, FAIL, 1, 300, 0),
        (1, FINISH, 1, 0, 37.5),
    ]
    expected = [
        (7, 0, 1, 0, 1, 0, 0),
        (7, us(300), 0, 0.125, 2, 1, 0.5),
        (7, us(600), None, None, 1, 0, 0),
    ]
    assert result(fleet.machine_load_and_failures, **tables) == expected


def test_memory_pressure_lookback_and_high_band_bounds_are_inclusive(result):
    peaks = [
        (700, 0.25),
        (1_000, 0.5),
        (900, 0.75),
        (900, 0.125),
        (700 - MICROSECOND_S, 0.75),
    ]
    usage = [
        usage_record(0, end, task, maximum_memory_usage=peak)
        for task, (end, peak) in enumerate(peaks)
    ]
    events = [
        task_event(1_000, FAIL if task else FINISH, task, memory_request=0.5)
        for task in range(5)
    ]
    expected = [("high", FAIL, 1, 0.5), ("high", FINISH, 1, 0.5)]
    expected += [(band, FAIL, 1, 1.0) for band in ("low", "over", "unmeasured")]
    assert (
        result(workload.memory_pressure_outcomes, task_usage=usage, task_events=events)
        == expected
    )


def test_uptime_extends_to_last_machine_event_and_ignores_repeated_removal(result):
    machine_events = [
        machine_event(0, ADDED),
        machine_event(30, REMOVED),
        machine_event(40, REMOVED),
        machine_event(80, ADDED),
        machine_event(100, ADDED, 8),
    ]
    expected = [(7, us(50), 1, 0.5, us(50), 1), (8, 0, 0, None, None, 0)]
    assert (
        result(
            fleet.machine_reliability,
            machine_events=machine_events,
            task_events=[task_event(0, FAIL)],
        )
        == expected
    )


def test_event_joins_to_attribute_as_of_event_time_unless_deleted(result):
    attributes = [
        attribute(10, 7, "x"),
        attribute(20, 7, "x", deleted=True),
        attribute(30, 7, None),
    ]
    events = [
        task_event(9, FAIL),
        task_event(10, FAIL),
        task_event(19, FINISH),
        task_event(20, FAIL),
        task_event(30, KILL),
    ]
    expected = [("a", None, 1, 1, 1, 1.0), ("a", "x", 1, 2, 1, 0.5)]
    assert (
        result(
            fleet.failure_rate_by_attribute,
            machine_attributes=attributes,
            task_events=events,
        )
        == expected
    )


def test_peak_cpu_commitment_treats_attempt_end_as_exclusive(result):
    attempts = [
        (0, 10, EVICT, 0.5),
        (10, 20, FINISH, 0.25),
        (15, 20, FINISH, None),
        (15, 15, EVICT, 9),
    ]
    events = [
        task_event(start, SCHEDULE, task, cpu_request=cpu)
        for task, (start, _, _, cpu) in enumerate(attempts)
    ]
    events += [
        task_event(end, outcome, task)
        for task, (_, end, outcome, _) in enumerate(attempts)
    ]
    tables = {
        "task_events": events,
        "machine_events": [machine_event(0, ADDED, cpu_capacity=0.25)],
    }
    assert result(fleet.machine_peak_commitment, **tables) == [(7, 2, 0.5, 1, 2.0)]


def test_incident_connects_cells_by_machine_or_job_and_excludes_single_failure_cells(
    result,
):
    cells = [(0, 1, 1), (1, 1, 2), (2, 2, 2), (4, 2, 2)]
    events = [
        task_event(120 * period, FAIL, 0, machine, job)
        for period, machine, job in [*cells, *cells, (3, 2, 2)]
    ]
    actual = result(
        causes.failure_incidents,
        "period_start_us",
        "incident_id",
        "incident_cells",
        task_events=events,
    )
    assert actual == [(0, 0, 3), (us(120), 0, 3), (us(240), 0, 3), (us(480), 3, 1)]


def test_failures_are_attributed_to_job_when_it_fails_on_every_machine(result):
    events = [
        task_event(0, outcome, 0, machine, job)
        for job, outcome in enumerate([FAIL, FINISH])
        for machine in (7, 8)
    ]
    expected = [
        ("job", 0, 2, 2, 1.5),
        ("job", 1, 2, 0, 0.5),
        ("machine", 7, 2, 1, 1.0),
        ("machine", 8, 2, 1, 1.0),
    ]
    assert result(models.machine_job_blame, task_events=events) == list(
        map(pytest.approx, expected)
    )


def test_finish_probability_covers_ten_attempts_in_thirty_transitions(result):
    lifecycles = [(0, 1, 4), (0, 1, 5), (0, 1, 3, 0, 1, 4)]
    events = [
        task_event(0, event_type, task)
        for task, lifecycle in enumerate(lifecycles)
        for event_type in lifecycle
    ]
    absorption_probability = 1 - 0.25**10
    (actual,) = result(models.task_finish_probability, task_events=events)
    assert actual == pytest.approx(
        (1, 9, absorption_probability * 2 / 3, absorption_probability / 3), rel=1e-9
    )


def test_machine_with_fewer_than_twenty_events_is_excluded_from_training_and_scoring(
    result,
):
    events = (
        [task_event(0, FAIL, 0, 1)] * 20
        + [task_event(0, FINISH, 0, 2)] * 20
        + [task_event(0, KILL, 0, 3)] * 19
    )
    score = pytest.approx(0.25 / 0.250001, rel=1e-9)
    assert result(
        models.machine_anomaly_scores, "machine_id", "score", task_events=events
    ) == [(1, score), (2, score)]


def test_watermark_uses_only_earlier_arrival_seconds_and_tolerates_clock_skew_up_to_delay(
    result,
):
    timings = [(0, 300), (0.999, 30.999), (200, 200)]
    messages = [
        {"broker_ts": at(arrival_s), "payload": wire_line(event_s, FAIL)}
        for arrival_s, event_s in timings
    ]
    expected = [
        (0, 3, 0, 1, 1),
        *((delay, 3, int(delay < 120), 0, 0) for delay in (10, 30, 60, 120, 300, 600)),
    ]
    assert result(feed.watermark_delay_tradeoff, topic_messages=messages) == expected
    assert result(feed.fast_clock_machines, topic_messages=messages) == [
        (7, 3, 2, 1, 300_000)
    ]


def test_longer_windows_produce_more_documents_with_lower_failure_rate_variance(result):
    messages = [{"payload": wire_line(0, FAIL)}, {"payload": wire_line(30, FINISH)}]
    expected = [
        (30 * slides, slides + 1, 2, slides, 0.5, (0.5 / (slides + 1)) ** 0.5)
        for slides in (1, 2, 4, 10, 20)
    ]
    assert result(feed.window_size_comparison, topic_messages=messages) == list(
        map(pytest.approx, expected)
    )


def test_reconciliation_strips_whitespace_from_log_lines_only(result):
    first = wire_line(0, FAIL)
    second = wire_line(59, FAIL)
    lines = [
        {"line_text": text} for text in (first, f"\xa0{first}\r", second, "no time")
    ]
    messages = [
        {"payload": text} for text in (first, f" {first}", second, second, second, None)
    ]
    assert result(
        feed.log_topic_reconciliation, log_lines=lines, topic_messages=messages
    ) == [(START, 3, 5, 1, 3)]


def test_jobs_outside_top_five_share_one_bucket_and_jobs_without_failures_are_excluded(
    result,
):
    writes = [
        document_write(job, job=job, failures=({8: 3, 9: 0}.get(job, 1), 0, 0))
        for job in range(1, 10)
    ]
    expected = [
        (START, 1, 8, 1, 3),
        *((START, job + 1, job, 1, 1) for job in range(1, 5)),
        (START, 6, None, 3, 3),
    ]
    assert result(dashboard.top_jobs_over_time, metric_writes=writes) == expected

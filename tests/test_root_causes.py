"""Tests that each kind of fault injected into a healthy cluster ranks as the top root cause of its failure spike."""

from __future__ import annotations

import random

import pytest

from faultlens.functions.clock import MINUTE_US
from faultlens.functions.events import FAIL, FINISH, MACHINE_ADDED, MACHINE_REMOVED
from faultlens.plans.causes import failure_spike_root_causes
from tests.rows import values, write_tables

PERIOD_US = 5 * MINUTE_US
MACHINES = range(40)
JOBS = range(20)
TASKS = range(5)
RACK = MACHINES[:8]
UPGRADED = MACHINES[10:18]
OVERLOADED = MACHINES[20:28]

# Maps a period to a predicate selecting the events that are forced to fail.
INJECTED_FAULTS = {
    4: lambda event: event["job_id"] == 0,
    5: lambda event: event["job_id"] == 0,
    10: lambda event: event["machine_id"] in RACK,
    15: lambda event: event["machine_id"] in UPGRADED,
    25: lambda event: event["task_index"] == 0,
    30: lambda event: event["machine_id"] in OVERLOADED,
}


def task_events(faults: dict) -> list[dict]:
    rng, events = random.Random(1), []
    for index in range(36 * 300):
        period = index // 300
        event = {
            "time_us": period * PERIOD_US + rng.randrange(PERIOD_US),
            "machine_id": rng.choice(MACHINES),
            "job_id": rng.choice([*JOBS, 0, 0, 0, 0]),
            "task_index": rng.choice(TASKS),
        }
        is_failure = index % 10 == 0 or (period in faults and faults[period](event))
        events.append({**event, "event_type": FAIL if is_failure else FINISH})
    return events


def cluster(folder, faults: dict) -> str:
    added = {
        "time_us": 0,
        "event_type": MACHINE_ADDED,
        "cpu_capacity": 0.5,
        "memory_capacity": 0.5,
    }
    removed = {"time_us": 10 * PERIOD_US, "event_type": MACHINE_REMOVED}
    old_kernel = {"time_us": 0, "attribute_name": "kernel", "attribute_value": "1"}
    new_kernel = {**old_kernel, "time_us": 15 * PERIOD_US, "attribute_value": "2"}
    disk_constraint = {
        "task_index": 0,
        "attribute_name": "disks",
        "comparison_operator": 3,
        "attribute_value": "4",
    }
    high_cpu_usage = {
        "start_time_us": 30 * PERIOD_US,
        "end_time_us": 31 * PERIOD_US,
        "cpu_rate": 0.45,
    }

    def make_machine_rows(machines, row):
        return [{"machine_id": machine, **row} for machine in machines]

    return write_tables(
        folder,
        task_events=task_events(faults),
        job_events=[{"time_us": 0, "job_id": 0, "user_hash": "ann"}],
        machine_events=make_machine_rows(MACHINES, added)
        + make_machine_rows(RACK, removed) * 2,
        machine_attributes=make_machine_rows(MACHINES, old_kernel)
        + make_machine_rows(UPGRADED, new_kernel),
        task_constraints=[{"job_id": job, **disk_constraint} for job in JOBS] * 2,
        task_usage=make_machine_rows(OVERLOADED, high_cpu_usage),
    )


def test_each_injected_fault_is_ranked_first(spark, tmp_path):
    top_df = failure_spike_root_causes(
        spark, cluster(tmp_path, INJECTED_FAULTS)
    ).filter("rank_no = 1")
    actual = values(
        top_df,
        "spike_start_us",
        "spike_end_us",
        "cause_kind",
        "cause",
        "fail_rate",
        "explained_share",
    )
    assert [
        (start // PERIOD_US, end // PERIOD_US, kind, cause)
        for start, end, kind, cause, *_ in actual
    ] == [
        (4, 6, "job", "job 0 of user ann"),
        (
            10,
            11,
            "machine_removal",
            f"machines removed in the period from {10 * PERIOD_US}",
        ),
        (15, 16, "attribute_change", "kernel set to 2"),
        (25, 26, "constraint", "disks > 4"),
        (30, 31, "load", "cpu load of at least 80% of capacity"),
    ]
    assert [(rate, share) for *_, rate, share in actual] == [
        (1.0, pytest.approx(1, abs=0.15))
    ] * 5


def test_healthy_cluster_has_no_spikes(spark, tmp_path):
    assert failure_spike_root_causes(spark, cluster(tmp_path, {})).isEmpty()

"""Generate small edge-case tables with nulls, ties, duplicates, very large IDs and malformed lines.

All values, including the corrupted text, are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

from faultlens.functions.clock import MINUTE_US, SECOND_US, to_unix_micros
from faultlens.schemas import METRICS_INDEX, TRACE_LAYOUTS, WIRE_LAYOUT, Layout
from tests.rows import document_write, write_tables

# Timestamps use coarse intervals plus a small jitter, so ties and exact boundary values are common.
_TRACE_START_US = 820_800_000_000 - 20 * MINUTE_US
_TRACE_JITTER_US = (0, 0, 0, 1, -1, SECOND_US, SECOND_US + 1, 2 * SECOND_US)
_LIVE_START = datetime(2024, 3, 11, 1, 56, tzinfo=UTC)
_LIVE_LAGS_MS = (-30_001, -30_000, 0, 0, 0, 1, 30_000, 60_000, 150_000, 600_000)
_DOCUMENT_STARTS = (
    datetime(2024, 3, 9, 23, 57, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 57, tzinfo=UTC),
)

_JOBS = (1, 1, 1, 1, 2, 3, 4, 5, 6, -7, 2**53 + 1)
_MACHINES = (10, 10, 10, 10, 11, 12, 13, 0, 2**62)
_USERS = (
    "ann",
    "ann",
    "Ann",
    "ann ",
    "a,b",
    "",
    "zoë",
    "\U0001f600",
    "\uff5e",
    "x" * 2_000,
)
_ATTRIBUTE_NAMES = ("kernel", "kernel", "Kernel", "disks", "")
_ATTRIBUTE_VALUES = (
    "",
    "0",
    "1",
    "2",
    "02",
    "10",
    "-1",
    " 2",
    "abc",
    "9" * 18,
    "9" * 19,
)
_INDICES = (
    *[METRICS_INDEX] * 4,
    f"{METRICS_INDEX}_replay",
    f"{METRICS_INDEX}-a/b=c",
    "taskXeventsXmetrics",
    "007",
    "",
)
_RAW_VALUES_BY_TYPE = {
    "bigint": (
        "7",
        "7.0",
        "7.9",
        "7.",
        "+7",
        "-7",
        " 7\t",
        "007",
        ".5",
        "1e3",
        "\u0667",
        "\xa07",
        "9" * 19,
        "x",
        "",
    ),
    "float": (
        "0.5",
        ".5",
        "5.",
        "1e-3",
        "-2E+2",
        " 1 ",
        "NaN",
        "Infinity",
        "-Infinity",
        "1f",
        "0x1p3",
        ".",
    ),
    "boolean": ("0", "1", "t", "TRUE", " no ", "Y", "1.0", "on", ""),
    "string": ("ann", "", " ", '"a,b"', "zoë"),
}


class _RandomRowGenerator(random.Random):
    def pick(self, *choices, nulls: float = 0.05):
        return None if self.random() < nulls else self.choice(choices)

    def rows(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        """Generate ``count`` rows, duplicate every tenth row and shuffle the result."""
        records = [make_row() for _ in range(count)]
        return self.sample(records + records[::10], len(records + records[::10]))

    def trace_time(self) -> int | None:
        return self.pick(
            _TRACE_START_US
            + self.randrange(40) * MINUTE_US
            + self.choice(_TRACE_JITTER_US)
        )

    def share(self) -> float | None:
        return self.pick(0.0, 0.0625, 0.125, 0.25, 0.5, nulls=0.1)

    def task(self) -> dict:
        return {"job_id": self.pick(*_JOBS), "task_index": self.pick(0, 0, 1, 2)}

    def event_type(self) -> int | None:
        return self.pick(0, 1, 1, 1, 1, 2, 2, 3, 3, 3, 4, 5, 8, -1)

    def task_event(self) -> dict:
        return {
            **self.task(),
            "time_us": self.trace_time(),
            "machine_id": self.pick(*_MACHINES),
            "event_type": self.event_type(),
            "user_hash": self.pick(*_USERS),
            "scheduling_class": self.pick(0, 1, 3),
            "priority": self.pick(0, 1, 2, 9, 11, 450),
            "cpu_request": self.share(),
            "memory_request": self.share(),
            "disk_space_request": self.pick(1e-30, 0.1, 3e38),
            "different_machines_restriction": self.pick(True, False),
            "shard_no": self.choice((159, 161, 162)),
        }

    def job_event(self) -> dict:
        return {
            "time_us": self.trace_time(),
            "job_id": self.pick(*_JOBS[1:], *range(20, 30)),
            "event_type": self.pick(0, 0, 0, 1, 3, 4, 5, 7),
            "user_hash": self.pick(*_USERS, nulls=0.3),
            "logical_job_name": self.pick(*["nightly"] * 8, "Nightly"),
        }

    def machine_event(self) -> dict:
        return {
            "time_us": self.trace_time(),
            "machine_id": self.pick(*_MACHINES[:-1], 99),
            "event_type": self.pick(0, 1, 2),
            "platform_id": self.pick("p", "P", "", nulls=0.2),
            "cpu_capacity": self.share(),
            "memory_capacity": self.share(),
        }

    def attribute(self) -> dict:
        return {
            "time_us": self.trace_time(),
            "machine_id": self.pick(*_MACHINES, *range(90, 99)),
            "attribute_name": self.pick(*_ATTRIBUTE_NAMES),
            "attribute_value": self.pick(*_ATTRIBUTE_VALUES, nulls=0.15),
            "attribute_deleted": self.pick(False, False, False, True),
        }

    def constraint(self) -> dict:
        return {
            "job_id": self.pick(*_JOBS),
            "task_index": self.pick(*range(25)),
            "comparison_operator": self.pick(0, 1, 1, 2, 3, 4),
            "attribute_name": self.pick(*_ATTRIBUTE_NAMES, "unknown"),
            "attribute_value": self.pick(*_ATTRIBUTE_VALUES),
        }

    def usage(self) -> dict:
        start = self.trace_time()
        end = self.pick(
            (start or _TRACE_START_US)
            + self.choice((-1, 0, SECOND_US, MINUTE_US, 5 * MINUTE_US))
        )
        metrics = {
            field.name: self.share()
            for field in TRACE_LAYOUTS["task_usage"]
            if field.type == "float"
        }
        keys = {**self.task(), "machine_id": self.pick(*_MACHINES)}
        return {"start_time_us": start, "end_time_us": end, **keys, **metrics}

    def line(self, layout: Layout, **overrides) -> str:
        """Generate a CSV line that usually applies ``overrides`` and is sometimes truncated or otherwise malformed."""
        fields = [
            (
                str(overrides[field.name]).replace("None", "")
                if field.name in overrides and self.random() < 0.95
                else self.choice(_RAW_VALUES_BY_TYPE[field.type])
            )
            for field in layout
        ]
        record = ",".join(fields)
        return self.choice(
            (
                *[record] * 20,
                record + ",extra",
                record[: self.randrange(40)],
                "",
                "  ",
                "\t",
                "junk",
            )
        )

    def live_line(self, sent_at: datetime) -> str:
        valid_time_ms = to_unix_micros(sent_at) // 1_000 - self.choice(_LIVE_LAGS_MS)
        time_ms = self.pick(
            *[valid_time_ms] * 60, 0, -1, 253_402_300_800_000, 2**63 - 1
        )
        machine = self.pick(*_MACHINES)
        return self.line(
            WIRE_LAYOUT,
            time_ms=time_ms,
            machine_id=machine,
            event_type=self.event_type(),
            **self.task(),
        )

    def message(self) -> dict:
        sent_at = _LIVE_START + timedelta(seconds=15 * self.randrange(32))
        payload = self.pick(self.live_line(sent_at).encode())
        return {
            "partition_id": self.randrange(2),
            "broker_ts": sent_at,
            "payload": payload,
        }

    def log_line(self) -> dict:
        modified_at = _LIVE_START + timedelta(
            minutes=self.choice((0, 4, 8)), microseconds=self.choice((0, 1))
        )
        prefix = self.choice(("", "", " ", "\xa0\t", "\u200b"))
        suffix = self.choice(("", "", "\r", "\u3000 ", "\x1f"))
        text = prefix + self.live_line(modified_at) + suffix
        return {
            "file_name": f"{modified_at:%H%M%S%f}.log",
            "file_modified_at": modified_at,
            "line_text": text,
        }

    def trace_line(self) -> dict:
        table = self.choice(
            (
                "task_events",
                "task_usage",
                "task_usage",
                "machine_events",
                "job_events",
                "other",
            )
        )
        shard_no = 0 if table == "machine_events" else self.choice((159, 160, 164))
        extension = self.choice((*[".csv.gz"] * 6, ".csv", ".csv.gz.tmp"))
        text = self.line(TRACE_LAYOUTS.get(table, WIRE_LAYOUT))
        return {
            "file_path": f"{table}/part-{shard_no:05}-of-00500{extension}",
            "line_text": text,
        }

    def write(self) -> dict:
        start = self.choice(_DOCUMENT_STARTS) + timedelta(
            seconds=30 * self.randrange(10)
        )
        failures = tuple(self.choice((0, 0, 0, 1, 2)) for _ in range(3))
        events = max(1, sum(failures) + self.randrange(3))
        machine = self.choice((*_MACHINES, self.randrange(20)))
        return document_write(
            0,
            start,
            machine,
            self.choice(_JOBS),
            events,
            failures,
            self.choice(_INDICES),
        )


def _with_unique_ids(rows: list[dict], column: str) -> list[dict]:
    """Assign unique, non-contiguous IDs large enough to expose multiplication overflow and double precision loss."""
    return [{**row, column: 2**60 + 3 * position} for position, row in enumerate(rows)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _RandomRowGenerator(seed)
    outage = [
        {
            "time_us": _TRACE_START_US + n * SECOND_US // 2,
            "machine_id": n,
            "event_type": 1,
        }
        for n in range(8, 20)
    ]
    old_messages = [
        {
            "partition_id": 0,
            "broker_ts": _LIVE_START - timedelta(minutes=31),
            "payload": b",,,,10",
        }
    ]
    return write_tables(
        data_dir,
        task_events=_with_unique_ids(
            generator.rows(2_000, generator.task_event), "seq"
        ),
        job_events=generator.rows(150, generator.job_event),
        machine_events=generator.rows(120, generator.machine_event) + outage,
        machine_attributes=generator.rows(400, generator.attribute),
        task_constraints=generator.rows(400, generator.constraint),
        task_usage=generator.rows(500, generator.usage),
        trace_lines=_with_unique_ids(
            generator.rows(400, generator.trace_line), "line_id"
        ),
        log_lines=_with_unique_ids(generator.rows(400, generator.log_line), "line_id"),
        topic_messages=_with_unique_ids(
            generator.rows(1_200, generator.message) + old_messages, "msg_offset"
        ),
        metric_writes=_with_unique_ids(
            generator.rows(1_200, generator.write), "write_id"
        ),
    )

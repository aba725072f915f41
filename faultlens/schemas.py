"""Layouts of the six trace tables and schemas of the raw and stored tables."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """A positional CSV field. Mandatory fields are audited but not enforced."""

    name: str
    type: str
    mandatory: bool = False


Layout = tuple[Field, ...]

# Fields of each trace table, in CSV column order.
TRACE_LAYOUTS: dict[str, Layout] = {
    "task_events": (
        Field("time_us", "bigint", mandatory=True),
        Field("missing_info", "bigint"),
        Field("job_id", "bigint", mandatory=True),
        Field("task_index", "bigint", mandatory=True),
        Field("machine_id", "bigint"),
        Field("event_type", "bigint", mandatory=True),
        Field("user_hash", "string"),
        Field("scheduling_class", "bigint"),
        Field("priority", "bigint", mandatory=True),
        Field("cpu_request", "float"),
        Field("memory_request", "float"),
        Field("disk_space_request", "float"),
        Field("different_machines_restriction", "boolean"),
    ),
    "job_events": (
        Field("time_us", "bigint", mandatory=True),
        Field("missing_info", "bigint"),
        Field("job_id", "bigint", mandatory=True),
        Field("event_type", "bigint", mandatory=True),
        Field("user_hash", "string"),
        Field("scheduling_class", "bigint"),
        Field("job_name", "string"),
        Field("logical_job_name", "string"),
    ),
    "machine_events": (
        Field("time_us", "bigint", mandatory=True),
        Field("machine_id", "bigint", mandatory=True),
        Field("event_type", "bigint", mandatory=True),
        Field("platform_id", "string"),
        Field("cpu_capacity", "float"),
        Field("memory_capacity", "float"),
    ),
    "machine_attributes": (
        Field("time_us", "bigint", mandatory=True),
        Field("machine_id", "bigint", mandatory=True),
        Field("attribute_name", "string", mandatory=True),
        Field("attribute_value", "string"),
        Field("attribute_deleted", "boolean", mandatory=True),
    ),
    "task_constraints": (
        Field("time_us", "bigint", mandatory=True),
        Field("job_id", "bigint", mandatory=True),
        Field("task_index", "bigint", mandatory=True),
        Field("comparison_operator", "bigint", mandatory=True),
        Field("attribute_name", "string", mandatory=True),
        Field("attribute_value", "string"),
    ),
    "task_usage": (
        Field("start_time_us", "bigint", mandatory=True),
        Field("end_time_us", "bigint", mandatory=True),
        Field("job_id", "bigint", mandatory=True),
        Field("task_index", "bigint", mandatory=True),
        Field("machine_id", "bigint", mandatory=True),
        Field("cpu_rate", "float"),
        Field("canonical_memory_usage", "float"),
        Field("assigned_memory_usage", "float"),
        Field("unmapped_page_cache", "float"),
        Field("total_page_cache", "float"),
        Field("maximum_memory_usage", "float"),
        Field("disk_io_time", "float"),
        Field("local_disk_space_usage", "float"),
        Field("maximum_cpu_rate", "float"),
        Field("maximum_disk_io_time", "float"),
        Field("cycles_per_instruction", "float"),
        Field("memory_accesses_per_instruction", "float"),
        Field("sample_portion", "float"),
        Field("aggregation_type", "boolean"),
        Field("sampled_cpu_usage", "float"),
    ),
}

# Live events use the task event layout, with the timestamp in Unix milliseconds.
WIRE_LAYOUT: Layout = (
    Field("time_ms", "bigint", mandatory=True),
    *TRACE_LAYOUTS["task_events"][1:],
)

TASK_KEY = ("job_id", "task_index")
MACHINE_JOB_KEY = ("machine_id", "job_id")

# A metrics document holds the event counts for one machine, job and window.
DOCUMENT_LAYOUT: Layout = (
    Field("window_start", "string"),
    Field("window_end", "string"),
    Field("machine_id", "bigint"),
    Field("job_id", "bigint"),
    Field("total_events", "bigint"),
    Field("fail_count", "bigint"),
    Field("evict_count", "bigint"),
    Field("kill_count", "bigint"),
    Field("total_fail_count", "bigint"),
    Field("fail_rate", "double"),
    Field("doc_id", "string"),
)

# doc_id determines the other four columns. Including them in the key enables predicate pushdown on them.
DOCUMENT_KEY = ("window_start", "window_end", "machine_id", "job_id", "doc_id")

METRICS_INDEX = "task_events_metrics"
DEFAULT_TOPIC = "cluster-metrics"


def names(layout: Layout) -> list[str]:
    return [field.name for field in layout]


def to_ddl(layout: Layout) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in layout)


DOCUMENT_COLUMNS = names(DOCUMENT_LAYOUT)
DOCUMENT_SCHEMA = to_ddl(DOCUMENT_LAYOUT)

TABLE_SCHEMAS: dict[str, str] = {
    "task_events": f"seq bigint, {to_ddl(TRACE_LAYOUTS['task_events'])}, shard_no int",
    "job_events": f"seq bigint, {to_ddl(TRACE_LAYOUTS['job_events'])}",
    "machine_events": f"seq bigint, {to_ddl(TRACE_LAYOUTS['machine_events'])}",
    "machine_attributes": f"seq bigint, {to_ddl(TRACE_LAYOUTS['machine_attributes'])}",
    "task_constraints": to_ddl(TRACE_LAYOUTS["task_constraints"]),
    "task_usage": to_ddl(TRACE_LAYOUTS["task_usage"]),
    "trace_lines": "line_id bigint, file_path string, line_text string",
    "log_lines": "line_id bigint, file_name string, file_modified_at timestamp, line_text string",
    "topic_messages": "partition_id bigint, msg_offset bigint, broker_ts timestamp, payload binary",
    "metric_writes": f"write_id bigint, index_name string, written_at timestamp, {DOCUMENT_SCHEMA}",
}

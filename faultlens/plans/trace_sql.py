"""DuckDB SQL for the expected output of the trace jobs."""

from faultlens.plans.shared_sql import (
    PLACED_EVENTS,
    RATE_AGGREGATES,
    REPLAY_DELAYS,
    boolean_field,
    aggregate_documents,
    float_field,
    explode_windows,
    integer_field,
)
from faultlens.schemas import TRACE_LAYOUTS

_FIELD_PARSERS = {
    "bigint": integer_field,
    "float": float_field,
    "boolean": boolean_field,
    "string": "nullif(f[{}], '')".format,
}

_SHARD_LINES = r"""shard_lines AS (
    SELECT split_part(file_path, '/', 1) AS table_name, line_text, string_split(line_text, ',') AS f,
           regexp_extract(file_path, '/part-([0-9]+)', 1)::INTEGER AS shard_no,
           count(DISTINCT file_path) OVER (PARTITION BY split_part(file_path, '/', 1)) AS shards
    FROM trace_lines WHERE regexp_full_match(file_path, '[a-z_]+/part-[0-9]{5}-of-[0-9]{5}\.csv\.gz')
), filled AS (SELECT * FROM shard_lines WHERE replace(line_text, ' ', '') <> '')"""

_FIELD_REPORTS = " UNION ALL ".join(
    f"""
    SELECT table_name, shard_no, '{field.name}' AS column_name, {field.mandatory} AS mandatory, count(*) AS row_count,
           count(*) - count({_FIELD_PARSERS[field.type](position)}) AS null_count
    FROM taken WHERE table_name = '{table_name}' GROUP BY table_name, shard_no"""
    for table_name, fields in TRACE_LAYOUTS.items()
    for position, field in enumerate(fields, 1)
)

_USAGE_FIELDS = ", ".join(
    f"{_FIELD_PARSERS[field.type](position)} AS {field.name}"
    for position, field in enumerate(TRACE_LAYOUTS["task_usage"], 1)
)

_WINDOWED_EVENTS = f"""{PLACED_EVENTS}, timed AS (SELECT *, time_us // 1000 AS time_ms FROM placed
), windowed AS ({explode_windows("timed")})"""

TRACE_SHARD_INGEST = f"""
WITH {_SHARD_LINES}, taken AS (SELECT * FROM filled WHERE shards = 1 OR shard_no BETWEEN 160 AND 164)
{_FIELD_REPORTS}"""

TRACE_SCAN_TASK_USAGE = f"""
WITH {_SHARD_LINES}
SELECT shard_no, {_USAGE_FIELDS} FROM filled WHERE table_name = 'task_usage'"""

CLASSIFY_EVENTS = """
SELECT seq, job_id, machine_id, event_type,
       CASE event_type WHEN 0 THEN 'SUBMIT' WHEN 1 THEN 'SCHEDULE' WHEN 2 THEN 'EVICT' WHEN 3 THEN 'FAIL'
            WHEN 4 THEN 'FINISH' WHEN 5 THEN 'KILL' END AS event_name,
       coalesce(event_type IN (2, 3, 5), false) AS is_failure
FROM task_events"""

MANDATORY_AUDIT = """
SELECT seq,
       if(time_us IS NULL, ['time_us'], []) || if(job_id IS NULL, ['job_id'], [])
           || if(task_index IS NULL, ['task_index'], []) || if(event_type IS NULL, ['event_type'], [])
           || if(priority IS NULL, ['priority'], []) AS missing_fields,
       len(missing_fields) = 0 AS is_complete
FROM task_events"""

STAMP_INGEST_TIME = "SELECT seq, 1704067200000 AS time_ms, * EXCLUDE (seq, time_us, shard_no) FROM task_events"

EVENT_GAPS_AND_DELAYS = f"""
WITH {REPLAY_DELAYS}
SELECT seq, time_us, gap_us, coalesce(gap_us > 2000000, false) AS capped, (base_us * 100)::BIGINT AS delay_us
FROM delays"""

TRACE_REPLAY_TO_LOG = f"""
WITH {REPLAY_DELAYS}
SELECT seq, (1704067200000 + (sum(base_us) OVER (ORDER BY seq) - base_us) // 1000)::BIGINT AS time_ms,
       job_id, task_index, machine_id, event_type
FROM delays"""

FAILURE_METRICS = f"""
WITH {_WINDOWED_EVENTS}
{aggregate_documents("windowed")}"""

TRACE_METRICS_BACKFILL = FAILURE_METRICS

TRACE_METRICS_INCREMENTAL = f"""
WITH {_WINDOWED_EVENTS}
SELECT start_ms * 1000 AS window_start_us, machine_id, job_id, {RATE_AGGREGATES}, count(DISTINCT shard_no) AS shard_count
FROM windowed GROUP BY start_ms, machine_id, job_id"""

_TASK_SETTING_COLUMNS = (
    "user_hash",
    "scheduling_class",
    "priority",
    "cpu_request",
    "memory_request",
)

TRACE_CLEANSE = f"""
WITH merged AS (
    SELECT min(seq) AS seq, count(*) AS copies, * EXCLUDE (seq, shard_no) FROM task_events
    WHERE time_us IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT *, {", ".join(f"last_value({name} IGNORE NULLS) OVER life AS new_{name}" for name in _TASK_SETTING_COLUMNS)},
           lag(CASE WHEN event_type BETWEEN 0 AND 5 THEN [event_type, machine_id] END IGNORE NULLS) OVER life AS state
    FROM merged WINDOW life AS (PARTITION BY job_id, task_index ORDER BY time_us, seq)
), placed AS (
    SELECT *, coalesce(machine_id, if(event_type BETWEEN 2 AND 5 AND state[1] = 1, state[2], NULL)) AS new_machine_id
    FROM filled)
SELECT seq, time_us, job_id, task_index, new_machine_id AS machine_id, event_type,
       {", ".join(f"new_{name} AS {name}" for name in _TASK_SETTING_COLUMNS)}, copies,
       {" + ".join(f"(p.{name} IS DISTINCT FROM new_{name})::INT" for name in ("machine_id", *_TASK_SETTING_COLUMNS))}
           AS filled_fields
FROM placed p"""

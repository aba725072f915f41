"""Shared DuckDB SQL fragments. Those that define CTEs belong in a ``WITH`` clause."""


def integer_field(position: int) -> str:
    """Return SQL that parses the field at 1-based ``position`` in the list ``f`` as an integer."""
    return rf"TRY_CAST(regexp_extract(f[{position}], '^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$', 1) AS BIGINT)"


def float_field(position: int) -> str:
    float_pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
    return rf"TRY_CAST(regexp_extract(f[{position}], '^[\s\v]*({float_pattern})[\s\v]*$', 1) AS FLOAT)"


def boolean_field(position: int) -> str:
    return rf"""CASE WHEN regexp_full_match(lower(f[{position}]), '[\s\v]*(1|t|true|y|yes)[\s\v]*') THEN true
        WHEN regexp_full_match(lower(f[{position}]), '[\s\v]*(0|f|false|n|no)[\s\v]*') THEN false END"""


def with_wire_fields(relation: str) -> str:
    """Return SQL that adds the main fields parsed from ``line``. ``time_ms`` is null outside years 1970 to 9999."""
    return f"""
    SELECT *, CASE WHEN {integer_field(1)} BETWEEN 0 AND 253402300799999 THEN {integer_field(1)} END AS time_ms,
           {integer_field(3)} AS job_id, {integer_field(4)} AS task_index,
           {integer_field(5)} AS machine_id, {integer_field(6)} AS event_type
    FROM (SELECT *, string_split(line, ',') AS f FROM {relation})"""


def explode_windows(relation: str) -> str:
    """Return SQL that explodes each row of ``relation`` into its four sliding windows, keyed by ``start_ms``."""
    return f"SELECT *, (time_ms // 30000 - unnest([0, 1, 2, 3])) * 30000 AS start_ms FROM {relation}"


def aggregate_documents(windowed_relation: str) -> str:
    return f"""
    SELECT strftime(epoch_ms(start_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
           strftime(epoch_ms(start_ms + 120000), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
           machine_id, job_id, {COUNTS_BY_TYPE},
           fail_count + evict_count + kill_count AS total_fail_count, total_fail_count / total_events AS fail_rate,
           window_start || '_' || machine_id || '_' || job_id AS doc_id
    FROM {windowed_relation} GROUP BY start_ms, machine_id, job_id"""


FAILURE_COUNT = "count(*) FILTER (event_type IN (2, 3, 5))"
RATE_AGGREGATES = f"count(*) AS total_events, {FAILURE_COUNT} AS total_fail_count, {FAILURE_COUNT} / count(*) AS fail_rate"
COUNTS_BY_TYPE = """count(*) AS total_events, count(*) FILTER (event_type = 3) AS fail_count,
    count(*) FILTER (event_type = 2) AS evict_count, count(*) FILTER (event_type = 5) AS kill_count"""
HAS_KEYS = "machine_id IS NOT NULL AND job_id IS NOT NULL"
HAS_TASK = "job_id IS NOT NULL AND task_index IS NOT NULL"

STRIPPED_LOG = r"""stripped AS (
    SELECT *, regexp_replace(line_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS line FROM log_lines)"""

VALID_MESSAGES = f"""texts AS (
    SELECT *, decode(payload) AS line, epoch_ms(broker_ts) // 3600000 * 3600000 AS hour_ms FROM topic_messages
), parsed AS ({with_wire_fields("texts")}
), kept AS (SELECT * FROM parsed WHERE time_ms IS NOT NULL AND {HAS_KEYS})"""

HOURLY_WATERMARKS = f"""{VALID_MESSAGES}, hours AS (
    SELECT hour_ms,
           max(max(time_ms)) OVER (ORDER BY hour_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000
               AS watermark_ms,
           max(max(time_ms)) OVER (ORDER BY hour_ms) - 30000 AS next_watermark_ms
    FROM kept GROUP BY hour_ms
), windowed AS ({explode_windows("kept JOIN hours USING (hour_ms)")}
), counted AS (SELECT * FROM windowed WHERE watermark_ms IS NULL OR start_ms + 120000 > watermark_ms)"""

CURRENT_DOCUMENTS = """latest AS (
    SELECT *, strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_ts FROM metric_writes
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC) = 1
), docs AS (SELECT * FROM latest WHERE index_name = 'task_events_metrics')"""

DOCUMENT_FIELDS = """window_start, window_end, machine_id, job_id, total_events, fail_count, evict_count, kill_count,
    total_fail_count, fail_rate, doc_id"""

PLACED_EVENTS = (
    f"placed AS (SELECT * FROM task_events WHERE time_us IS NOT NULL AND {HAS_KEYS})"
)

ATTEMPTS = f"""steps AS (
    SELECT *, lead(time_us) OVER life AS next_us, lead(event_type) OVER life AS next_type,
           lead(machine_id) OVER life AS next_machine_id
    FROM task_events WHERE event_type BETWEEN 1 AND 5 AND time_us IS NOT NULL AND {HAS_TASK}
    WINDOW life AS (PARTITION BY job_id, task_index ORDER BY time_us, seq)
), runs AS (
    SELECT *, CASE WHEN next_type > 1 THEN next_us END AS end_us, CASE WHEN next_type > 1 THEN next_type END AS outcome
    FROM steps WHERE event_type = 1)"""

TRANSITIONS = f"""moves AS (
    SELECT job_id, task_index, event_type AS from_type,
           lead(event_type) OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS to_type
    FROM task_events WHERE event_type BETWEEN 0 AND 5 AND time_us IS NOT NULL AND {HAS_TASK}
    QUALIFY to_type IS NOT NULL)"""

REPLAY_DELAYS = """gaps AS (
    SELECT *, lead(time_us) OVER (ORDER BY seq) - time_us AS gap_us FROM task_events WHERE time_us IS NOT NULL
), delays AS (
    SELECT *, CASE WHEN gap_us > 2000000 THEN 1000000 + (seq::HUGEINT * 7919 % 1000001 + 1000001) % 1000001
                   WHEN gap_us > 0 THEN gap_us * 1000 ELSE 0 END AS base_us
    FROM gaps)"""

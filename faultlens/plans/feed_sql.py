"""DuckDB SQL for the topic message analyses."""

from faultlens.plans.shared_sql import (
    HOURLY_WATERMARKS,
    VALID_MESSAGES,
    RATE_AGGREGATES,
    STRIPPED_LOG,
    boolean_field,
    float_field,
    explode_windows,
    integer_field,
    with_wire_fields,
)

PARSE_WIRE_EVENTS = f"""
WITH {VALID_MESSAGES}
SELECT partition_id, msg_offset, {integer_field(1)} AS time_ms, {integer_field(2)} AS missing_info,
       job_id, task_index, machine_id, event_type, f[7] AS user_hash,
       {integer_field(8)} AS scheduling_class, {integer_field(9)} AS priority,
       {float_field(10)} AS cpu_request, {float_field(11)} AS memory_request, {float_field(12)} AS disk_space_request,
       {boolean_field(13)} AS different_machines_restriction, epoch_ms(parsed.time_ms) AS event_ts
FROM parsed"""

LATE_EVENTS = f"""
WITH {HOURLY_WATERMARKS}
SELECT partition_id, msg_offset, machine_id, job_id, event_type, epoch_ms(time_ms) AS event_ts,
       epoch_ms(watermark_ms) AS watermark_ts, count(*)::INTEGER AS windows_missed
FROM windowed WHERE start_ms + 120000 <= watermark_ms GROUP BY ALL"""

WATERMARK_DELAY_TRADEOFF = f"""
WITH {VALID_MESSAGES}, batched AS (SELECT *, epoch_ms(broker_ts) // 1000 AS batch FROM kept
), marks AS (
    SELECT batch, max(max(time_ms)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_ms
    FROM batched GROUP BY batch
), delays AS (SELECT unnest([0, 10, 30, 60, 120, 300, 600]) AS delay_seconds
), judged AS (
    SELECT delay_seconds, event_type, count(*) FILTER (start_ms + 120000 <= mark_ms - delay_seconds * 1000) AS missed
    FROM ({explode_windows("batched JOIN marks USING (batch)")}), delays
    GROUP BY delay_seconds, partition_id, msg_offset, event_type)
SELECT delay_seconds, count(missed) AS total_events, count(*) FILTER (missed BETWEEN 1 AND 3) AS partly_late,
       count(*) FILTER (missed = 4) AS wholly_late,
       count(*) FILTER (missed = 4 AND event_type IN (2, 3, 5)) AS lost_failures
FROM delays LEFT JOIN judged USING (delay_seconds) GROUP BY delay_seconds"""

WINDOW_SIZE_COMPARISON = f"""
WITH {VALID_MESSAGES}, sized AS (
    SELECT time_ms, machine_id, job_id, event_type, unnest([30, 60, 120, 300, 600]) AS window_seconds FROM kept
), windowed AS (SELECT *, time_ms // 30000 - unnest(range(window_seconds // 30)) AS slide FROM sized
), docs AS (SELECT window_seconds, {RATE_AGGREGATES} FROM windowed GROUP BY window_seconds, slide, machine_id, job_id)
SELECT window_seconds, count(*) AS doc_count, count(*) FILTER (total_events = 1) AS single_event_docs,
       count(*) FILTER (fail_rate > 0) AS failing_docs, avg(fail_rate) AS avg_fail_rate,
       stddev_pop(fail_rate) AS stddev_fail_rate
FROM docs GROUP BY window_seconds"""

LOG_TOPIC_RECONCILIATION = f"""
WITH {STRIPPED_LOG}, sides AS (
    SELECT line, true AS in_log FROM stripped UNION ALL SELECT decode(payload), false FROM topic_messages
), texts AS (
    SELECT time_ms, count(*) FILTER (in_log) AS l, count(*) FILTER (NOT in_log) AS t
    FROM ({with_wire_fields("sides")}) WHERE time_ms IS NOT NULL GROUP BY line, time_ms)
SELECT epoch_ms(time_ms // 60000 * 60000) AS minute_start, sum(l)::BIGINT AS logged, sum(t)::BIGINT AS delivered,
       sum(greatest(l - t, 0))::BIGINT AS missing, sum(greatest(t - l, 0))::BIGINT AS surplus
FROM texts GROUP BY 1"""

FAST_CLOCK_MACHINES = f"""
WITH {VALID_MESSAGES}, leads AS (SELECT machine_id, time_ms - epoch_ms(broker_ts) AS ahead_ms FROM kept)
SELECT machine_id, count(*) AS total_events, count(*) FILTER (ahead_ms > 0) AS events_ahead,
       count(*) FILTER (ahead_ms > 30000) AS beyond_delay, max(ahead_ms) AS max_ahead_ms
FROM leads GROUP BY machine_id HAVING max(ahead_ms) > 0"""

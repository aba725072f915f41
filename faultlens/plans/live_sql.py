"""DuckDB SQL for the expected output of the streaming jobs."""

from faultlens.plans.shared_sql import (
    FAILURE_COUNT,
    HAS_KEYS,
    HAS_TASK,
    HOURLY_WATERMARKS,
    VALID_MESSAGES,
    RATE_AGGREGATES,
    REPLAY_DELAYS,
    STRIPPED_LOG,
    aggregate_documents,
    explode_windows,
    with_wire_fields,
)

STREAM_FAILURE_METRICS = f"""
WITH {VALID_MESSAGES}, windowed AS ({explode_windows("kept")})
{aggregate_documents("windowed")}"""

STREAM_METRICS_RESUME = f"""
WITH {HOURLY_WATERMARKS}
{aggregate_documents("counted")}"""

STREAM_METRIC_UPDATES = f"""
WITH {HOURLY_WATERMARKS}, totals AS (
    SELECT epoch_ms(hour_ms) AS delivery_hour, epoch_ms(start_ms) AS window_start, machine_id, job_id,
           (sum(count(*)) OVER so_far)::BIGINT AS total_events,
           (sum({FAILURE_COUNT}) OVER so_far)::BIGINT AS total_fail_count
    FROM counted GROUP BY hour_ms, start_ms, machine_id, job_id
    WINDOW so_far AS (PARTITION BY start_ms, machine_id, job_id ORDER BY hour_ms))
SELECT *, total_fail_count / total_events AS fail_rate FROM totals"""

STREAM_CLOSED_WINDOWS = f"""
WITH {HOURLY_WATERMARKS}, closing AS (
    SELECT *, (SELECT min(h.hour_ms) FROM hours h WHERE h.next_watermark_ms >= c.start_ms + 120000) AS closed_ms
    FROM counted c)
SELECT epoch_ms(start_ms) AS window_start, machine_id, job_id, epoch_ms(closed_ms) AS closed_hour, {RATE_AGGREGATES}
FROM closing WHERE closed_ms IS NOT NULL GROUP BY start_ms, machine_id, job_id, closed_ms"""

STREAM_DEDUP_METRICS = f"""
WITH {VALID_MESSAGES}, once AS (SELECT DISTINCT payload, time_ms, machine_id, job_id, event_type FROM kept)
SELECT epoch_ms(start_ms) AS window_start, machine_id, job_id, {RATE_AGGREGATES}
FROM ({explode_windows("once")}) GROUP BY start_ms, machine_id, job_id"""

STREAM_PLATFORM_FAILURES = f"""
WITH {VALID_MESSAGES}, platforms AS (
    SELECT machine_id, platform_id FROM machine_events WHERE time_us IS NOT NULL AND platform_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, seq DESC) = 1)
SELECT epoch_ms(start_ms) AS window_start, platform_id, {RATE_AGGREGATES}
FROM ({explode_windows("kept LEFT JOIN platforms USING (machine_id)")}) GROUP BY start_ms, platform_id"""

STREAM_FAILURE_BURSTS = f"""
WITH {VALID_MESSAGES}, gaps AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY machine_id ORDER BY time_ms) AS gap_ms
    FROM kept WHERE event_type IN (2, 3, 5)
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 120000) OVER (PARTITION BY machine_id ORDER BY time_ms) AS burst FROM gaps)
SELECT machine_id, epoch_ms(min(time_ms)) AS first_ts, epoch_ms(max(time_ms)) AS last_ts,
       count(*) AS failures, count(DISTINCT job_id) AS job_count
FROM numbered GROUP BY machine_id, burst"""

STREAM_EARLY_FAILURES = f"""
WITH {VALID_MESSAGES}
SELECT DISTINCT job_id, task_index, machine_id, epoch_ms(s.time_ms) AS scheduled_ts, epoch_ms(e.time_ms) AS failed_ts,
       e.time_ms - s.time_ms AS ran_ms
FROM kept s JOIN kept e USING (job_id, task_index, machine_id)
WHERE s.event_type = 1 AND e.event_type = 3 AND e.time_ms - s.time_ms BETWEEN 0 AND 60000"""

STREAM_TASK_STATUS = f"""
WITH {VALID_MESSAGES}
SELECT job_id, task_index, epoch_ms(time_ms) AS last_ts, event_type AS last_type, machine_id,
       {FAILURE_COUNT} OVER task AS failures,
       epoch_ms(max(time_ms) FILTER (event_type IN (2, 3, 5)) OVER task) AS last_failure_ts
FROM parsed WHERE time_ms IS NOT NULL AND {HAS_TASK} AND event_type BETWEEN 0 AND 5
WINDOW task AS (PARTITION BY job_id, task_index)
QUALIFY row_number() OVER (task ORDER BY time_ms DESC, event_type, machine_id NULLS LAST) = 1"""

WIRE_QUARANTINE = f"""
WITH {VALID_MESSAGES}
SELECT partition_id, msg_offset,
       CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN time_ms IS NULL THEN 'no_time'
            WHEN job_id IS NULL THEN 'no_job' WHEN machine_id IS NULL THEN 'no_machine' END AS reason,
       line AS line_text
FROM parsed WHERE reason IS NOT NULL"""

INGEST_COUNTERS = """
WITH periods AS (
    SELECT epoch_ms(epoch_ms(broker_ts) // 5000 * 5000) AS period_start, count(*) AS messages
    FROM topic_messages GROUP BY 1)
SELECT *, (sum(messages) OVER (ORDER BY period_start))::BIGINT AS running_total FROM periods"""

LOG_TAIL_PUBLISH = f"""
WITH {STRIPPED_LOG}
SELECT line AS message_text, strlen(line) AS byte_count
FROM stripped WHERE epoch_us(file_modified_at) > epoch_us(TIMESTAMP '2024-03-11 02:00:00')"""

LOG_TO_MACHINE_SUMMARY = f"""
WITH {STRIPPED_LOG}, kept AS (
    SELECT * FROM ({with_wire_fields("stripped")}) WHERE time_ms IS NOT NULL AND {HAS_KEYS}
), windowed AS ({explode_windows("kept")})
SELECT machine_id, count(*) AS doc_count, avg(fail_rate) AS avg_fail_rate, sum(total_fail_count)::BIGINT AS total_fails
FROM ({aggregate_documents("windowed")}) GROUP BY machine_id"""

TRACE_REPLAY_METRICS = f"""
WITH {REPLAY_DELAYS}, replayed AS (
    SELECT machine_id, job_id, event_type,
           (1704067200000 + (sum(base_us // 1000) OVER (ORDER BY seq) - base_us // 1000) // 1000)::BIGINT AS time_ms
    FROM delays QUALIFY {HAS_KEYS}
), windowed AS ({explode_windows("replayed")})
{aggregate_documents("windowed")}"""

STAMPED_TRACE_PUBLISH = r"""
SELECT 1704067200000 + 1000 * shard_no::BIGINT AS time_ms, * EXCLUDE (seq, time_us, shard_no)
       REPLACE (if(regexp_full_match(user_hash, '[^,\r\n]*'), user_hash, '') AS user_hash)
FROM task_events"""

STREAM_SILENT_MACHINES = f"""
WITH {VALID_MESSAGES}, heard AS (
    SELECT machine_id, broker_ts AS last_heard_ts,
           lead(broker_ts) OVER (PARTITION BY machine_id ORDER BY broker_ts) AS heard_again_ts
    FROM (SELECT DISTINCT machine_id, broker_ts FROM parsed WHERE machine_id IS NOT NULL)
), deliveries AS (SELECT hour_ms, max(epoch_us(broker_ts)) AS now_us FROM parsed GROUP BY hour_ms)
SELECT machine_id, last_heard_ts, heard_again_ts, epoch_ms(min(hour_ms)) AS raised_hour
FROM heard JOIN deliveries ON now_us > epoch_us(last_heard_ts) + 1800000000
WHERE heard_again_ts IS NULL OR epoch_us(heard_again_ts) > epoch_us(last_heard_ts) + 1800000000
GROUP BY machine_id, last_heard_ts, heard_again_ts"""

LABELLED_PLACEMENTS = f"""
WITH {VALID_MESSAGES}, steps AS (
    SELECT *, lead(event_type) OVER life AS outcome
    FROM parsed WHERE event_type BETWEEN 1 AND 5 AND time_ms IS NOT NULL AND {HAS_TASK}
    WINDOW life AS (PARTITION BY job_id, task_index ORDER BY time_ms, partition_id, msg_offset))
SELECT partition_id, msg_offset, job_id, task_index, machine_id, nullif(outcome, 1) <> 4 AS failed
FROM steps WHERE event_type = 1"""

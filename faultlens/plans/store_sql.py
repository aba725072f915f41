"""DuckDB SQL for the expected output of the metrics store jobs."""

from faultlens.plans.shared_sql import CURRENT_DOCUMENTS, DOCUMENT_FIELDS

METRICS_UPSERT = f"""
WITH {CURRENT_DOCUMENTS}
SELECT index_name, write_id, {DOCUMENT_FIELDS} FROM latest"""

STREAM_JOB_SUMMARY = f"""
WITH {CURRENT_DOCUMENTS}
SELECT job_id, count(*) AS doc_count, count(*) FILTER (total_fail_count > 0) AS failing_docs,
       sum(total_events)::BIGINT AS total_events, sum(total_fail_count)::BIGINT AS total_fails,
       sum(total_fail_count) / sum(docs.total_events) AS weighted_fail_rate
FROM docs GROUP BY job_id"""

METRICS_REPLAY_REPAIR = f"""
WITH {CURRENT_DOCUMENTS}, replay AS (SELECT * FROM latest WHERE index_name = 'task_events_metrics_replay'
), live AS (
    SELECT * FROM docs
    WHERE window_ts BETWEEN (SELECT min(window_ts) FROM replay) AND (SELECT max(window_ts) FROM replay))
SELECT coalesce(l.doc_id, r.doc_id) AS doc_id,
       CASE WHEN r.doc_id IS NULL THEN 'only_live' WHEN l.doc_id IS NULL THEN 'only_replay'
            WHEN l.total_events <> r.total_events OR l.fail_count <> r.fail_count
                OR l.evict_count <> r.evict_count OR l.kill_count <> r.kill_count THEN 'changed' END AS status,
       l.total_events AS live_events, r.total_events AS replay_events,
       l.total_fail_count AS live_fails, r.total_fail_count AS replay_fails
FROM live l FULL JOIN replay r ON l.doc_id = r.doc_id WHERE status IS NOT NULL"""

METRICS_COMPACTION = """
SELECT write_id, index_name, left(window_start, 10)::DATE AS window_date, doc_id, total_events, total_fail_count
FROM metric_writes
QUALIFY window_end > '2024-03-10T03:00:00.000Z' OR write_id = max(write_id) OVER (PARTITION BY index_name, doc_id)"""

METRICS_HOURLY_ROLLUP = f"""
WITH {CURRENT_DOCUMENTS}
SELECT date_trunc('hour', window_ts) AS hour_start, machine_id, count(DISTINCT job_id) AS job_count,
       sum(total_events)::BIGINT AS total_events, sum(fail_count)::BIGINT AS fail_count,
       sum(evict_count)::BIGINT AS evict_count, sum(kill_count)::BIGINT AS kill_count,
       sum(total_fail_count)::BIGINT AS total_fail_count,
       sum(docs.total_fail_count) / sum(docs.total_events) AS fail_rate
FROM docs WHERE epoch_ms(window_ts) % 120000 = 0 GROUP BY 1, 2"""

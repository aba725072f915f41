"""DuckDB SQL for the search and dashboard queries."""

from faultlens.plans.shared_sql import CURRENT_DOCUMENTS, DOCUMENT_FIELDS

_MEAN_RATE = "count(*) AS doc_count, avg(fail_rate) AS avg_fail_rate"
_TOTAL_FAILS = "sum(total_fail_count)::BIGINT AS total_fails"
_WEIGHTED_RATE = "sum(total_fail_count) / sum(total_events) AS weighted_fail_rate"

METRICS_SCAN = f"""
WITH {CURRENT_DOCUMENTS}
SELECT index_name, {DOCUMENT_FIELDS}, window_ts FROM latest WHERE starts_with(index_name, 'task_events_metrics')"""

COUNT_DOCUMENTS = """
SELECT index_name, count(DISTINCT doc_id) AS doc_count, count(*) AS write_count FROM metric_writes GROUP BY 1"""

PREVIEW_DOCUMENTS = f"""
WITH {CURRENT_DOCUMENTS}
SELECT {DOCUMENT_FIELDS} FROM docs ORDER BY doc_id LIMIT 10"""

RECENT_FAILING_DOCUMENTS = f"""
WITH {CURRENT_DOCUMENTS}
SELECT {DOCUMENT_FIELDS} FROM docs WHERE window_ts >= TIMESTAMP '2024-03-10 03:00:00' AND fail_rate > 0"""

TOP_FAILING_WINDOWS = (
    f"{RECENT_FAILING_DOCUMENTS} ORDER BY fail_rate DESC, doc_id LIMIT 10"
)

TERMS_BUCKETS = f"""
WITH {CURRENT_DOCUMENTS}
SELECT 'machine_id' AS field_name, machine_id AS term, count(*) AS doc_count FROM docs GROUP BY machine_id
UNION ALL SELECT 'job_id', job_id, count(*) FROM docs GROUP BY job_id"""

MACHINE_SUMMARY = f"""
WITH {CURRENT_DOCUMENTS}
SELECT machine_id, {_MEAN_RATE}, {_TOTAL_FAILS}, {_WEIGHTED_RATE},
       sum(if(epoch_ms(window_ts) % 120000 = 0, total_fail_count, 0))::BIGINT AS non_overlapping_fails
FROM docs GROUP BY machine_id"""

TOP_MACHINES = f"""
WITH {CURRENT_DOCUMENTS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, machine_id))::INTEGER AS rank_no,
       machine_id, {_MEAN_RATE}, {_TOTAL_FAILS}
FROM docs GROUP BY machine_id QUALIFY rank_no <= 10"""

FAIL_RATE_TIMESERIES = f"""
WITH {CURRENT_DOCUMENTS}
SELECT date_trunc('minute', window_ts) AS bucket_start, {_MEAN_RATE} FROM docs GROUP BY 1"""

FAIL_RATE_BREAKDOWN = f"""
WITH {CURRENT_DOCUMENTS}, bucketed AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, window_ts) AS bucket_start FROM docs)
SELECT 'machine_job' AS breakdown, bucket_start, machine_id, job_id, {_MEAN_RATE} FROM bucketed GROUP BY 2, 3, 4
UNION ALL SELECT 'machine', bucket_start, machine_id, NULL, {_MEAN_RATE} FROM bucketed GROUP BY 2, 3
UNION ALL SELECT 'job', bucket_start, NULL, job_id, {_MEAN_RATE} FROM bucketed GROUP BY 2, 4"""

FAILURE_COUNTS_OVER_TIME = f"""
WITH {CURRENT_DOCUMENTS}
SELECT date_trunc('minute', window_ts) AS bucket_start, sum(fail_count)::BIGINT AS fail_count,
       sum(evict_count)::BIGINT AS evict_count, sum(kill_count)::BIGINT AS kill_count,
       sum(total_fail_count)::BIGINT AS total_fail_count
FROM docs GROUP BY 1"""

FAIL_RATE_BY_MACHINE_JOB = f"""
WITH {CURRENT_DOCUMENTS}
SELECT machine_id, job_id, {_MEAN_RATE}, {_WEIGHTED_RATE} FROM docs GROUP BY machine_id, job_id"""

FAILURE_SHARE = f"""
WITH {CURRENT_DOCUMENTS}
SELECT job_id, {_TOTAL_FAILS}, sum(total_fail_count) / (SELECT nullif(sum(total_fail_count), 0) FROM docs) AS share
FROM docs GROUP BY job_id"""

TOP_JOBS_OVER_TIME = f"""
WITH {CURRENT_DOCUMENTS}, jobs AS (
    SELECT date_trunc('hour', window_ts) AS hour_start, job_id, sum(total_fail_count) AS fails
    FROM docs GROUP BY 1, 2 HAVING fails > 0
), ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY fails DESC, job_id) AS place FROM jobs)
SELECT hour_start, least(place, 6)::INTEGER AS rank_no, if(place <= 5, job_id, NULL) AS job_id,
       count(*) AS job_count, sum(fails)::BIGINT AS total_fails
FROM ranked GROUP BY 1, 2, 3"""

FAILURE_ALERT_EPISODES = f"""
WITH {CURRENT_DOCUMENTS}, alerting AS (
    SELECT *, window_ts - lag(window_ts) OVER (PARTITION BY machine_id, job_id ORDER BY window_ts) AS gap
    FROM docs WHERE fail_rate >= 0.5 AND total_fail_count >= 2
), numbered AS (
    SELECT *, count(*) FILTER (gap <> INTERVAL 30 SECOND) OVER (PARTITION BY machine_id, job_id ORDER BY window_ts)
               AS episode
    FROM alerting)
SELECT machine_id, job_id, min(window_ts) AS episode_start,
       strptime(max(window_end), '%Y-%m-%dT%H:%M:%S.%gZ') AS episode_end,
       count(*) AS window_count, max(fail_rate) AS peak_fail_rate
FROM numbered GROUP BY machine_id, job_id, episode"""


def _build_chart_sql(
    name: str,
    predicate: str,
    bucket_minutes: int,
    machine_expr: str,
    job_expr: str,
    metric_expr: str,
) -> str:
    return f"""
    SELECT '{name}' AS chart_name, time_bucket(INTERVAL {bucket_minutes} MINUTE, window_ts) AS bucket_start,
           {machine_expr}::BIGINT AS machine_id, {job_expr}::BIGINT AS job_id, count(*) AS doc_count,
           count(DISTINCT index_name) AS index_count, {metric_expr}::DOUBLE AS metric_value
    FROM latest WHERE {predicate} GROUP BY 2, 3, 4"""


def _build_search_sql(name: str, predicate: str, order_by: str) -> str:
    return f"""
    SELECT '{name}' AS search_name, row_number() OVER (ORDER BY {order_by}, index_name, doc_id) AS rank_no,
           count(*) OVER () AS total_hits, index_name, {DOCUMENT_FIELDS}
    FROM latest WHERE {predicate}"""


_LIVE_VIEW_FILTER = "starts_with(index_name, 'task_events_metrics')"
_NIGHT_FILTER = "ends_with(index_name, '_metrics') AND window_ts >= '2024-03-10' AND window_ts < '2024-03-10 04:00:00'"
_EVICTION_FILTER = (
    "index_name = 'task_events_metrics' AND evict_count >= 1 AND fail_rate < 1"
)
_MIXED_OUTCOME_FILTER = f"""{_LIVE_VIEW_FILTER} AND total_events > 2 AND fail_rate BETWEEN 0.25 AND 0.75
    AND window_ts >= '2024-03-10 01:00:00' AND window_ts < '2024-03-10 03:00:00'"""

DATA_VIEW_CHARTS = f"""
WITH {CURRENT_DOCUMENTS}
{_build_chart_sql("rate", _LIVE_VIEW_FILTER, 30, "machine_id", "NULL", "avg(fail_rate)")} UNION ALL
{_build_chart_sql("failures", _NIGHT_FILTER, 5, "NULL", "job_id", "sum(total_fail_count)")} UNION ALL
{_build_chart_sql("peak", "true", 1, "NULL", "NULL", "max(total_events)")}"""

SAVED_SEARCHES = f"""
WITH {CURRENT_DOCUMENTS}
{_build_search_sql("evictions", _EVICTION_FILTER, "evict_count DESC")} UNION ALL
{_build_search_sql("mixed", _MIXED_OUTCOME_FILTER, "window_ts")} UNION ALL
{_build_search_sql("future", "window_end > '2024-03-10T04:02:00.000Z'", "fail_rate DESC")}"""

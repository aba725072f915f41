"""DuckDB SQL queries for the task, job and user analyses."""

from faultlens.plans.shared_sql import (
    ATTEMPTS,
    COUNTS_BY_TYPE,
    FAILURE_COUNT,
    HAS_KEYS,
    HAS_TASK,
    RATE_AGGREGATES,
    TRANSITIONS,
)

TASK_ATTEMPTS = f"""
WITH {ATTEMPTS}
SELECT seq AS start_seq, job_id, task_index,
       row_number() OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS attempt_no,
       machine_id, time_us AS start_us, end_us, end_us - time_us AS duration_us, outcome
FROM runs"""

TASK_TRANSITION_COUNTS = f"""
WITH {TRANSITIONS}
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT (job_id, task_index)) AS task_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       CASE from_type WHEN 0 THEN to_type IN (1, 3, 5) WHEN 1 THEN to_type >= 2 ELSE to_type = 0 END AS is_legal
FROM moves GROUP BY from_type, to_type"""

CRASH_LOOPS = f"""
WITH {ATTEMPTS}, numbered AS (
    SELECT *, count(*) FILTER (outcome <> 3) OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS breaks
    FROM runs WHERE outcome IS NOT NULL)
SELECT first(seq ORDER BY time_us, seq) AS first_seq, job_id, task_index, min(time_us) AS start_us,
       max(end_us) AS end_us, count(*) AS attempts, count(DISTINCT machine_id) AS machine_count
FROM numbered WHERE outcome = 3 GROUP BY job_id, task_index, breaks HAVING count(*) >= 3"""

RESCHEDULE_DELAY = f"""
WITH {ATTEMPTS}, grouped AS (
    SELECT event_type, priority, count(*) AS failures, count(*) FILTER (next_type = 1) AS rescheduled,
           count(*) FILTER (next_type = 1 AND machine_id = next_machine_id) AS same_machine,
           list_sort(list(next_us - time_us) FILTER (next_type = 1)) AS delays
    FROM steps WHERE event_type IN (2, 3, 5) GROUP BY event_type, priority)
SELECT * EXCLUDE (delays), delays[(50 * rescheduled + 99) // 100] AS p50_delay_us,
       delays[(95 * rescheduled + 99) // 100] AS p95_delay_us
FROM grouped"""

ATTEMPT_SURVIVAL_CURVE = f"""
WITH {ATTEMPTS}, lengths AS (
    SELECT *, (coalesce(next_us, (SELECT max(time_us) FROM task_events)) - time_us) // 60000000 AS run_minutes
    FROM runs WHERE scheduling_class IS NOT NULL
), risks AS (
    SELECT scheduling_class, run_minutes,
           (sum(count(*)) OVER (PARTITION BY scheduling_class ORDER BY run_minutes DESC))::BIGINT AS at_risk,
           count(*) FILTER (outcome IN (2, 3, 5)) AS failures
    FROM lengths GROUP BY scheduling_class, run_minutes)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY scheduling_class ORDER BY run_minutes) AS survival
FROM risks"""

JOB_OUTCOMES = """
WITH ids AS (SELECT job_id FROM job_events UNION SELECT job_id FROM task_events
), states AS (
    SELECT job_id, last(user_hash ORDER BY time_us, seq) AS user_hash,
           min(time_us) FILTER (event_type = 0) AS submit_us, last(event_type ORDER BY time_us, seq) AS last_type
    FROM job_events WHERE time_us IS NOT NULL AND event_type BETWEEN 0 AND 5 GROUP BY job_id)
SELECT job_id, states.user_hash, submit_us, last_type, count(DISTINCT task_index) AS task_count,
       count(DISTINCT task_index) FILTER (event_type IN (2, 3, 5)) AS failed_tasks, count(machine_id) AS total_events,
       count(machine_id) FILTER (event_type IN (2, 3, 5)) AS total_fail_count,
       total_fail_count / greatest(total_events, 1) AS fail_rate
FROM ids LEFT JOIN states USING (job_id) LEFT JOIN task_events USING (job_id)
WHERE job_id IS NOT NULL GROUP BY 1, 2, 3, 4"""

FAILURE_CUBE = f"""
SELECT CASE grouping(priority, scheduling_class) WHEN 0 THEN 'both' WHEN 1 THEN 'priority'
            WHEN 2 THEN 'scheduling_class' ELSE 'none' END AS grouped_by,
       priority, scheduling_class, {COUNTS_BY_TYPE}, {FAILURE_COUNT} / count(*) AS fail_rate
FROM task_events WHERE {HAS_KEYS} GROUP BY CUBE (priority, scheduling_class) HAVING count(*) > 0"""

USER_FAILURE_RANKING = f"""
SELECT user_hash, row_number() OVER places AS rank_no, count(DISTINCT job_id) AS job_count, {RATE_AGGREGATES},
       sum({FAILURE_COUNT}) OVER places / nullif(sum({FAILURE_COUNT}) OVER (), 0) AS cumulative_share
FROM task_events WHERE {HAS_KEYS} AND user_hash IS NOT NULL GROUP BY user_hash
WINDOW places AS (ORDER BY {FAILURE_COUNT} DESC, user_hash)"""

RECURRING_JOB_REGRESSIONS = f"""
WITH submissions AS (
    SELECT job_id, logical_job_name, time_us AS submit_us FROM job_events
    WHERE event_type = 0 AND time_us IS NOT NULL AND logical_job_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY time_us, seq) = 1
), runs AS (
    SELECT job_id, logical_job_name, submit_us, {RATE_AGGREGATES}
    FROM submissions JOIN task_events USING (job_id) WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
), compared AS (
    SELECT *, sum(total_fail_count) OVER earlier / sum(total_events) OVER earlier AS baseline_rate FROM runs
    WINDOW earlier AS (
        PARTITION BY logical_job_name ORDER BY submit_us, job_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT *, fail_rate / nullif(baseline_rate, 0) AS rate_ratio FROM compared"""

FAILURE_PATTERNS = f"""
WITH used AS (SELECT * FROM task_events WHERE {HAS_KEYS}
), overall AS (SELECT count(*)::HUGEINT AS n, ({FAILURE_COUNT})::HUGEINT AS failed FROM used
), patterns AS (
    SELECT user_hash, machine_id, priority, scheduling_class, different_machines_restriction, {RATE_AGGREGATES},
           5 - bit_count(grouping(user_hash, machine_id, priority, scheduling_class, different_machines_restriction))
               AS fixed
    FROM used GROUP BY CUBE (user_hash, machine_id, priority, scheduling_class, different_machines_restriction))
SELECT patterns.* EXCLUDE (fixed), fail_rate / (failed / n) AS lift FROM patterns, overall
WHERE fixed BETWEEN 1 AND 3
  AND fixed = (user_hash IS NOT NULL)::INT + (machine_id IS NOT NULL)::INT + (priority IS NOT NULL)::INT
      + (scheduling_class IS NOT NULL)::INT + (different_machines_restriction IS NOT NULL)::INT
  AND total_fail_count >= 5 AND 1000 * total_fail_count >= failed
  AND 2 * total_fail_count * n >= 3 * total_events * failed"""

WASTED_RESOURCES = f"""
WITH {ATTEMPTS}, used AS (
    SELECT DISTINCT *, (end_time_us - start_time_us) / 1e6 AS seconds FROM task_usage
    WHERE end_time_us > start_time_us)
SELECT job_id, outcome, count(DISTINCT seq) AS attempts, sum(coalesce(cpu_rate::DOUBLE, 0) * seconds) AS cpu_seconds,
       sum(coalesce(canonical_memory_usage::DOUBLE, 0) * seconds) AS memory_seconds
FROM runs JOIN used USING (job_id, task_index)
WHERE time_us <= start_time_us AND start_time_us < end_us GROUP BY job_id, outcome"""

MEMORY_PRESSURE_OUTCOMES = f"""
WITH endings AS (
    SELECT *, (SELECT max(maximum_memory_usage) FROM task_usage u
               WHERE u.job_id = e.job_id AND u.task_index = e.task_index
                 AND u.end_time_us BETWEEN e.time_us - 300000000 AND e.time_us) AS peak
    FROM task_events e WHERE event_type BETWEEN 2 AND 5 AND {HAS_TASK} AND time_us IS NOT NULL AND memory_request > 0
), banded AS (
    SELECT *, CASE WHEN peak IS NULL THEN 'unmeasured' WHEN peak < memory_request::DOUBLE / 2 THEN 'low'
                   WHEN peak > memory_request THEN 'over' ELSE 'high' END AS band
    FROM endings)
SELECT band, event_type, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY band) AS share
FROM banded GROUP BY band, event_type"""

TASK_QUEUE_WAITS = """
WITH steps AS (
    SELECT *, lead(time_us) OVER life - time_us AS wait_us, lead(event_type) OVER life AS next_type,
           lead(machine_id) OVER life AS next_machine_id FROM task_events
    WHERE event_type BETWEEN 0 AND 5 AND time_us IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL
    WINDOW life AS (PARTITION BY job_id, task_index ORDER BY time_us, seq))
SELECT priority, count(*) AS submissions, count(*) FILTER (next_type = 1) AS placed,
       count(*) FILTER (next_type IN (2, 3, 5) AND next_machine_id IS NULL) AS failed_waiting,
       count(next_machine_id) FILTER (next_type IN (2, 3, 5)) AS failed_on_machine,
       avg(wait_us) FILTER (next_type = 1) AS mean_wait_us, max(wait_us) FILTER (next_type = 1) AS max_wait_us
FROM steps WHERE event_type = 0 GROUP BY priority"""

RETRY_LIMIT_TRADEOFF = f"""
WITH {ATTEMPTS}, counted AS (
    SELECT *, {FAILURE_COUNT} OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS earlier_failures FROM steps)
SELECT earlier_failures, count(*) AS attempts, count(*) FILTER (next_type = 4) / count(*) AS finish_rate,
       (sum(count(*) FILTER (next_type = 4)) OVER from_here)::BIGINT AS finishes_lost,
       sum(sum(if(next_type = 4, 0, next_us - time_us))) OVER from_here / 1e6 AS seconds_saved
FROM counted WHERE event_type = 1 AND next_type > 1 GROUP BY earlier_failures
WINDOW from_here AS (ORDER BY earlier_failures DESC)"""

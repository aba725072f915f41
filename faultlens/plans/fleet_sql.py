"""DuckDB SQL for the machine-level analyses."""

from faultlens.plans.shared_sql import (
    ATTEMPTS,
    FAILURE_COUNT,
    HAS_TASK,
    PLACED_EVENTS,
    RATE_AGGREGATES,
)

_ATTRIBUTE_CHANGES = """changes AS (
    SELECT *, attribute_deleted IS NOT TRUE AS present FROM machine_attributes
    WHERE machine_id IS NOT NULL AND attribute_name IS NOT NULL AND time_us IS NOT NULL)"""

MACHINE_RELIABILITY = f"""
WITH switches AS (
    SELECT *, lead(time_us) OVER life AS next_us, lag(event_type) OVER life AS previous_type,
           (SELECT max(time_us) FROM machine_events) AS horizon_us
    FROM machine_events WHERE event_type IN (0, 1) AND machine_id IS NOT NULL AND time_us IS NOT NULL
    WINDOW life AS (PARTITION BY machine_id ORDER BY time_us, seq))
SELECT machine_id, sum(if(event_type = 0, coalesce(next_us, horizon_us) - time_us, 0))::BIGINT AS uptime_us,
       count(*) FILTER (event_type = 1 AND previous_type = 0) AS removals,
       uptime_us / nullif(max(horizon_us) - min(time_us), 0) AS availability,
       uptime_us / nullif(removals, 0) AS mean_uptime_us,
       (SELECT {FAILURE_COUNT} FROM task_events e WHERE e.machine_id = s.machine_id) AS task_failures
FROM switches s GROUP BY machine_id"""

FAILURE_RATE_BY_PLATFORM = f"""
WITH {PLACED_EVENTS}, located AS (
    SELECT e.*, m.platform_id
    FROM placed e LEFT JOIN machine_events m ON m.machine_id = e.machine_id AND m.time_us <= e.time_us
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY m.time_us DESC, m.seq DESC) = 1)
SELECT platform_id, count(DISTINCT machine_id) AS machine_count, {RATE_AGGREGATES} FROM located GROUP BY platform_id"""

MACHINE_REMOVAL_IMPACT = """
WITH removals AS (
    SELECT DISTINCT machine_id, time_us AS removed_us FROM machine_events
    WHERE event_type = 1 AND machine_id IS NOT NULL AND time_us IS NOT NULL)
SELECT r.machine_id, removed_us,
       (SELECT min(m.time_us) FROM machine_events m
        WHERE m.machine_id = r.machine_id AND m.event_type = 0 AND m.time_us > removed_us) - removed_us AS downtime_us,
       count(seq) AS failures, count(*) FILTER (event_type = 2) AS evictions, count(DISTINCT job_id) AS jobs_hit
FROM removals r LEFT JOIN task_events e
  ON e.machine_id = r.machine_id AND event_type IN (2, 3, 5) AND time_us BETWEEN removed_us AND removed_us + 60000000
GROUP BY r.machine_id, removed_us"""

MACHINE_FAILURE_SPIKES = f"""
WITH {PLACED_EVENTS}, periods AS (
    SELECT machine_id, time_us // 600000000 * 600000000 AS period_start_us, {FAILURE_COUNT} AS failures
    FROM placed GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT coalesce(sum(b.failures), 0) FROM periods b WHERE b.machine_id = p.machine_id
                  AND p.period_start_us - b.period_start_us BETWEEN 1 AND 3600000000) AS earlier
    FROM periods p)
SELECT * EXCLUDE (earlier), earlier / 6 AS baseline FROM compared WHERE failures >= 5 AND 2 * failures > earlier"""

MACHINE_PEAK_COMMITMENT = f"""
WITH {ATTEMPTS}, held AS (SELECT * FROM runs WHERE end_us > time_us AND machine_id IS NOT NULL
), instants AS (
    SELECT a.machine_id, a.seq, a.outcome, count(*) AS tasks, sum(coalesce(b.cpu_request::DOUBLE, 0)) AS cpu
    FROM held a JOIN held b ON a.machine_id = b.machine_id AND b.time_us <= a.time_us AND a.time_us < b.end_us
    GROUP BY 1, 2, 3)
SELECT machine_id, max(tasks) AS peak_tasks, max(cpu) AS peak_cpu, count(*) FILTER (outcome = 2) AS evictions,
       max(cpu) / (SELECT nullif(max(cpu_capacity), 0) FROM machine_events m WHERE m.machine_id = i.machine_id)
           AS overcommit
FROM instants i GROUP BY machine_id"""

MACHINE_LOAD_AND_FAILURES = f"""
WITH {PLACED_EVENTS}, used AS (
    SELECT DISTINCT *, (end_time_us - start_time_us) / 3e8 AS part FROM task_usage
    WHERE machine_id IS NOT NULL AND end_time_us > start_time_us
), loads AS (
    SELECT machine_id, start_time_us // 300000000 * 300000000 AS period_start_us,
           sum(coalesce(cpu_rate::DOUBLE, 0) * part) AS cpu_load,
           sum(coalesce(canonical_memory_usage::DOUBLE, 0) * part) AS memory_load
    FROM used GROUP BY 1, 2
), rates AS (SELECT machine_id, time_us // 300000000 * 300000000 AS period_start_us, {RATE_AGGREGATES} FROM placed GROUP BY 1, 2)
SELECT machine_id, period_start_us, cpu_load, memory_load, coalesce(total_events, 0) AS total_events,
       coalesce(total_fail_count, 0) AS total_fail_count, coalesce(fail_rate, 0) AS fail_rate
FROM loads FULL JOIN rates USING (machine_id, period_start_us)"""

MACHINE_ATTRIBUTE_HISTORY = f"""
WITH {_ATTRIBUTE_CHANGES}, lasting AS (
    SELECT * FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY machine_id, attribute_name, time_us)
), ended AS (
    SELECT *, (SELECT min(b.time_us) FROM lasting b
               WHERE b.machine_id = a.machine_id AND b.attribute_name = a.attribute_name AND b.time_us > a.time_us
                 AND (NOT b.present OR b.attribute_value IS DISTINCT FROM a.attribute_value)) AS valid_to_us
    FROM lasting a WHERE present)
SELECT machine_id, attribute_name, attribute_value, min(time_us) AS valid_from_us, valid_to_us
FROM ended GROUP BY machine_id, attribute_name, attribute_value, valid_to_us"""

FAILURE_RATE_BY_ATTRIBUTE = f"""
WITH {PLACED_EVENTS}, {_ATTRIBUTE_CHANGES}, in_force AS (
    SELECT e.machine_id, e.event_type, attribute_name, attribute_value, present
    FROM placed e JOIN changes c ON c.machine_id = e.machine_id AND c.time_us <= e.time_us
    QUALIFY row_number() OVER (PARTITION BY e.seq, attribute_name ORDER BY c.time_us DESC, c.seq DESC) = 1)
SELECT attribute_name, attribute_value, count(DISTINCT machine_id) AS machine_count, {RATE_AGGREGATES}
FROM in_force WHERE present GROUP BY attribute_name, attribute_value"""

CONSTRAINT_ELIGIBLE_MACHINES = f"""
WITH {_ATTRIBUTE_CHANGES}, latest AS (
    SELECT machine_id, attribute_name, if(present, attribute_value, NULL) AS value FROM changes
    QUALIFY row_number() OVER (PARTITION BY machine_id, attribute_name ORDER BY time_us DESC, seq DESC) = 1
), tests AS (
    SELECT job_id, task_index, m.machine_id, comparison_operator,
           coalesce(value, '') AS has, coalesce(attribute_value, '') AS wants,
           if(regexp_full_match(has, '[0-9]{{1,18}}'), TRY_CAST(has AS BIGINT), 0) AS has_number,
           if(regexp_full_match(wants, '[0-9]{{1,18}}'), TRY_CAST(wants AS BIGINT), 0) AS wants_number
    FROM task_constraints c CROSS JOIN (SELECT DISTINCT machine_id FROM changes) m
    LEFT JOIN latest v ON v.machine_id = m.machine_id AND v.attribute_name = c.attribute_name
    WHERE c.attribute_name IS NOT NULL AND comparison_operator BETWEEN 0 AND 3
), matches AS (
    SELECT job_id, task_index, machine_id FROM tests GROUP BY 1, 2, 3
    HAVING bool_and(CASE comparison_operator WHEN 0 THEN has = wants WHEN 1 THEN has <> wants
                         WHEN 2 THEN has_number < wants_number ELSE has_number > wants_number END)
), tasks AS (
    SELECT DISTINCT job_id, task_index FROM task_constraints
    WHERE {HAS_TASK} AND attribute_name IS NOT NULL AND comparison_operator BETWEEN 0 AND 3)
SELECT *, (SELECT count(*) FROM matches m WHERE m.job_id = t.job_id AND m.task_index = t.task_index)
           AS eligible_machines,
       (SELECT {FAILURE_COUNT} FROM task_events e WHERE e.job_id = t.job_id AND e.task_index = t.task_index) AS failures
FROM tasks t"""

CORRELATED_OUTAGES = f"""
WITH removed AS (SELECT *, removed_us // 1000000 AS second_no FROM ({MACHINE_REMOVAL_IMPACT})
), seconds AS (SELECT second_no, count(DISTINCT machine_id) AS n FROM removed GROUP BY second_no
), stretches AS (
    SELECT second_no + step AS end_no, sum(n)::DOUBLE AS n, max(second_no) // 3600 AS hour_no
    FROM seconds, range(6) steps(step) GROUP BY end_no
), rated AS (
    SELECT *, (greatest((SELECT sum(n) FROM seconds WHERE second_no // 3600 = s.hour_no) - n, 0) + 1) / 600 AS usual
    FROM stretches s
), gaps AS (
    SELECT *, second_no - lag(second_no) OVER (ORDER BY removed_us) AS gap FROM removed
    WHERE EXISTS (FROM rated WHERE end_no - second_no BETWEEN 0 AND 5
                               AND n > usual AND n * ln(n / usual) - n + usual >= ln(1e6))
), members AS (SELECT *, count(*) FILTER (gap > 5) OVER (ORDER BY removed_us) AS outage FROM gaps
), hits AS (
    SELECT arg_max(outage, removed_us) AS outage, event_type FROM task_events JOIN members USING (machine_id)
    WHERE event_type IN (2, 3, 5) AND time_us - removed_us BETWEEN 0 AND 60000000 GROUP BY seq, event_type)
SELECT min(removed_us) AS start_us, max(removed_us) AS last_removed_us, count(DISTINCT machine_id) AS machine_count,
       count(DISTINCT machine_id) FILTER (downtime_us IS NULL) AS still_down, max(downtime_us) AS max_downtime_us,
       (SELECT count(*) FROM hits WHERE outage = m.outage) AS failures,
       (SELECT count(*) FROM hits WHERE outage = m.outage AND event_type = 2) AS evictions
FROM members m GROUP BY outage HAVING count(DISTINCT machine_id) >= 3"""


def _build_time_weighted_avg_sql(table: str, value_expr: str, alias: str) -> str:
    """Build SQL for a period's time-weighted average of ``value_expr`` summed over ``table``.

    Each row is valid from ``time_us`` to ``next_us``.
    """
    return f"""(
        SELECT coalesce(sum({value_expr}::DOUBLE * (least(next_us, end_us) - greatest(time_us, period_start_us))), 0) / 3e8
        FROM {table} WHERE time_us < end_us AND coalesce(next_us, end_us) > period_start_us) AS {alias}"""


_UTILIZATION_METRICS = [
    ("waiting", "1", "tasks_waiting"),
    ("running", "1", "tasks_running"),
    ("offered", "cpu_capacity", "cpu_offered"),
    ("running", "cpu_request", "cpu_requested"),
    ("used", "cpu_rate", "cpu_used"),
    ("offered", "memory_capacity", "memory_offered"),
    ("running", "memory_request", "memory_requested"),
    ("used", "canonical_memory_usage", "memory_used"),
]

CLUSTER_UTILIZATION = f"""
WITH states AS (
    SELECT *, lead(time_us) OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS next_us
    FROM task_events WHERE event_type BETWEEN 0 AND 5 AND time_us IS NOT NULL AND {HAS_TASK}
), waiting AS (FROM states WHERE event_type = 0
), running AS (FROM states WHERE event_type = 1
), offered AS (
    SELECT *, lead(time_us) OVER life AS next_us FROM machine_events
    WHERE event_type BETWEEN 0 AND 2 AND time_us IS NOT NULL AND machine_id IS NOT NULL
    WINDOW life AS (PARTITION BY machine_id ORDER BY time_us, seq)
    QUALIFY last_value(nullif(event_type, 2) IGNORE NULLS) OVER life IS DISTINCT FROM 1
), used AS (
    SELECT DISTINCT *, start_time_us AS time_us, end_time_us AS next_us FROM task_usage WHERE next_us > time_us
), numbers AS (SELECT unnest(range(min(time_us) // 300000000, max(time_us) // 300000000 + 1)) AS n FROM states
), periods AS (SELECT n, n * 300000000 AS period_start_us, (n + 1) * 300000000 AS end_us FROM numbers)
SELECT period_start_us, {", ".join(_build_time_weighted_avg_sql(*metric) for metric in _UTILIZATION_METRICS)},
       (SELECT count(*) FROM states WHERE event_type = 2 AND time_us // 300000000 = n) AS evictions
FROM periods"""

MACHINE_CORDON_BACKTEST = f"""
WITH RECURSIVE {ATTEMPTS}, ended AS (FROM runs WHERE outcome IS NOT NULL AND machine_id IS NOT NULL
), alarms AS (
    SELECT machine_id, end_us AS cordon_us FROM ended WHERE outcome <> 4
    QUALIFY count(*) OVER (PARTITION BY machine_id ORDER BY end_us RANGE 119999999 PRECEDING) >= 5
), cordons AS (
    SELECT machine_id, min(cordon_us) AS cordon_us FROM alarms GROUP BY machine_id
    UNION ALL
    SELECT a.machine_id, min(a.cordon_us) FROM cordons c
    JOIN alarms a ON a.machine_id = c.machine_id AND a.cordon_us >= c.cordon_us + 1800000000 GROUP BY a.machine_id)
SELECT c.machine_id, cordon_us, count(*) FILTER (outcome <> 4) AS failures_avoided,
       count(*) FILTER (outcome = 4) AS finishes_displaced
FROM cordons c LEFT JOIN ended e ON e.machine_id = c.machine_id AND time_us - cordon_us BETWEEN 1 AND 1799999999
GROUP BY c.machine_id, cordon_us"""

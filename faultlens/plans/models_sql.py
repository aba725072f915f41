"""DuckDB SQL for the expected output of models whose results can be computed exactly."""

from faultlens.plans.shared_sql import (
    ATTEMPTS,
    FAILURE_COUNT,
    HAS_KEYS,
    PLACED_EVENTS,
    TRANSITIONS,
)

_BLAME_FACTOR_COLUMNS = f"""count(*) AS total_events, {FAILURE_COUNT} AS failures,
           ({FAILURE_COUNT} + 1) / ((SELECT {FAILURE_COUNT} / count(*) FROM used) * sum(other.factor) + 1) AS factor"""

_BLAME_ITERATIONS = ", ".join(
    f"""jobs{iteration} AS (
    SELECT job_id, {_BLAME_FACTOR_COLUMNS} FROM used JOIN machines{iteration - 1} other USING (machine_id) GROUP BY job_id
), machines{iteration} AS (
    SELECT machine_id, {_BLAME_FACTOR_COLUMNS} FROM used JOIN jobs{iteration} other USING (job_id) GROUP BY machine_id)"""
    for iteration in range(1, 11)
)

MACHINE_JOB_BLAME = f"""
WITH used AS (SELECT machine_id, job_id, event_type FROM task_events WHERE {HAS_KEYS}
), machines0 AS (SELECT DISTINCT machine_id, 1::DOUBLE AS factor FROM used), {_BLAME_ITERATIONS}
SELECT 'machine' AS kind, machine_id AS entity_id, total_events, failures, factor FROM machines10
UNION ALL SELECT 'job', * FROM jobs10"""

TASK_FINISH_PROBABILITY = f"""
WITH RECURSIVE {TRANSITIONS}, chances AS (
    SELECT job_id, from_type, to_type, count(*) / sum(count(*)) OVER (PARTITION BY job_id, from_type) AS chance
    FROM moves WHERE from_type < 4 GROUP BY job_id, from_type, to_type
), walk AS (
    SELECT job_id, count(*) AS transitions, 0 AS step, 0::BIGINT AS state, 1::DOUBLE AS p FROM moves GROUP BY job_id
    UNION ALL
    SELECT w.job_id, transitions, step + 1, coalesce(to_type, state), sum(p * coalesce(chance, 1))
    FROM walk w LEFT JOIN chances c ON c.job_id = w.job_id AND from_type = state WHERE step < 30 GROUP BY 1, 2, 3, 4)
SELECT job_id, transitions, sum(if(state = 4, p, 0)) AS finish_probability, sum(if(state = 5, p, 0)) AS kill_probability
FROM walk WHERE step = 30 GROUP BY job_id, transitions"""

MACHINE_ANOMALY_SCORES = f"""
WITH machines AS (
    SELECT machine_id, count(*) AS total_events, count(*) FILTER (event_type = 3) / count(*) AS fail_share,
           count(*) FILTER (event_type = 2) / count(*) AS evict_share,
           count(*) FILTER (event_type = 5) / count(*) AS kill_share
    FROM task_events WHERE {HAS_KEYS} GROUP BY machine_id HAVING count(*) >= 20
), centred AS (
    SELECT *, fail_share - avg(fail_share) OVER () AS x, evict_share - avg(evict_share) OVER () AS y,
           kill_share - avg(kill_share) OVER () AS z
    FROM machines
), covariance AS (
    SELECT avg(x * x) + 1e-6 AS xx, avg(y * y) + 1e-6 AS yy, avg(z * z) + 1e-6 AS zz,
           avg(x * y) AS xy, avg(x * z) AS xz, avg(y * z) AS yz
    FROM centred)
SELECT machine_id, total_events, fail_share, evict_share, kill_share,
       (x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
           + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy) + 2 * y * z * (xy * xz - yz * xx))
       / (xx * yy * zz + 2 * xy * xz * yz - xx * yz * yz - yy * xz * xz - zz * xy * xy) AS score
FROM centred, covariance"""

# Learned predictions have no SQL equivalent. These queries return each model's holdout rows and ground-truth labels.

HELD_OUT_ATTEMPTS = f"""
WITH {ATTEMPTS}
SELECT seq AS start_seq, job_id, task_index, outcome <> 4 AS failed
FROM runs WHERE outcome IS NOT NULL AND time_us >= 820800000000"""

HELD_OUT_JOBS = """
WITH submissions AS (
    SELECT * FROM job_events WHERE event_type = 0 AND time_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY time_us, seq) = 1)
SELECT job_id, e.event_type <> 4 AS failed
FROM submissions s JOIN job_events e USING (job_id)
WHERE s.time_us >= 820800000000 AND e.event_type BETWEEN 2 AND 5
  AND (e.time_us > s.time_us OR e.time_us = s.time_us AND e.seq > s.seq)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY e.time_us, e.seq) = 1"""

HELD_OUT_MACHINE_PERIODS = f"""
WITH {PLACED_EVENTS}, periods AS (
    SELECT machine_id, unnest(range(820800000000, (SELECT max(time_us) + 1 FROM placed), 600000000)) AS period_start_us
    FROM (SELECT DISTINCT machine_id FROM placed WHERE time_us < 820800000000))
SELECT p.machine_id, period_start_us, {FAILURE_COUNT} AS failures
FROM periods p LEFT JOIN placed e ON e.machine_id = p.machine_id AND time_us // 600000000 * 600000000 = period_start_us
GROUP BY ALL"""

HELD_OUT_TASK_PEAKS = """
WITH first_events AS (
    SELECT * FROM task_events WHERE time_us IS NOT NULL AND memory_request > 0
    QUALIFY row_number() OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) = 1)
SELECT job_id, task_index, memory_request, max(maximum_memory_usage) AS peak_memory
FROM first_events JOIN task_usage USING (job_id, task_index)
WHERE time_us >= 820800000000 AND maximum_memory_usage IS NOT NULL GROUP BY ALL"""

JOB_FEATURES = f"""
WITH features AS (
    SELECT job_id, ln(avg(cpu_rate) + 0.0001) AS cpu_rate,
           ln(avg(canonical_memory_usage) + 0.0001) AS canonical_memory_usage,
           ln(avg(disk_io_time) + 0.0001) AS disk_io_time,
           ln(avg(cycles_per_instruction) + 0.0001) AS cycles_per_instruction
    FROM (SELECT DISTINCT * FROM task_usage WHERE job_id IS NOT NULL) GROUP BY job_id
), rates AS (SELECT job_id, {FAILURE_COUNT} / count(*) AS fail_rate FROM task_events WHERE {HAS_KEYS} GROUP BY job_id)
SELECT features.*, coalesce(fail_rate, 0) AS fail_rate FROM features LEFT JOIN rates USING (job_id)
WHERE cpu_rate + canonical_memory_usage + disk_io_time + cycles_per_instruction IS NOT NULL"""

"""DuckDB SQL for root cause analysis: preemptions, eviction cascades and failure incidents."""

from faultlens.plans.shared_sql import PLACED_EVENTS

_PREEMPTIONS = f"""{PLACED_EVENTS}, used AS (
    SELECT *, lag(seq) OVER (PARTITION BY job_id, task_index ORDER BY time_us, seq) AS previous_seq
    FROM placed WHERE task_index IS NOT NULL AND priority IS NOT NULL AND event_type BETWEEN 1 AND 5
), preemptions AS (
    SELECT e.seq AS evict_seq, e.machine_id, e.job_id, e.priority, p.seq AS preemptor_seq, p.job_id AS preemptor_job_id,
           p.priority AS preemptor_priority, p.time_us - e.time_us AS lead_us, p.previous_seq
    FROM used e LEFT JOIN used p
      ON p.machine_id = e.machine_id AND p.event_type = 1 AND p.priority > e.priority
     AND p.time_us BETWEEN e.time_us AND e.time_us + 1000000
    WHERE e.event_type = 2
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY p.time_us, p.seq) = 1)"""

EVICTION_PREEMPTORS = f"""
WITH {_PREEMPTIONS}
SELECT * EXCLUDE (previous_seq) FROM preemptions"""

EVICTION_CASCADES = f"""
WITH RECURSIVE {_PREEMPTIONS}, links AS (
    SELECT e.evict_seq, p.seq AS parent_seq
    FROM preemptions e LEFT JOIN used p ON p.seq = e.previous_seq AND p.event_type = 2 AND p.priority > e.priority
), chains AS (
    SELECT *, evict_seq AS root_seq, 0 AS depth FROM links WHERE parent_seq IS NULL
    UNION ALL SELECT l.*, c.root_seq, c.depth + 1 FROM links l JOIN chains c ON l.parent_seq = c.evict_seq)
SELECT * FROM chains"""

FAILURE_INCIDENTS = f"""
WITH RECURSIVE {PLACED_EVENTS}, cells AS (
    SELECT time_us // 120000000 * 120000000 AS period_start_us, machine_id, job_id, count(*) AS failures, min(seq) AS id
    FROM placed WHERE event_type IN (2, 3, 5) GROUP BY 1, 2, 3 HAVING count(*) >= 2
), links AS (
    SELECT a.id AS source, b.id AS target FROM cells a JOIN cells b USING (machine_id)
    WHERE abs(a.period_start_us - b.period_start_us) <= 120000000
    UNION SELECT a.id, b.id FROM cells a JOIN cells b USING (job_id)
    WHERE abs(a.period_start_us - b.period_start_us) <= 120000000
), reached AS (
    SELECT id, id AS origin FROM cells
    UNION SELECT target, origin FROM reached JOIN links ON source = id WHERE target > origin
), incidents AS (SELECT id, min(origin) AS incident_id FROM reached GROUP BY id)
SELECT * EXCLUDE (id), count(*) OVER (PARTITION BY incident_id) AS incident_cells
FROM cells JOIN incidents USING (id)"""

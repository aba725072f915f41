"""Sessionize each machine's live failures into bursts separated by an inactivity gap.

Spark's session windows would keep all of a burst's jobs in one state row and emit it only after it closes. This job
stores its state in two tables instead, so open bursts are queryable, a continuously failing machine is spread across
many tasks, and a late failure can still merge two bursts. A micro-batch reads only the bursts that end in its own
hour partitions or later, plus their jobs; earlier failures are never reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, SECOND_US, floor_to
from faultlens.functions.events import is_failure, sum_columns
from faultlens.operators.latest import get_latest_per_key
from faultlens.operators.lines import live_events
from faultlens.operators.ordered import OrderedGroups
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.session import materialize
from faultlens.sinks.table import Table, TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.history import BY_HOUR, hour_no, hour_partition_filter
from faultlens.streaming.runner import EVERY_SECOND, Batch, RunReport, run_batches

# Bursts are keyed and partitioned by end time. When that changes, the old row is tombstoned (standing = false).
# burst_id is the burst's start time as of when it was first detected.
BURSTS = TableSpec(
    "machine_id bigint, burst_id bigint, first_us bigint, last_us bigint, failures bigint, job_count bigint, "
    "standing boolean, hour_no bigint",
    key=("machine_id", "last_us"),
    partition_by=BY_HOUR,
    self_compacting=True,
)
BURST_JOBS = TableSpec(
    "machine_id bigint, burst_id bigint, job_id bigint, hour_no bigint",
    partition_by=BY_HOUR,
    self_compacting=True,
)

_BURST_KEY = ["machine_id", "burst_id"]
_RUN_KEY = ["machine_id", "run"]


def run_burst_detection(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    gap_s: int = 120,
) -> RunReport:
    """Maintain the burst tables under ``target``. A failure within ``gap_s`` of the previous one extends its burst."""
    jobs_table = BURST_JOBS.at(spark, f"{target}/jobs")
    bursts_table = BURSTS.at(spark, f"{target}/bursts")

    def process_batch(batch: Batch) -> bool:
        if batch.label in bursts_table.labels():
            return False
        intervals = _with_reopened_bursts(
            _pieces(batch.rows, gap_s * SECOND_US), bursts_table, gap_s * SECOND_US
        )
        merged_bursts = _merge_bursts(intervals)
        jobs_table.append(
            _find_new_jobs(intervals, merged_bursts, jobs_table), batch.label
        )
        updates = merged_bursts.join(
            jobs_table.batch(batch.label).groupBy(_BURST_KEY).count(),
            _BURST_KEY,
            "left",
        )
        updates = updates.withColumn(
            "job_count", F.col("job_count") + F.zeroifnull("count")
        ).drop("count", "run")
        tombstones = (
            intervals.filter(F.isnotnull("burst_id"))
            .drop("job_id", "run")
            .withColumn("standing", F.lit(False))
        )
        changes = get_latest_per_key(
            updates.unionByName(tombstones), BURSTS.key, ["standing"]
        )
        return bursts_table.append(
            changes.select("*", hour_no(F.col("last_us"))), batch.label
        )

    failures = live_events(topic.stream(spark)).filter(is_failure())
    failure_times = failures.select(
        *MACHINE_JOB_KEY, F.unix_micros("event_ts").alias("time_us")
    )
    return run_batches(failure_times, process_batch, checkpoint, trigger)


def read_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Return all bursts detected so far, including open ones."""
    current_bursts = BURSTS.read(spark, f"{target}/bursts").filter("standing")
    bounds = (
        F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"),
    )
    return current_bursts.select("machine_id", *bounds, "failures", "job_count")


def _pieces(failures: DataFrame, gap_us: int) -> DataFrame:
    """Pre-aggregate failures into intervals per machine, job and ``gap_us`` bucket, which cannot span two bursts."""
    intervals = failures.groupBy(
        *MACHINE_JOB_KEY, floor_to("time_us", gap_us).alias("period")
    ).agg(
        F.min("time_us").alias("first_us"),
        F.max("time_us").alias("last_us"),
        F.count("*").alias("failures"),
    )
    return materialize(intervals.drop("period"))


def _with_reopened_bursts(
    new_intervals: DataFrame, bursts_table: Table, gap_us: int
) -> DataFrame:
    """Union new intervals with the stored bursts they may merge with, and assign each row a session ID, ``run``."""
    time_ranges = new_intervals.groupBy("machine_id").agg(
        F.min("first_us").alias("from_us"), F.max("last_us").alias("to_us")
    )
    from_us = (new_intervals.agg(F.min("first_us")).first()[0] or 0) - gap_us
    recent_bursts = bursts_table.read(
        partitions=lambda partition: int(partition["hour_no"]) >= from_us // HOUR_US
    )
    within_gap = (F.col("last_us") >= F.col("from_us") - gap_us) & (
        F.col("first_us") <= F.col("to_us") + gap_us
    )
    reopened = (
        recent_bursts.filter("standing")
        .join(time_ranges, "machine_id")
        .filter(within_gap)
    )
    intervals = new_intervals.unionByName(
        reopened.drop("standing", "hour_no", "from_us", "to_us"),
        allowMissingColumns=True,
    )
    groups = OrderedGroups.measure(
        new_intervals, ["machine_id"], ["first_us", "job_id"]
    )
    return materialize(
        groups.label_runs(
            intervals,
            "run",
            "first_us",
            start="first_us",
            end="last_us",
            max_gap=gap_us,
        )
    )


def _merge_bursts(intervals: DataFrame) -> DataFrame:
    """Merge each ``run`` into one burst, keeping the ID and ``job_count`` of its stored burst with the most jobs."""
    largest_burst = F.max(F.struct("job_count", "burst_id"))
    return intervals.groupBy(_RUN_KEY).agg(
        F.coalesce(largest_burst["burst_id"], "run").alias("burst_id"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        *sum_columns("failures"),
        F.zeroifnull(largest_burst["job_count"]).alias("job_count"),
        F.lit(True).alias("standing"),
    )


def _find_new_jobs(
    intervals: DataFrame, merged_bursts: DataFrame, jobs_table: Table
) -> DataFrame:
    """Return the jobs added to each merged burst, from new intervals and from the bursts merged into it."""
    stored_jobs = jobs_table.read(
        partitions=hour_partition_filter(intervals, F.col("burst_id"))
    ).drop("hour_no")
    existing_jobs = stored_jobs.join(intervals.select(*_BURST_KEY, "run"), _BURST_KEY)
    candidates = existing_jobs.select(*_RUN_KEY, "job_id").union(
        intervals.select(*_RUN_KEY, "job_id").dropna()
    )
    new_jobs = (
        candidates.join(merged_bursts, _RUN_KEY)
        .select(stored_jobs.columns)
        .subtract(existing_jobs.select(stored_jobs.columns))
    )
    return new_jobs.select("*", hour_no(F.col("burst_id")))

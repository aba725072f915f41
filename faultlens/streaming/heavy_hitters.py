"""Find the jobs with the most failures (heavy hitters) in an unbounded stream, using a fixed-size summary.

Uses a Misra-Gries summary, merged per micro-batch as in Agarwal et al., "Mergeable Summaries" (2012).
A job's count is underestimated by at most ``1 / counters`` of all failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.events import is_failure, sum_columns
from faultlens.operators.lines import live_events
from faultlens.session import materialize
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.runner import EVERY_SECOND, Batch, RunReport, run_batches

DEFAULT_COUNTERS = 2_000

# The row with a null job_id holds the residual failures not tracked by any counter, which keeps the total exact.
FAILURE_SUMMARY = TableSpec("job_id bigint, failures bigint")


def shrink_summary(counts: DataFrame, counters: int) -> DataFrame:
    """Sum ``FAILURE_SUMMARY`` rows by job, then decrement all counters equally until at most ``counters`` remain."""
    has_job = F.col("job_id").isNotNull()
    failures = F.col("failures")
    merged = materialize(counts.groupBy("job_id").agg(*sum_columns("failures")))
    largest_evicted = (
        merged.filter(has_job).orderBy(failures.desc()).offset(counters).first()
    )
    decrement = largest_evicted["failures"] if largest_evicted else 0
    adjusted_count = F.when(
        has_job & (failures > decrement), failures - decrement
    ).otherwise(0)
    residual = merged.agg(
        F.lit(None).cast("bigint").alias("job_id"),
        F.sum(failures - adjusted_count).alias("failures"),
    )
    return (
        merged.filter(adjusted_count > 0)
        .select("job_id", adjusted_count.alias("failures"))
        .unionByName(residual)
    )


def run_failure_summary(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    counters: int = DEFAULT_COUNTERS,
) -> RunReport:
    """Merge each micro-batch's failures into the ``FAILURE_SUMMARY`` table at ``target``."""
    summary_table = FAILURE_SUMMARY.at(spark, target)

    def process_batch(batch: Batch) -> bool:
        return summary_table.replace(
            shrink_summary(summary_table.read().unionByName(batch.rows), counters),
            batch.label,
        )

    failures = (
        live_events(topic.stream(spark))
        .filter(is_failure())
        .select("job_id", F.lit(1).alias("failures"))
    )
    return run_batches(failures, process_batch, checkpoint, trigger)


def read_top_jobs(
    spark: SparkSession,
    target: str,
    share: float = 0.01,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return every job with at least ``share`` of all failures, and none with less than ``share - 1 / counters``."""
    if share * counters <= 1:
        raise ValueError(
            f"{counters} counters cannot find every job with a share of {share}"
        )
    summary = FAILURE_SUMMARY.read(spark, target)
    estimates = summary.filter(F.col("job_id").isNotNull()).select(
        "job_id",
        F.col("failures").alias("estimated_failures"),
        summary.agg(F.sum("failures")).scalar().alias("all_failures"),
    )
    return estimates.filter(
        F.col("estimated_failures") >= (share - 1 / counters) * F.col("all_failures")
    )

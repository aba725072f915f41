"""Attribute failures to machines and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import fail_rate, failure_totals
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lookup import fits_broadcast
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.session import materialize


def compute_blame_factors(task_events: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate a multiplicative failure factor for each machine and job, controlling for job placement.

    An event's failure rate is modelled as the overall rate times its machine factor and job factor. Each sweep
    updates the job factors and then the machine factors to (failures + 1) / (expected failures + 1). The events are
    scanned once; the sweeps use counts aggregated by machine and job.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    pair_counts = materialize(
        drop_null_keys(task_events).groupBy(*MACHINE_JOB_KEY).agg(*failure_totals())
    )
    overall_rate = pair_counts.agg(
        fail_rate(F.sum("total_fail_count"), F.sum("total_events"))
    ).first()[0]

    def update_factors(weighted_pairs: DataFrame, key: str) -> DataFrame:
        expected_failures = overall_rate * F.sum(
            F.col("total_events") * F.col("factor")
        )
        return weighted_pairs.groupBy(key).agg(
            F.sum("total_events").alias("total_events"),
            F.sum("total_fail_count").alias("failures"),
            ((F.sum("total_fail_count") + 1) / (expected_failures + 1)).alias("factor"),
        )

    # The machines and jobs are the same in every sweep, so check the broadcast size only once.
    can_broadcast = {
        key: fits_broadcast(pair_counts.groupBy(key).count()) for key in MACHINE_JOB_KEY
    }

    def join_factors(estimates: DataFrame, key: str) -> DataFrame:
        factors = estimates.select(key, "factor")
        return pair_counts.join(
            F.broadcast(factors) if can_broadcast[key] else factors, key
        )

    weighted_counts = pair_counts.withColumn("factor", F.lit(1.0))
    for _ in range(sweeps):
        job_factors = update_factors(weighted_counts, "job_id")
        if not can_broadcast["job_id"]:
            # Spark's skew join optimization only applies when both sides come directly from a shuffle.
            job_factors = materialize(job_factors)
        machine_factors = materialize(
            update_factors(join_factors(job_factors, "job_id"), "machine_id")
        )
        weighted_counts = join_factors(machine_factors, "machine_id")

    def with_entity_columns(estimates: DataFrame, kind: str) -> DataFrame:
        return estimates.withColumnRenamed(f"{kind}_id", "entity_id").select(
            F.lit(kind).alias("kind"), "*"
        )

    return with_entity_columns(machine_factors, "machine").unionByName(
        with_entity_columns(job_factors, "job")
    )

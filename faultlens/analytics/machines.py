"""Machine-level failure analytics: uptime, hardware, removals, spikes and overcommitment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, MINUTE_US, SECOND_US, floor_to
from faultlens.functions.events import (
    EVICT,
    MACHINE_ADDED,
    MACHINE_REMOVED,
    fail_rate,
    failure_totals,
    is_failure,
    sum_columns,
)
from faultlens.operators.events import filter_placed_events, drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER, TaskHistories
from faultlens.operators.lookup import max_broadcast_bytes, row_bytes
from faultlens.operators.ordered import (
    first_after,
    with_ordered_scans,
    last_before,
    sum_before,
)
from faultlens.operators.temporal import timeline_join
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.session import materialize

MACHINE_KEY = ["machine_id"]

_MAX_BYTES_PER_MACHINE = 64 * 1024


def _filter_valid_events(machine_events: DataFrame) -> DataFrame:
    return drop_null_keys(machine_events, ["machine_id", "time_us"])


def get_cpu_capacities(machine_events: DataFrame) -> DataFrame:
    """Return the maximum recorded ``cpu_capacity`` for each machine."""
    return machine_events.groupBy("machine_id").agg(
        F.max("cpu_capacity").alias("cpu_capacity")
    )


def compute_reliability(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Compute per-machine uptime, removals and availability up to the last machine event, plus task failure counts."""
    trace_end_us = machine_events.agg(F.max("time_us")).scalar()
    state_changes = _filter_valid_events(machine_events).filter(
        F.col("event_type").isin(MACHINE_ADDED, MACHINE_REMOVED)
    )
    transitions = with_ordered_scans(
        state_changes,
        MACHINE_KEY,
        EVENT_ORDER,
        next_us=first_after("time_us"),
        next_type=first_after("event_type"),
    )
    intervals = transitions.withColumn(
        "span_us", F.coalesce("next_us", trace_end_us) - F.col("time_us")
    )
    is_up = F.col("event_type") == MACHINE_ADDED
    machine_totals = intervals.groupBy("machine_id").agg(
        F.sum(F.when(is_up, F.col("span_us")).otherwise(0)).alias("uptime_us"),
        F.count_if(is_up & (F.col("next_type") == MACHINE_REMOVED)).alias("removals"),
        F.sum("span_us").alias("known_us"),
    )
    failure_counts = task_events.filter(is_failure()).groupBy("machine_id").count()
    return machine_totals.join(failure_counts, "machine_id", "left").select(
        "machine_id",
        "uptime_us",
        "removals",
        F.try_divide("uptime_us", "known_us").alias("availability"),
        F.try_divide("uptime_us", "removals").alias("mean_uptime_us"),
        F.coalesce("count", F.lit(0)).alias("task_failures"),
    )


def compute_fail_rate_by_platform(
    task_events: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Compute failure rates per hardware platform, using each machine's platform as of the event time."""
    inventory = _filter_valid_events(machine_events).select(
        *MACHINE_KEY, *EVENT_ORDER, "platform_id"
    )
    events_by_platform = _with_platform(
        filter_placed_events(task_events), inventory
    ).groupBy("platform_id")
    totals = events_by_platform.agg(
        F.count_distinct("machine_id").alias("machine_count"), *failure_totals()
    )
    return totals.withColumn("fail_rate", fail_rate())


def _with_platform(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """As-of join ``platform_id``. Broadcast the inventory to avoid a shuffle if it is small overall and per machine."""
    sizes = inventory.groupBy("machine_id").agg(
        F.sum(row_bytes(inventory)).alias("size")
    )
    total_bytes, max_machine_bytes = sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    if (
        total_bytes > max_broadcast_bytes(events.sparkSession)
        or max_machine_bytes > _MAX_BYTES_PER_MACHINE
    ):
        joined = timeline_join(
            events, inventory, MACHINE_KEY, machine=last_before(F.struct("platform_id"))
        )
        return joined.withColumn("platform_id", F.col("machine.platform_id"))

    time = F.col("time_us")
    machine_window = Window.partitionBy("machine_id").orderBy(*EVENT_ORDER)
    records = inventory.withColumn(
        "repeats",
        F.lag("platform_id").over(machine_window).eqNullSafe(F.col("platform_id")),
    )
    changes = records.filter(~F.col("repeats")).select(
        "machine_id", time, F.lead(time).over(machine_window), "platform_id"
    )
    intervals = F.broadcast(changes.toDF("owner", "from_us", "to_us", "platform_id"))
    in_interval = (time >= F.col("from_us")) & (
        F.isnull("to_us") | (time < F.col("to_us"))
    )
    return events.join(
        intervals, (F.col("machine_id") == F.col("owner")) & in_interval, "left"
    )


def _get_removals(machine_events: DataFrame) -> DataFrame:
    """Return deduplicated removals, with ``back_us`` set to the time the machine was next added."""
    valid_events = _filter_valid_events(machine_events)
    removal_events = valid_events.filter(F.col("event_type") == MACHINE_REMOVED)
    removals = removal_events.groupBy("machine_id", "time_us").agg(
        F.min("seq").alias("seq")
    )
    additions = valid_events.filter(F.col("event_type") == MACHINE_ADDED)
    return materialize(
        timeline_join(
            removals,
            additions,
            MACHINE_KEY,
            spread_like=valid_events,
            back_us=first_after("time_us"),
        )
    )


def compute_removal_impact(
    machine_events: DataFrame, task_events: DataFrame, within_us: int = MINUTE_US
) -> DataFrame:
    """Compute each machine removal's downtime, and the failures and affected jobs in the following ``within_us``.

    Each failure counts toward all removals in a time interval, so it adds 1 to a running total at the interval's
    start and subtracts 1 at its end. To count each job once, the job interval excludes any overlap with the
    interval of that job's previous failure.
    """
    time = F.col("time_us")
    removals = _get_removals(machine_events)
    bucket = floor_to(time, within_us)
    removal_buckets = removals.select(
        "machine_id", F.explode(F.array(bucket, bucket + within_us)).alias("block")
    ).distinct()
    failures = task_events.filter(is_failure()).select(
        *MACHINE_JOB_KEY, *EVENT_ORDER, "event_type", bucket.alias("block")
    )
    candidates = materialize(
        failures.join(removal_buckets, removal_buckets.columns, "left_semi")
    )
    with_previous = with_ordered_scans(
        candidates, MACHINE_JOB_KEY, EVENT_ORDER, previous_us=last_before(time)
    )

    one, zero = F.lit(1), F.lit(0)
    is_evicted = (F.col("event_type") == EVICT).cast("int")
    has_job = F.isnotnull("job_id").cast("int")
    deltas = with_previous.select(
        "machine_id",
        "seq",
        F.stack(
            F.lit(3),
            *(time - within_us, one, is_evicted, zero),
            *(
                F.greatest(time - within_us, F.col("previous_us") + 1),
                zero,
                zero,
                has_job,
            ),
            *(time + 1, -one, -is_evicted, -has_job),
        ).alias("time_us", "failures", "evictions", "jobs_hit"),
    )
    running_totals = {
        name: sum_before(name) for name in ("failures", "evictions", "jobs_hit")
    }
    return timeline_join(removals, deltas, MACHINE_KEY, **running_totals).select(
        "machine_id",
        time.alias("removed_us"),
        (F.col("back_us") - time).alias("downtime_us"),
        *running_totals,
    )


def find_correlated_outages(
    machine_events: DataFrame,
    task_events: DataFrame,
    within_s: int = 5,
    min_machines: int = 3,
    max_p_value: float = 1e-6,
    impact_us: int = MINUTE_US,
) -> DataFrame:
    """Find groups of machines that went down together (e.g. a rack) and count the task failures that followed.

    Removals within ``within_s`` of each other form an outage only if the probability of that many, given the rate
    in the rest of the hour, is below ``max_p_value``. Larger fleets therefore need larger groups, which avoids
    chaining unrelated removals. A failure up to ``impact_us`` after a removal counts once, even if its machine
    was removed repeatedly.
    """
    removals = _get_removals(machine_events).withColumn(
        "second_us", floor_to("time_us", SECOND_US)
    )
    outage_removals = materialize(
        removals.join(
            _find_outage_seconds(removals, within_s * SECOND_US, max_p_value),
            "second_us",
        )
    )
    outages = outage_removals.groupBy("outage").agg(
        F.min("time_us").alias("start_us"),
        F.max("time_us").alias("last_removed_us"),
        F.count_distinct("machine_id").alias("machine_count"),
        F.count_distinct(F.when(F.isnull("back_us"), F.col("machine_id"))).alias(
            "still_down"
        ),
        F.max(F.col("back_us") - F.col("time_us")).alias("max_downtime_us"),
    )
    failures = (
        _filter_valid_events(task_events)
        .filter(is_failure())
        .join(outage_removals, "machine_id", "left_semi")
    )
    last_removal = last_before(F.struct("time_us", "outage"))
    joined = timeline_join(
        failures.select(*MACHINE_KEY, *EVENT_ORDER, "event_type"),
        outage_removals,
        MACHINE_KEY,
        removal=last_removal,
    )
    impact = joined.filter(
        F.col("time_us") - F.col("removal.time_us") <= impact_us
    ).groupBy("removal.outage")
    impact = impact.agg(
        F.count("*").alias("failures"),
        F.count_if(F.col("event_type") == EVICT).alias("evictions"),
    )
    large_outages = outages.filter(F.col("machine_count") >= min_machines)
    return (
        large_outages.join(impact, "outage", "left")
        .fillna(0, ["failures", "evictions"])
        .drop("outage")
    )


def _find_outage_seconds(
    removals: DataFrame, within_us: int, max_p_value: float
) -> DataFrame:
    """Assign an ``outage`` ID to each second in a significant removal burst. All steps use per-second aggregates."""
    second = F.col("second_us")
    per_second = removals.groupBy(second).agg(
        F.count_distinct("machine_id").alias("removed")
    )
    sliding_windows = per_second.withColumn(
        "end_us", F.explode(F.sequence(second, second + within_us, F.lit(SECOND_US)))
    )
    per_window = sliding_windows.groupBy("end_us").agg(
        *sum_columns("removed"), floor_to(F.max(second), HOUR_US).alias("hour")
    )
    per_hour = per_second.groupBy(floor_to(second, HOUR_US).alias("hour")).agg(
        F.sum("removed").alias("in_hour")
    )

    observed = F.col("removed")
    expected = (F.greatest(F.col("in_hour") - observed, F.lit(0)) + 1) * (
        (within_us + SECOND_US) / HOUR_US
    )
    # Chernoff bound on the Poisson tail probability.
    is_significant = observed * F.log(
        observed / expected
    ) - observed + expected >= -math.log(max_p_value)
    bursts = per_window.join(per_hour, "hour").filter(
        (observed > expected) & is_significant
    )
    burst_seconds = (
        sliding_windows.join(bursts, "end_us", "left_semi").select(second).distinct()
    )
    time_window = Window.orderBy(second)
    gaps = burst_seconds.withColumn(
        "opens", second - F.lag(second).over(time_window) > within_us
    )
    return gaps.select(second, F.count_if("opens").over(time_window).alias("outage"))


def detect_failure_spikes(
    task_events: DataFrame,
    period_us: int = 10 * MINUTE_US,
    baseline_periods: int = 6,
    min_failures: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Find periods in which a machine's failure count exceeds ``factor`` times its trailing average.

    Events are pre-aggregated, so the window function processes one row per machine and period.
    """
    period = floor_to("time_us", period_us).alias("period_start_us")
    grouped_failures = (
        filter_placed_events(task_events)
        .filter(is_failure())
        .groupBy("machine_id", period)
    )
    machine_window = Window.partitionBy("machine_id").orderBy("period_start_us")
    trailing_sum = F.sum("failures").over(
        machine_window.rangeBetween(-baseline_periods * period_us, -period_us)
    )
    period_counts = grouped_failures.agg(F.count("*").alias("failures")).withColumn(
        "earlier", F.coalesce(trailing_sum, F.lit(0))
    )
    fail_count = F.col("failures")
    spikes = period_counts.filter(
        (fail_count >= min_failures)
        & (fail_count * baseline_periods > factor * F.col("earlier"))
    )
    return spikes.withColumn("baseline", F.col("earlier") / baseline_periods).drop(
        "earlier"
    )


def compute_peak_allocation(
    task_events: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Compute each machine's peak concurrent tasks, peak requested CPU and eviction count."""
    placed_attempts = (
        TaskHistories(task_events)
        .ended_attempts()
        .filter(F.isnotnull("machine_id") & (F.col("duration_us") > 0))
    )
    attempts = materialize(
        placed_attempts.select(
            "machine_id", *EVENT_ORDER, "end_us", "cpu_request", "outcome"
        )
    )
    cpu_request = F.coalesce(F.col("cpu_request").cast("double"), F.lit(0.0))
    deltas = attempts.select(
        "machine_id",
        "seq",
        F.stack(
            F.lit(2),
            *(F.col("time_us"), F.lit(1), cpu_request, F.lit(0)),
            *(
                F.col("end_us"),
                F.lit(-1),
                -cpu_request,
                (F.col("outcome") == EVICT).cast("int"),
            ),
        ).alias("time_us", "tasks", "cpu", "evictions"),
    )
    # Sort ends before starts at the same timestamp so running totals never overstate the actual allocation.
    order_cols = ["time_us", "tasks", "seq"]
    running_totals = with_ordered_scans(
        deltas,
        MACHINE_KEY,
        order_cols,
        tasks_before=sum_before("tasks"),
        cpu_before=sum_before("cpu"),
    )
    peaks = running_totals.groupBy("machine_id").agg(
        F.max(F.col("tasks_before") + F.col("tasks")).alias("peak_tasks"),
        F.max(F.col("cpu_before") + F.col("cpu")).alias("peak_cpu"),
        *sum_columns("evictions"),
    )
    with_capacity = peaks.join(get_cpu_capacities(machine_events), "machine_id", "left")
    return with_capacity.select(
        *peaks.columns, F.try_divide("peak_cpu", "cpu_capacity").alias("overcommit")
    )

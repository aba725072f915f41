"""Detection and root cause analysis of cluster-wide failure rate spikes.

Every event in a spike is tagged with its candidate causes. Each cause is then ranked by excess failures: the
observed failures among its events minus those expected at the baseline rate. This shows correlation, not causation,
and causes can overlap, so their shares need not sum to 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.analytics.attributes import attribute_history
from faultlens.analytics.constraints import get_distinct_constraints
from faultlens.analytics.usage import compute_machine_load
from faultlens.functions.clock import MINUTE_US, floor_to
from faultlens.functions.events import (
    MACHINE_REMOVED,
    fail_rate,
    failure_totals,
    sum_columns,
)
from faultlens.operators.events import filter_placed_events, drop_null_keys
from faultlens.operators.latest import get_latest_per_key
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.operators.ordered import with_ordered_scans, sum_before
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize

_PERIOD_COLUMN = "period_start_us"
_MACHINE_PERIOD_KEY = ["machine_id", _PERIOD_COLUMN]
_TOTAL_COLUMNS = ("total_events", "total_fail_count")


@dataclass(frozen=True)
class SpikeRules:
    """Thresholds for spike detection and root cause attribution.

    A spike period has a failure rate at least ``min_ratio`` times the median and more than ``min_sigmas`` standard
    errors above it. An attribute change remains a candidate cause for ``change_periods`` periods. A machine is
    overloaded when its CPU or memory utilization is at least ``high_load``.
    """

    period_us: int = 5 * MINUTE_US
    min_ratio: float = 1.2
    min_sigmas: float = 3.0
    change_periods: int = 6
    high_load: float = 0.8


DEFAULT_RULES = SpikeRules()


def detect_spike_periods(
    task_events: DataFrame, rules: SpikeRules = DEFAULT_RULES
) -> DataFrame:
    """Return spike periods with their ``baseline_rate``. Consecutive periods share the same ``spike_start_us``.

    The global windows process one row per period, which is under 9,000 rows for a month.
    """
    events_by_period = filter_placed_events(task_events).groupBy(
        floor_to("time_us", rules.period_us).alias(_PERIOD_COLUMN)
    )
    totals = events_by_period.agg(*failure_totals()).withColumn(
        "baseline_rate", F.median(fail_rate()).over(Window.partitionBy())
    )
    baseline = F.col("baseline_rate")
    sigma = F.sqrt(baseline * (1 - baseline) / F.col("total_events"))
    spike_periods = totals.filter(
        (fail_rate() >= rules.min_ratio * baseline)
        & (fail_rate() > baseline + rules.min_sigmas * sigma)
    )
    time_window = Window.orderBy(_PERIOD_COLUMN)
    is_consecutive = (
        F.lag(_PERIOD_COLUMN)
        .over(time_window)
        .eqNullSafe(F.col(_PERIOD_COLUMN) - rules.period_us)
    )
    with_spike_start = spike_periods.withColumn(
        "spike_start_us", F.when(~is_consecutive, F.col(_PERIOD_COLUMN))
    )
    return with_spike_start.withColumn(
        "spike_start_us", F.max("spike_start_us").over(time_window)
    )


def find_root_causes(
    task_events: DataFrame,
    job_events: DataFrame,
    machine_events: DataFrame,
    machine_attributes: DataFrame,
    task_constraints: DataFrame,
    task_usage: DataFrame,
    rules: SpikeRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each spike's causes by excess failures, keeping those with a failure rate at or above the spike's.

    ``cause_kind`` is job, machine_removal, attribute_change, constraint or load. ``explained_share`` is the
    ratio of the cause's excess failures to the spike's.
    """
    spike_periods = materialize(detect_spike_periods(task_events, rules))
    # Safe to broadcast: at most one row per period, regardless of cluster size.
    spike_lookup = F.broadcast(spike_periods.select(_PERIOD_COLUMN, "spike_start_us"))

    def join_spike_periods(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(_PERIOD_COLUMN, floor_to(time_col, rules.period_us)).join(
            spike_lookup, _PERIOD_COLUMN
        )

    spike_events = join_spike_periods(filter_placed_events(task_events), "time_us")
    task_totals = materialize(
        spike_events.groupBy("spike_start_us", *TASK_KEY).agg(*failure_totals())
    )
    machine_totals = spike_events.groupBy("spike_start_us", *_MACHINE_PERIOD_KEY).agg(
        *failure_totals()
    )
    machine_causes = [
        _get_removal_causes(machine_events, rules),
        _get_attribute_change_causes(machine_attributes, rules),
        _get_overload_causes(
            join_spike_periods(task_usage, "start_time_us"), machine_events, rules
        ),
    ]
    tagged_totals = [
        _get_job_causes(task_totals, job_events),
        task_totals.join(_get_constraint_causes(task_constraints), list(TASK_KEY)).drop(
            *TASK_KEY
        ),
        machine_totals.join(
            reduce(DataFrame.unionByName, machine_causes).distinct(),
            _MACHINE_PERIOD_KEY,
        ).drop(*_MACHINE_PERIOD_KEY),
    ]
    causes = (
        reduce(DataFrame.unionByName, tagged_totals)
        .groupBy("spike_start_us", "cause_kind", "cause")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
    )
    return _rank_causes(causes, spike_periods, rules)


def _cause_columns(kind: str, description: Column) -> list[Column]:
    return [F.lit(kind).alias("cause_kind"), description.alias("cause")]


def _get_job_causes(task_totals: DataFrame, job_events: DataFrame) -> DataFrame:
    owners = get_latest_per_key(
        drop_null_keys(job_events, ["job_id", "time_us", "user_hash"]),
        ["job_id"],
        EVENT_ORDER,
    )
    job_totals = (
        task_totals.groupBy("spike_start_us", "job_id")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .join(owners, "job_id", "left")
    )
    description = F.concat_ws(
        " of user ", F.format_string("job %d", "job_id"), "user_hash"
    )
    return job_totals.select(
        "spike_start_us", *_TOTAL_COLUMNS, *_cause_columns("job", description)
    )


def _get_constraint_causes(task_constraints: DataFrame) -> DataFrame:
    operator_symbol = F.lit(["=", "!=", "<", ">"])[F.col("comparison_operator")]
    description = F.concat_ws(" ", "attribute_name", operator_symbol, "demand")
    return get_distinct_constraints(task_constraints).select(
        *TASK_KEY, *_cause_columns("constraint", description)
    )


def _get_removal_causes(machine_events: DataFrame, rules: SpikeRules) -> DataFrame:
    """Group removals in the same period (e.g. a rack outage) into one cause. Failures may lag by up to a minute."""
    removals = machine_events.filter(F.col("event_type") == MACHINE_REMOVED)
    period, lagged_period = (
        floor_to(F.col("time_us") + lag_us, rules.period_us)
        for lag_us in (0, MINUTE_US)
    )
    description = F.format_string("machines removed in the period from %d", period)
    return removals.select(
        "machine_id",
        F.explode(F.array(period, lagged_period)).alias(_PERIOD_COLUMN),
        *_cause_columns("machine_removal", description),
    )


def _get_attribute_change_causes(
    machine_attributes: DataFrame, rules: SpikeRules
) -> DataFrame:
    """Group changes to the same value (e.g. a rollout) into one cause, excluding the initial inventory at time 0."""
    changes = attribute_history(machine_attributes).filter(F.col("valid_from_us") > 0)
    start_us = floor_to("valid_from_us", rules.period_us)
    end_us = F.least(
        start_us + (rules.change_periods - 1) * rules.period_us,
        F.col("valid_to_us") - 1,
    )
    description = F.format_string("%s set to %s", "attribute_name", "attribute_value")
    candidate_periods = F.explode(
        F.sequence(start_us, end_us, F.lit(rules.period_us))
    ).alias(_PERIOD_COLUMN)
    return changes.select(
        "machine_id",
        candidate_periods,
        *_cause_columns("attribute_change", description),
    )


def _get_overload_causes(
    task_usage: DataFrame, machine_events: DataFrame, rules: SpikeRules
) -> DataFrame:
    resources = ("cpu", "memory")
    capacity_aggs = (F.max(f"{name}_capacity").alias(name) for name in resources)
    capacities = machine_events.groupBy("machine_id").agg(*capacity_aggs)
    loads = compute_machine_load(task_usage, rules.period_us).join(
        capacities, "machine_id"
    )
    overloaded_resources = F.array(
        *(
            F.when(F.col(f"{name}_load") >= rules.high_load * F.col(name), name)
            for name in resources
        )
    )
    overloads = loads.select(
        *_MACHINE_PERIOD_KEY,
        F.explode(F.array_compact(overloaded_resources)).alias("resource"),
    )
    description = F.concat(
        "resource", F.lit(f" load of at least {rules.high_load:.0%} of capacity")
    )
    return overloads.select(*_MACHINE_PERIOD_KEY, *_cause_columns("load", description))


def _rank_causes(
    causes: DataFrame, spike_periods: DataFrame, rules: SpikeRules
) -> DataFrame:
    excess_failures = F.col("total_fail_count") - F.col("baseline_rate") * F.col(
        "total_events"
    )
    spikes = spike_periods.groupBy("spike_start_us", "baseline_rate").agg(
        (F.max(_PERIOD_COLUMN) + rules.period_us).alias("spike_end_us"),
        fail_rate(F.sum("total_fail_count"), F.sum("total_events")).alias(
            "spike_fail_rate"
        ),
        F.sum(excess_failures).alias("spike_excess"),
    )
    candidates = causes.join(F.broadcast(spikes), "spike_start_us").filter(
        fail_rate() >= F.col("spike_fail_rate")
    )
    order_cols = ["shortfall", "total_events", "cause_kind", "cause"]
    candidates = materialize(candidates.withColumn("shortfall", -excess_failures))
    return with_ordered_scans(
        candidates, ["spike_start_us"], order_cols, ahead=sum_before(F.lit(1))
    ).select(
        "spike_start_us",
        "spike_end_us",
        "spike_fail_rate",
        "baseline_rate",
        (F.col("ahead") + 1).cast("int").alias("rank_no"),
        "cause_kind",
        "cause",
        *_TOTAL_COLUMNS,
        fail_rate().alias("fail_rate"),
        excess_failures.alias("excess_failures"),
        (excess_failures / F.col("spike_excess")).alias("explained_share"),
    )

"""Approximate distinct counts of tasks, jobs and machines with failures, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, floor_to
from faultlens.functions.events import is_failure
from faultlens.operators.events import filter_placed_events
from faultlens.schemas import TASK_KEY
from faultlens.sinks.table import TableSpec

REACH_SKETCHES = TableSpec(
    "hour_start_us bigint, failures bigint, tasks binary, jobs binary, machines binary"
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_hourly_sketches(task_events: DataFrame) -> DataFrame:
    """Build one ``REACH_SKETCHES`` row for each hour that has failures."""
    failures = filter_placed_events(task_events).filter(
        is_failure() & F.isnotnull("task_index")
    )
    return failures.groupBy(floor_to("time_us", HOUR_US).alias("hour_start_us")).agg(
        F.count("*").alias("failures"),
        F.hll_sketch_agg(F.xxhash64(*TASK_KEY), _HLL_LG_CONFIG_K).alias("tasks"),
        F.hll_sketch_agg("job_id", _HLL_LG_CONFIG_K).alias("jobs"),
        F.hll_sketch_agg("machine_id", _HLL_LG_CONFIG_K).alias("machines"),
    )


def estimate_failure_reach(sketches: DataFrame) -> DataFrame:
    """Estimate hourly distinct counts and cumulative distinct tasks. The global window processes one row per hour."""
    cumulative_sketch = F.hll_union_agg("tasks").over(Window.orderBy("hour_start_us"))
    return sketches.select(
        "hour_start_us",
        "failures",
        F.hll_sketch_estimate("tasks").alias("task_count"),
        F.hll_sketch_estimate("jobs").alias("job_count"),
        F.hll_sketch_estimate("machines").alias("machine_count"),
        F.hll_sketch_estimate(cumulative_sketch).alias("tasks_so_far"),
    )

"""Eviction root-cause analysis: preempting tasks and the eviction cascades they trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, floor_to
from faultlens.functions.events import EVICT, SCHEDULE
from faultlens.operators.events import drop_null_keys
from faultlens.operators.graph import find_roots
from faultlens.operators.lifecycle import EVENT_ORDER, filter_lifecycle_events
from faultlens.operators.ordered import first_after, with_ordered_scans, last_before
from faultlens.operators.temporal import timeline_join
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize


def _filter_complete_events(task_events: DataFrame) -> DataFrame:
    return drop_null_keys(
        filter_lifecycle_events(task_events), ["machine_id", "priority"]
    )


def _with_preemptor(
    events: DataFrame, candidates: DataFrame, extra_col: str, tolerance_us: int
) -> DataFrame:
    """Add ``preemptor`` to each eviction: the first higher-priority placement on its machine within ``tolerance_us``.

    ``candidates`` contains the same events, with a column ``extra_col`` to include in the ``preemptor`` struct.

    Evictions with the same machine, time bucket and priority share the same candidate placements, so each placement
    is joined once per group rather than once per eviction. An as-of join then selects the first.
    """
    join_keys = ["machine_id", "block", "priority"]
    time_bucket = floor_to("time_us", tolerance_us)
    evict_events = events.filter(F.col("event_type") == EVICT).withColumn(
        "block", time_bucket
    )
    evictions = evict_events.select(*join_keys, *EVENT_ORDER, "job_id")
    placements = candidates.filter(F.col("event_type") == SCHEDULE).select(
        "machine_id",
        *EVENT_ORDER,
        F.struct(*EVENT_ORDER, "priority", extra_col).alias("preemptor"),
        F.explode(F.array(time_bucket - tolerance_us, time_bucket)).alias("block"),
    )
    group_placements = placements.join(
        evictions.select(*join_keys).distinct(), ["machine_id", "block"]
    )
    group_placements = materialize(
        group_placements.filter(F.col("preemptor.priority") > F.col("priority"))
    )
    matched = timeline_join(
        evictions,
        group_placements,
        join_keys,
        others_first=False,
        preemptor=first_after("preemptor"),
    )
    is_within_tolerance = F.col("preemptor.time_us") - F.col("time_us") <= tolerance_us
    return matched.withColumn(
        "preemptor", F.when(is_within_tolerance, F.col("preemptor"))
    )


def find_preemptors(task_events: DataFrame, tolerance_us: int = SECOND_US) -> DataFrame:
    """Return each eviction with the next higher-priority placement on its machine within ``tolerance_us``, if any."""
    events = _filter_complete_events(task_events)
    return _with_preemptor(events, events, "job_id", tolerance_us).select(
        F.col("seq").alias("evict_seq"),
        "machine_id",
        "job_id",
        "priority",
        *(
            F.col("preemptor")[name].alias(f"preemptor_{name}")
            for name in ("seq", "job_id", "priority")
        ),
        (F.col("preemptor.time_us") - F.col("time_us")).alias("lead_us"),
    )


def find_eviction_cascades(
    task_events: DataFrame, tolerance_us: int = SECOND_US
) -> DataFrame:
    """Return each eviction with its parent, the root eviction of its cascade, and its depth.

    The parent is the preemptor's own eviction immediately before its placement. A parent must have a higher
    priority, so cascades cannot contain cycles.
    """
    events = _filter_complete_events(task_events)
    with_previous = with_ordered_scans(
        events,
        TASK_KEY,
        EVENT_ORDER,
        previous=last_before(F.struct("seq", "event_type", "priority")),
    )
    previous = F.col("preemptor.previous")
    is_parent = (previous["event_type"] == EVICT) & (
        previous["priority"] > F.col("priority")
    )
    evictions = _with_preemptor(events, with_previous, "previous", tolerance_us)
    nodes = materialize(
        evictions.select("seq", F.when(is_parent, previous["seq"])).toDF(
            "node", "parent"
        )
    )

    with_roots = nodes.join(
        find_roots(drop_null_keys(nodes, ["parent"])), "node", "left"
    )
    return with_roots.select(
        F.col("node").alias("evict_seq"),
        F.col("parent").alias("parent_seq"),
        F.coalesce("root", "node").alias("root_seq"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )

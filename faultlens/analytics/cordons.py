"""A backtest of closing machines to new work after repeated failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US
from faultlens.functions.events import is_failure
from faultlens.operators.graph import find_reachable_nodes
from faultlens.operators.lifecycle import EVENT_ORDER, TaskHistories
from faultlens.operators.ordered import (
    first_after,
    with_ordered_scans,
    last_before,
    sum_before,
)
from faultlens.operators.temporal import timeline_join
from faultlens.session import materialize

_MACHINE_KEY = ["machine_id"]


def backtest_cordons(
    task_events: DataFrame,
    min_failures: int = 5,
    lookback_us: int = 2 * MINUTE_US,
    length_us: int = 30 * MINUTE_US,
) -> DataFrame:
    """Each cordon that the rule would have started, with the failing and the good runs that it would have refused.

    A cordon starts at a failure that is at least the ``min_failures``-th within ``lookback_us``, unless one holds.
    Each such moment links to the first one after its own cordon would end, and the cordons are the chain of links
    from a machine's first. No task has to walk through a machine's failures.
    """
    if min(min_failures, lookback_us, length_us) < 1:
        raise ValueError(
            "the number of failures, the lookback and the length must be positive"
        )
    time, failed = F.col("time_us"), F.col("failed")
    placed = (
        TaskHistories(task_events).ended_attempts().filter(F.isnotnull("machine_id"))
    )
    runs = materialize(
        placed.select(
            "machine_id", *EVENT_ORDER, "end_us", is_failure("outcome").alias("failed")
        )
    )
    alarms = materialize(
        _find_threshold_breaches(runs.filter(failed), min_failures, lookback_us)
    )

    expiries = alarms.withColumns({"alarm_us": time, "time_us": time + length_us})
    linked = timeline_join(
        expiries, alarms, _MACHINE_KEY, others_first=False, next_us=first_after(time)
    ).dropna()
    links = linked.select(
        *(F.array("machine_id", moment) for moment in ("alarm_us", "next_us"))
    )
    firsts = (
        alarms.groupBy("machine_id")
        .agg(F.array("machine_id", F.min(time)))
        .drop("machine_id")
    )
    cordons = (
        find_reachable_nodes(firsts, links)
        .select(F.col("node")[0], F.col("node")[1])
        .toDF("machine_id", "cordon_us")
    )

    starts = cordons.withColumns({"time_us": F.col("cordon_us"), "seq": F.lit(0)})
    later = timeline_join(
        runs,
        starts,
        _MACHINE_KEY,
        others_first=False,
        cordon_us=last_before("cordon_us"),
    )
    refused = later.filter(time < F.col("cordon_us") + length_us).groupBy(
        cordons.columns
    )
    counts = refused.agg(
        F.count_if(failed).alias("failures_avoided"),
        F.count_if(~failed).alias("finishes_displaced"),
    )
    return cordons.join(counts, cordons.columns, "left").fillna(0)


def _find_threshold_breaches(
    failures: DataFrame, min_failures: int, lookback_us: int
) -> DataFrame:
    """The distinct failure times at which a machine has enough. Each failure counts from its time until it expires."""
    changes = F.stack(
        F.lit(2), "end_us", F.lit(1), F.col("end_us") + lookback_us, F.lit(-1)
    ).alias("time_us", "step")
    moments = failures.select("machine_id", changes).groupBy("machine_id", "time_us")
    moments = moments.agg(
        F.sum("step").alias("change"), (F.max("step") > 0).alias("has_failure")
    )
    counted = with_ordered_scans(
        materialize(moments), _MACHINE_KEY, ["time_us"], before=sum_before("change")
    )
    alarming = counted.filter(
        F.col("has_failure") & (F.col("before") + F.col("change") >= min_failures)
    )
    return alarming.select(
        "machine_id", "time_us", F.lit(0).cast("bigint").alias("seq")
    )

"""Machine attribute history and failure rates by attribute value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import fail_rate, is_failure, sum_columns
from faultlens.operators.events import filter_placed_events, drop_null_keys
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)
from faultlens.operators.temporal import timeline_join
from faultlens.sinks.table import TableSpec

ATTRIBUTE_KEY = ("machine_id", "attribute_name")

ATTRIBUTE_HISTORY = TableSpec(
    "machine_id bigint, attribute_name string, attribute_value string, valid_from_us bigint, valid_to_us bigint"
)

_MAX_TIME_US = 2**63 - 1
_TOTAL_COLUMNS = ("total_events", "total_fail_count")


def get_attribute_changes(machine_attributes: DataFrame) -> DataFrame:
    """Return the rows with a non-null machine id, attribute name and timestamp."""
    return drop_null_keys(machine_attributes, [*ATTRIBUTE_KEY, "time_us"])


def is_set() -> Column:
    """Return whether a row sets its attribute, possibly to null, rather than deleting it."""
    return ~F.col("attribute_deleted").eqNullSafe(True)


def attribute_history(machine_attributes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each machine attribute. Current values have a null ``valid_to_us``.

    If several changes share a timestamp, only the last is kept. Updates that repeat the current value are ignored.
    """
    changes = get_attribute_changes(machine_attributes)
    groups = OrderedGroups.measure(changes, ATTRIBUTE_KEY, EVENT_ORDER)
    with_next_time = groups.annotate(
        groups.spread(changes), next_us=first_after("time_us")
    )
    deduplicated = with_next_time.filter(~F.col("next_us").eqNullSafe(F.col("time_us")))

    state = F.struct(
        is_set().alias("is_set"),
        F.when(is_set(), F.col("attribute_value")).alias("value"),
    )
    transitions = groups.annotate(deduplicated, previous=last_before(state)).filter(
        ~state.eqNullSafe(F.col("previous"))
    )
    intervals = groups.annotate(transitions, valid_to_us=first_after("time_us")).filter(
        is_set()
    )
    return intervals.select(
        *ATTRIBUTE_KEY,
        "attribute_value",
        F.col("time_us").alias("valid_from_us"),
        "valid_to_us",
    )


def compute_fail_rate_by_attribute(
    task_events: DataFrame, machine_attributes: DataFrame
) -> DataFrame:
    """Compute failure rates per attribute and value, using each machine's attributes as of the event time.

    To avoid duplicating events per attribute, an interval's counts are the machine's running totals at its end minus
    those at its start. Events are therefore sorted once, regardless of the number of attributes.
    """
    events = filter_placed_events(task_events)
    boundaries = attribute_history(machine_attributes).select(
        *ATTRIBUTE_KEY,
        "attribute_value",
        F.xxhash64("attribute_name").alias("seq"),
        F.stack(
            F.lit(2),
            *(F.col("valid_from_us"), F.lit(-1)),
            *(F.coalesce("valid_to_us", F.lit(_MAX_TIME_US)), F.lit(1)),
        ).alias("time_us", "sign"),
    )
    running_totals = timeline_join(
        boundaries,
        events,
        ["machine_id"],
        others_first=False,
        spread_like=events.unionByName(
            get_attribute_changes(machine_attributes), allowMissingColumns=True
        ),
        total_events=sum_before(F.lit(1)),
        total_fail_count=sum_before(is_failure().cast("int")),
    )
    machine_totals = running_totals.groupBy(*ATTRIBUTE_KEY, "attribute_value").agg(
        *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in _TOTAL_COLUMNS)
    )
    by_value = machine_totals.filter(F.col("total_events") > 0).groupBy(
        "attribute_name", "attribute_value"
    )
    return by_value.agg(
        F.count("*").alias("machine_count"), *sum_columns(*_TOTAL_COLUMNS)
    ).withColumn("fail_rate", fail_rate())

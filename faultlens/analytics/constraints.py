"""Count the machines that satisfy each task's placement constraints.

The implementation avoids a cross join between tasks and machines:

* Tasks with the same constraint set are evaluated once.
* Only a constraint's exceptions are stored: the machines for which it evaluates differently than for a machine
  without the attribute.
* Machine sets are stored as bitmaps, so combining two constraints processes thousands of machines per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.analytics.attributes import ATTRIBUTE_KEY, get_attribute_changes, is_set
from faultlens.functions.events import is_failure
from faultlens.functions.fingerprint import fingerprint
from faultlens.operators.events import drop_null_keys
from faultlens.operators.latest import get_latest_per_key
from faultlens.operators.lifecycle import EVENT_ORDER
from faultlens.operators.lookup import lookup_join
from faultlens.operators.ordered import first_after, with_ordered_scans
from faultlens.schemas import TASK_KEY
from faultlens.session import materialize

# Comparison operator codes.
EQUAL, NOT_EQUAL, LESS, GREATER = range(4)

CONSTRAINT_KEY = ("attribute_name", "comparison_operator", "demand")

# Machines are hashed into groups that fill about three quarters of one of Spark's 32,768-bit bitmaps.
_MACHINES_PER_GROUP = 24_000
_BITMAP_KEY = ("machine_group", "bucket")
_ATTRIBUTE_BITMAP_KEY = ("attribute_name", *_BITMAP_KEY)


def get_distinct_constraints(task_constraints: DataFrame) -> DataFrame:
    """Return each task's distinct valid constraints. A null attribute value becomes an empty ``demand`` string."""
    non_null = drop_null_keys(task_constraints, [*TASK_KEY, "attribute_name"])
    valid = non_null.filter(F.col("comparison_operator").between(EQUAL, GREATER))
    return (
        valid.withColumn("demand", F.coalesce("attribute_value", F.lit("")))
        .select(*TASK_KEY, *CONSTRAINT_KEY)
        .distinct()
    )


def eligible_machines(
    task_constraints: DataFrame, machine_attributes: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Count each constrained task's failures and the machines whose latest attributes satisfy all its constraints."""
    constraints = get_distinct_constraints(task_constraints)
    # Identify each task's constraint set by a 128-bit fingerprint, so the set never has to fit in a single row.
    hash_parts = (
        F.bit_xor(part).alias(name)
        for name, part in fingerprint(*CONSTRAINT_KEY).items()
    )
    tasks = materialize(
        constraints.groupBy(*TASK_KEY).agg(F.struct(*hash_parts).alias("set_id"))
    )
    representative_tasks = (
        tasks.groupBy("set_id")
        .agg(F.min(F.struct(*TASK_KEY)).alias("task"))
        .select("set_id", "task.*")
    )
    constraint_sets = materialize(
        representative_tasks.join(constraints, list(TASK_KEY)).drop(*TASK_KEY)
    )

    changes = get_attribute_changes(machine_attributes)
    machine_count = changes.select("machine_id").distinct().count()
    exceptions = _build_exception_bitmaps(
        constraint_sets.select(*CONSTRAINT_KEY).distinct(),
        materialize(_index_current_attributes(changes, machine_count)),
    )
    eligible_counts = _count_eligible_machines(
        constraint_sets, exceptions, machine_count
    )

    failure_counts = task_events.filter(is_failure()).groupBy(*TASK_KEY).count()
    return (
        lookup_join(tasks, eligible_counts, ["set_id"])
        .join(failure_counts, list(TASK_KEY), "left")
        .select(
            *TASK_KEY,
            "eligible_machines",
            F.coalesce("count", F.lit(0)).alias("failures"),
        )
    )


def _as_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint")).otherwise(0)


def _is_satisfied_without_attribute() -> Column:
    """Return whether a missing attribute satisfies the constraint. It compares as an empty string, or as 0."""
    operator = F.col("comparison_operator")
    operand = F.col("demand")
    return (
        F.when(operator == EQUAL, operand == "")
        .when(operator == NOT_EQUAL, operand != "")
        .otherwise((operator == LESS) & (_as_integer(operand) > 0))
    )


def _index_current_attributes(changes: DataFrame, machine_count: int) -> DataFrame:
    """Return each machine's current non-empty attribute values, with its bitmap key and ``bit`` position."""
    current = get_latest_per_key(changes, ATTRIBUTE_KEY, EVENT_ORDER).filter(
        is_set() & (F.col("attribute_value") != "")
    )
    group = F.pmod(
        F.xxhash64("machine_id"), F.lit(machine_count // _MACHINES_PER_GROUP + 1)
    )
    position = F.row_number().over(
        Window.partitionBy("machine_group").orderBy("machine_id")
    )
    positions = (
        changes.select("machine_id", group.alias("machine_group"))
        .distinct()
        .withColumn("place", position)
    )
    return current.join(positions, "machine_id").select(
        "attribute_name",
        F.col("attribute_value").alias("value"),
        "machine_group",
        F.bitmap_bucket_number("place").alias("bucket"),
        F.bitmap_bit_position("place").alias("bit"),
    )


def _build_exception_bitmaps(
    constraints: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Build bitmaps of the ``machines`` for which each constraint evaluates differently than for a missing attribute."""
    operator = F.col("comparison_operator")
    operand = F.col("demand")
    machine_bitmap = F.bitmap_construct_agg("bit").alias("machines")

    equality_constraints = constraints.filter((operator <= NOT_EQUAL) & (operand != ""))
    equality_matches = equality_constraints.join(
        attributes.withColumnRenamed("value", "demand"), ["attribute_name", "demand"]
    )

    # All other exceptions are machines with a value at or above a lower bound: a cumulative union in descending order.
    lower_bound = (
        F.when(operator == GREATER, _as_integer(operand) + 1)
        .when(operator == LESS, F.nullif(_as_integer(operand), F.lit(0)))
        .when(operand == "", 0)
    )
    range_constraints = drop_null_keys(
        constraints.withColumn("number", lower_bound), ["number"]
    )
    range_attributes = attributes.join(range_constraints, "attribute_name", "left_semi")
    value_bitmaps = range_attributes.groupBy(
        *_ATTRIBUTE_BITMAP_KEY, _as_integer(F.col("value")).alias("number")
    ).agg(machine_bitmap)
    lookups = range_constraints.join(
        attributes.select(*_ATTRIBUTE_BITMAP_KEY).distinct(), "attribute_name"
    )
    cumulative_union = F.bitmap_or_agg("machines").over(
        Window.partitionBy(*_ATTRIBUTE_BITMAP_KEY).orderBy(F.desc("number"))
    )
    # Each window partition has at most one row per machine in the bitmap. The number of constraints is unbounded, so
    # they only look up the next existing machine value, using narrow rows whose groups are split if necessary.
    machine_values = value_bitmaps.drop("machines").withColumn("held", F.col("number"))
    scan_input = materialize(
        lookups.unionByName(machine_values, allowMissingColumns=True)
    )
    with_next_value = with_ordered_scans(
        scan_input,
        _ATTRIBUTE_BITMAP_KEY,
        ["number", "held", "demand"],
        reached=first_after("held"),
    )
    cumulative_bitmaps = value_bitmaps.select(
        *_ATTRIBUTE_BITMAP_KEY,
        F.col("number").alias("reached"),
        cumulative_union.alias("machines"),
    )
    range_matches = with_next_value.filter(operator.isNotNull()).join(
        cumulative_bitmaps, [*_ATTRIBUTE_BITMAP_KEY, "reached"]
    )
    range_bitmaps = range_matches.drop("number", "held", "reached")
    return (
        equality_matches.groupBy(*CONSTRAINT_KEY, *_BITMAP_KEY)
        .agg(machine_bitmap)
        .unionByName(range_bitmaps)
    )


def _count_eligible_machines(
    constraint_sets: DataFrame, exceptions: DataFrame, machine_count: int
) -> DataFrame:
    """Count the ``eligible_machines`` for each constraint set.

    If a machine without the attribute fails a constraint, its exceptions are an allowlist; otherwise, a denylist.
    """
    requires_attribute = ~_is_satisfied_without_attribute()
    set_bitmaps = constraint_sets.join(exceptions, list(CONSTRAINT_KEY)).groupBy(
        "set_id", *_BITMAP_KEY
    )
    set_bitmaps = set_bitmaps.agg(
        F.count_if(requires_attribute).alias("selective_met"),
        F.bitmap_and_agg(F.when(requires_attribute, F.col("machines"))).alias(
            "admitted"
        ),
        F.bitmap_or_agg(F.when(~requires_attribute, F.col("machines"))).alias("barred"),
    )
    cardinalities = (
        set_bitmaps.withColumn("machines", F.explode(F.array("admitted", "barred")))
        .groupBy(
            "set_id",
            *_BITMAP_KEY,
            "selective_met",
            F.bitmap_count("barred").alias("barred"),
        )
        .agg(F.bitmap_count(F.bitmap_or_agg("machines")).alias("admitted_or_barred"))
    )
    allowlist_counts = constraint_sets.groupBy("set_id").agg(
        F.count_if(requires_attribute).alias("selective")
    )
    allowed_count = F.when(
        F.col("selective_met") == F.col("selective"),
        F.col("admitted_or_barred") - F.col("barred"),
    )
    eligible_count = F.when(
        F.col("selective") > 0, F.coalesce(F.sum(allowed_count), F.lit(0))
    ).otherwise(machine_count - F.coalesce(F.sum("barred"), F.lit(0)))
    counts = (
        allowlist_counts.join(cardinalities, "set_id", "left")
        .groupBy("set_id", "selective")
        .agg(eligible_count.alias("eligible_machines"))
    )
    return counts.drop("selective")

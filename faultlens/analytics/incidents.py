"""Group repeated failures into incidents when they are close in time and share a machine or job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, floor_to
from faultlens.functions.events import is_failure
from faultlens.operators.events import filter_placed_events
from faultlens.operators.graph import connected_components
from faultlens.operators.lookup import lookup_join
from faultlens.operators.ordered import OrderedGroups
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.session import materialize

_PERIOD_COLUMN = "period_start_us"


def find_failure_incidents(
    task_events: DataFrame, period_us: int = 2 * MINUTE_US, min_failures: int = 2
) -> DataFrame:
    """Return each (period, machine, job) cell that has at least ``min_failures``, with its incident's id and size.

    Cells that share a machine or job are connected if their periods are equal or adjacent. These pairs are never
    enumerated. Instead, each run of consecutive periods for a machine or job becomes a node, and each cell becomes
    an edge between its two runs. An incident is a connected component, identified by its smallest failure ``seq``.
    """
    failures = filter_placed_events(task_events).filter(is_failure())
    failure_counts = failures.groupBy(
        floor_to("time_us", period_us).alias(_PERIOD_COLUMN), *MACHINE_JOB_KEY
    ).agg(F.count("*").alias("failures"), F.min("seq").alias("seq"))
    cells = edges = materialize(
        failure_counts.filter(F.col("failures") >= min_failures)
    )

    # A run's id is its first cell's seq. Collisions are safe: runs with the same id share that cell and are connected.
    for key, node_col in zip(MACHINE_JOB_KEY, ("a", "b"), strict=True):
        groups = OrderedGroups.measure(cells, [key], [_PERIOD_COLUMN, "seq"])
        edges = groups.label_runs(
            edges,
            node_col,
            label="seq",
            start=_PERIOD_COLUMN,
            end=_PERIOD_COLUMN,
            max_gap=period_us,
        )
    edges = materialize(edges)

    components = connected_components(edges).withColumnRenamed("node", "a")
    labeled_cells = edges.join(components, "a", "left").withColumn(
        "component", F.coalesce("component", "a")
    )
    labeled_cells = materialize(labeled_cells.drop("a", "b"))
    incidents = labeled_cells.groupBy("component").agg(
        F.min("seq").alias("incident_id"), F.count("*").alias("incident_cells")
    )
    return lookup_join(labeled_cells, incidents, ["component"]).drop("component", "seq")

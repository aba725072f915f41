"""Jobs that consume a stream of document writes with last-write-wins semantics, ordered by ``write_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import from_iso_string
from faultlens.functions.events import fail_rate, sum_columns
from faultlens.operators.latest import get_latest_per_key
from faultlens.schemas import MACHINE_JOB_KEY, METRICS_INDEX
from faultlens.sinks.metrics_store import METRIC_WRITES_SPEC, with_partition_columns
from faultlens.sinks.table import TableSpec
from faultlens.streaming.history import BY_HOUR, hour_no
from faultlens.streaming.runner import EVERY_SECOND, Batch, RunReport, run_batches

_DOCUMENT_KEY = ["hour_no", "window_start", *MACHINE_JOB_KEY]
_TOTAL_COLUMNS = ("doc_count", "failing_docs", "total_events", "total_fails")

# Each document's contribution to its job summary, stored so that a newer write can retract it.
CONTRIBUTIONS = TableSpec(
    "window_start string, machine_id bigint, job_id bigint, write_id bigint, total_events bigint, "
    "total_fail_count bigint, hour_no bigint",
    key=tuple(_DOCUMENT_KEY),
    newest_by="write_id",
    partition_by=BY_HOUR,
    self_compacting=True,
)
JOB_SUMMARY = TableSpec(
    "job_id bigint, doc_count bigint, failing_docs bigint, total_events bigint, total_fails bigint, "
    "weighted_fail_rate double",
    key=("job_id",),
    self_compacting=True,
)


def run_document_sink(
    writes: DataFrame, target: str, checkpoint: str, trigger: str = EVERY_SECOND
) -> RunReport:
    """Upsert a stream of writes into a ``METRIC_WRITES_SPEC`` table. Tolerates out-of-order and duplicate batches."""
    table = METRIC_WRITES_SPEC.at(writes.sparkSession, target)

    def process_batch(batch: Batch) -> bool:
        latest_writes = get_latest_per_key(
            batch.rows, METRIC_WRITES_SPEC.key, ["write_id"]
        )
        return table.append(with_partition_columns(latest_writes), batch.label)

    return run_batches(writes, process_batch, checkpoint, trigger)


def run_job_summary(
    writes: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    index: str = METRICS_INDEX,
) -> RunReport:
    """Incrementally maintain the ``JOB_SUMMARY`` table at ``target`` as documents in ``index`` are overwritten.

    Each batch looks up only its own documents, in the affected hour partitions, and adds the deltas to the job totals.
    """
    summary_table = JOB_SUMMARY.at(writes.sparkSession, target)
    contributions_table = CONTRIBUTIONS.at(
        writes.sparkSession, f"{target}/contributions"
    )

    def process_batch(batch: Batch) -> bool:
        is_new = contributions_table.append(
            get_latest_per_key(batch.rows, _DOCUMENT_KEY, ["write_id"]), batch.label
        )
        incoming = contributions_table.batch(batch.label)
        deltas = _compute_deltas(incoming, contributions_table.before(batch.label))
        old_totals = summary_table.read(
            matching=incoming.select("job_id").distinct()
        ).select("job_id", *_TOTAL_COLUMNS)
        new_totals = (
            old_totals.unionByName(deltas)
            .groupBy("job_id")
            .agg(*sum_columns(*_TOTAL_COLUMNS))
        )
        summary_table.append(
            new_totals.withColumn("weighted_fail_rate", fail_rate("total_fails")),
            batch.label,
        )
        return is_new

    index_writes = writes.filter(F.col("index_name") == index).select(
        "*", hour_no(F.unix_micros(from_iso_string("window_start")))
    )
    counts = index_writes.select(
        *_DOCUMENT_KEY, "write_id", "total_events", "total_fail_count"
    )
    return run_batches(counts, process_batch, checkpoint, trigger)


def _compute_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the change in job totals for each incoming document that is new or supersedes the stored version."""
    joined = incoming.alias("new").join(stored.alias("old"), _DOCUMENT_KEY, "left")
    updates = joined.filter(
        F.col("old.write_id").isNull() | (F.col("new.write_id") > F.col("old.write_id"))
    )
    columns = zip(
        _TOTAL_COLUMNS,
        _contribution_columns("new"),
        _contribution_columns("old"),
        strict=True,
    )
    return updates.select(
        "job_id",
        *((new - F.coalesce(old, F.lit(0))).alias(name) for name, new, old in columns),
    )


def _contribution_columns(alias: str) -> list[Column]:
    failures = F.col(f"{alias}.total_fail_count")
    return [
        failures.isNotNull().cast("bigint"),
        (failures > 0).cast("bigint"),
        F.col(f"{alias}.total_events"),
        failures,
    ]

"""Metrics store maintenance: repair from a replay, compaction, export and downsampling."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.analytics.dashboard import is_non_overlapping
from faultlens.functions.clock import (
    DAY_US,
    EPOCH,
    HOUR_US,
    floor_timestamp,
    from_iso_string,
    timestamp_or_now,
    to_unix_micros,
    utc_date,
)
from faultlens.functions.events import fail_rate, sum_columns
from faultlens.operators.latest import get_latest_per_key
from faultlens.schemas import DOCUMENT_COLUMNS, DOCUMENT_KEY, DOCUMENT_SCHEMA
from faultlens.session import materialize
from faultlens.sinks.metrics_store import (
    MAX_BULK_BYTES,
    MAX_BULK_DOCUMENTS,
    MetricsTable,
)
from faultlens.sinks.table import CURRENT, Table, TableSpec

_EVENT_COUNT_COLUMNS = ("total_events", "fail_count", "evict_count", "kill_count")

BULK_EXPORT = TableSpec(DOCUMENT_SCHEMA, file_format="json")
HOURLY_ROLLUP = TableSpec(
    "hour_start timestamp, machine_id bigint, job_count bigint, total_events bigint, fail_count bigint, "
    "evict_count bigint, kill_count bigint, total_fail_count bigint, fail_rate double, hour_date date",
    partition_by=("hour_date",),
)

# Upper bound on the size of a JSON line's field names, punctuation and eight numeric values.
_LINE_OVERHEAD_BYTES = 400
_BYTES_PER_ESCAPED_BYTE = 6


def repair_from_replay(live: MetricsTable, replay: DataFrame) -> DataFrame:
    """Upsert replay documents that are missing from ``live`` or have different counts, and return the pre-repair diff.

    Only windows within the replay's time range are compared. Documents found only in ``live`` are reported
    but not deleted. The repair is idempotent.
    """
    min_start, max_start = replay.agg(
        F.min("window_start"), F.max("window_start")
    ).first()
    since = datetime.fromisoformat(min_start).date() if min_start else None
    live_in_range = live.documents(since).filter(
        F.col("window_start").between(min_start, max_start)
    )

    def nest_values(documents: DataFrame, alias: str) -> DataFrame:
        value_columns = [
            column for column in DOCUMENT_COLUMNS if column not in DOCUMENT_KEY
        ]
        return documents.select(*DOCUMENT_KEY, F.struct(*value_columns).alias(alias))

    live_counts, replay_counts = (
        F.struct(*(f"{alias}.{column}" for column in _EVENT_COUNT_COLUMNS))
        for alias in ("live", "replay")
    )
    status = (
        F.when(F.isnull("replay"), "only_live")
        .when(F.isnull("live"), "only_replay")
        .when(live_counts != replay_counts, "changed")
    )
    joined = nest_values(live_in_range, "live").join(
        nest_values(replay, "replay"), list(DOCUMENT_KEY), "full"
    )
    differences = materialize(
        joined.withColumn("status", status).filter(F.isnotnull("status"))
    )
    live.upsert(
        differences.filter(F.isnotnull("replay")).select(*DOCUMENT_KEY, "replay.*")
    )
    return differences.select(
        "doc_id",
        "status",
        F.col("live.total_events").alias("live_events"),
        F.col("replay.total_events").alias("replay_events"),
        F.col("live.total_fail_count").alias("live_fails"),
        F.col("replay.total_fail_count").alias("replay_fails"),
    )


def compact_writes(table: Table, cutoff: datetime, since: date | None = None) -> None:
    """Compact a ``METRIC_WRITES_SPEC`` table, dropping superseded writes for windows ending at or before ``cutoff``.

    Remaining rows are rewritten into a few files per index and date. Partitions before ``since``, if set, are skipped.
    Compaction is idempotent, and readers see the same documents throughout. Windows are assumed to last at most a
    day, so partitions older than the day before ``cutoff`` are final and can then be read without a shuffle.
    """
    day_before_cutoff = (
        EPOCH + timedelta(microseconds=to_unix_micros(cutoff) - DAY_US)
    ).date()

    def drop_superseded_writes(writes: DataFrame) -> DataFrame:
        # Give each write in an open window its own deduplication key so that all are retained.
        is_open = (from_iso_string("window_end") > timestamp_or_now(cutoff)) & (
            F.col("window_date") >= day_before_cutoff
        )
        dedup_key = [*table.spec.partition_by, *table.spec.key, "open_write"]
        keyed_writes = writes.withColumn(
            "open_write", F.when(is_open, F.col("write_id"))
        )
        return get_latest_per_key(keyed_writes, dedup_key, ["write_id"]).drop(
            "open_write"
        )

    table.compact(
        drop_superseded_writes,
        tag=lambda partition: (
            CURRENT
            if partition["window_date"] < day_before_cutoff.isoformat()
            else cutoff.isoformat()
        ),
        partitions=lambda partition: since is None
        or partition["window_date"] >= since.isoformat(),
    )


def export_bulks(
    documents: DataFrame,
    target: Table,
    max_documents: int = MAX_BULK_DOCUMENTS,
    max_bytes: int = MAX_BULK_BYTES,
) -> None:
    """Overwrite a ``BULK_EXPORT`` table with JSON Lines files that each fit in one bulk request.

    Previous exports written through the same ``target`` instance are deleted. Exports owned by earlier runs remain
    as superseded folders, so point loaders at ``target.live_folders()`` rather than the table path.
    """
    max_text_bytes = documents.agg(
        F.max(F.octet_length(F.concat("window_start", "window_end", "doc_id")))
    ).first()[0]
    max_line_bytes = _LINE_OVERHEAD_BYTES + _BYTES_PER_ESCAPED_BYTE * (
        max_text_bytes or 0
    )
    if max_line_bytes > max_bytes:
        raise ValueError(
            f"a document may take {max_line_bytes} bytes, but a bulk holds only {max_bytes}"
        )
    documents_per_file = min(max_documents, max_bytes // max_line_bytes)
    target.replace(
        documents.select(*DOCUMENT_COLUMNS), maxRecordsPerFile=documents_per_file
    )
    target.clean_up(grace_s=0)


def read_bulks(export_table: Table) -> DataFrame:
    """Read the exported documents, adding the source file name as ``bulk_name``."""
    return export_table.read().select(
        F.col("_metadata.file_name").alias("bulk_name"), *DOCUMENT_COLUMNS
    )


def roll_up_hours(documents: DataFrame, target: Table, day: date | None = None) -> None:
    """Write hourly totals per machine to an ``HOURLY_ROLLUP`` table, for one ``day`` or all days with documents.

    Only non-overlapping windows are used, to avoid double counting events. Other date partitions are preserved.
    """
    window_start = from_iso_string("window_start")
    non_overlapping = documents.filter(is_non_overlapping(documents))
    if day is not None:
        non_overlapping = non_overlapping.filter(
            F.col("window_start").startswith(day.isoformat())
        )
    hourly_totals = non_overlapping.groupBy(
        floor_timestamp(window_start, HOUR_US).alias("hour_start"), "machine_id"
    ).agg(
        F.count_distinct("job_id").alias("job_count"),
        *sum_columns(*_EVENT_COUNT_COLUMNS, "total_fail_count"),
    )
    target.replace(
        hourly_totals.withColumns(
            {"fail_rate": fail_rate(), "hour_date": utc_date("hour_start")}
        )
    )

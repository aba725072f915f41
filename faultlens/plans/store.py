"""Plans that populate and maintain the metrics store from an archive of document writes."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.analytics.search import get_current_documents
from faultlens.batch import upkeep
from faultlens.schemas import DOCUMENT_COLUMNS, METRICS_INDEX
from faultlens.session import create_scratch_folder
from faultlens.sinks.metrics_store import (
    METRIC_WRITES_SPEC,
    MetricsTable,
    with_partition_columns,
)
from faultlens.sources.restore import deliver_in_batches
from faultlens.sources.tables import read_table, stream_folder
from faultlens.streaming.documents import (
    JOB_SUMMARY,
    run_document_sink,
    run_job_summary,
)
from faultlens.streaming.runner import AVAILABLE_NOW

COMPACTION_CUTOFF = datetime(2024, 3, 10, 3, tzinfo=UTC)
REPLAY_INDEX = f"{METRICS_INDEX}_replay"

_DELIVERIES = 3
_SMALL_BATCHES = 12


def _read_metric_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_writes")


def _replay_write_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Stage the writes in unordered batches, yielding a streaming DataFrame after each batch is added."""
    input_dir = create_scratch_folder(spark, "writes")
    for _ in deliver_in_batches(
        _read_metric_writes(spark, data_dir),
        F.pmod(F.hash("write_id"), F.lit(_DELIVERIES)),
        input_dir,
    ):
        yield stream_folder(spark, input_dir, "metric_writes")


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the writes into an empty store batch by batch and return its documents."""
    scratch_dir = create_scratch_folder(spark, "upsert")
    for writes in _replay_write_batches(spark, data_dir):
        run_document_sink(
            writes, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint", AVAILABLE_NOW
        )
    return METRIC_WRITES_SPEC.read(spark, f"{scratch_dir}/store").select(
        "index_name", "write_id", *DOCUMENT_COLUMNS
    )


def stream_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the current documents into per-job totals."""
    scratch_dir = create_scratch_folder(spark, "job-summary")
    for writes in _replay_write_batches(spark, data_dir):
        run_job_summary(
            writes, f"{scratch_dir}/summary", f"{scratch_dir}/checkpoint", AVAILABLE_NOW
        )
    return JOB_SUMMARY.read(spark, f"{scratch_dir}/summary")


def metrics_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replayed documents into the live table and return the differences found."""
    writes = _read_metric_writes(spark, data_dir)
    live_table = MetricsTable(spark, create_scratch_folder(spark, "repair"))
    live_table.upsert(get_current_documents(writes))
    return upkeep.repair_from_replay(
        live_table, get_current_documents(writes, REPLAY_INDEX)
    )


def metrics_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Append the writes in small batches, compact windows closed by ``cutoff``, and return the remaining writes."""
    store = METRIC_WRITES_SPEC.at(spark, create_scratch_folder(spark, "compaction"))
    writes = with_partition_columns(_read_metric_writes(spark, data_dir))
    min_id, max_id = writes.agg(F.min("write_id"), F.max("write_id")).fillna(0).first()
    normalized_id = (F.col("write_id").cast("double") - min_id) / float(
        max_id - min_id + 1
    )
    store.append_batches(writes, F.floor(normalized_id * _SMALL_BATCHES))
    upkeep.compact_writes(store, cutoff)
    store.clean_up(grace_s=0)
    return store.history().select(
        "write_id",
        "index_name",
        "window_date",
        "doc_id",
        "total_events",
        "total_fail_count",
    )


def metrics_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current documents as JSON bulk files and read them back."""
    export_table = upkeep.BULK_EXPORT.at(spark, create_scratch_folder(spark, "bulks"))
    upkeep.export_bulks(
        get_current_documents(_read_metric_writes(spark, data_dir)), export_table
    )
    return upkeep.read_bulks(export_table)


def metrics_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly totals per machine, counting each event once."""
    rollup_table = upkeep.HOURLY_ROLLUP.at(
        spark, create_scratch_folder(spark, "rollup")
    )
    upkeep.roll_up_hours(
        get_current_documents(_read_metric_writes(spark, data_dir)), rollup_table
    )
    return rollup_table.read().drop("hour_date")

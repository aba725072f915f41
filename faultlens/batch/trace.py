"""Batch jobs that ingest the shards of a recorded trace and convert the trace to an event log."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.events import drop_null_keys
from faultlens.operators.lines import encode_line, is_encodable
from faultlens.operators.retime import ReplayPacing, retime
from faultlens.schemas import TRACE_LAYOUTS, to_ddl
from faultlens.sinks.event_log import append_lines, encode_log_line, set_aside
from faultlens.sinks.release import publish_pending_files, publish_files
from faultlens.sources.files import Folder
from faultlens.sources.shards import list_shards, read_shards
from faultlens.sources.tables import table_path

DEFAULT_SHARDS = range(160, 165)


def ingest_shards(
    spark: SparkSession, root: str, target: str, shard_numbers: range = DEFAULT_SHARDS
) -> DataFrame:
    """Load a range of shards into six typed tables and return ``compute_field_completeness`` for the stored rows.

    ``target`` becomes a data directory that all trace queries can read. Missing and already loaded shards are
    skipped. Any interrupted load is completed first.
    """
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"no trace at {root}")

    def load_table(table: str) -> DataFrame:
        table_folder = Folder(spark, table_path(target, table))
        table_folder.create_if_absent()
        publish_pending_files(table_folder, flatten=False)
        existing_partitions = set(table_folder.names())
        shards = list_shards(spark, root, table, shard_numbers)
        if new_shards := [
            shard
            for shard in shards
            if f"shard_no={shard.number}" not in existing_partitions
        ]:
            writer = read_shards(spark, new_shards, table).write.partitionBy("shard_no")
            publish_files(table_folder, uuid.uuid4().hex, writer.parquet, flatten=False)
        df = spark.read.schema(f"{to_ddl(TRACE_LAYOUTS[table])}, shard_no int").parquet(
            table_folder.path
        )
        return compute_field_completeness(
            df.filter(F.col("shard_no").isin([shard.number for shard in shards])), table
        )

    # Load tables concurrently, since one table's few compressed shards would leave most of the cluster idle.
    with ThreadPoolExecutor(len(TRACE_LAYOUTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load_table), table)
            for table in TRACE_LAYOUTS
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def compute_field_completeness(df: DataFrame, table: str) -> DataFrame:
    """Return the row count, null count and mandatory flag for each shard and field of a trace table."""
    field_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.mandatory).alias("mandatory"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for field in TRACE_LAYOUTS[table]
    ]
    shard_stats = df.groupBy("shard_no").agg(F.array(*field_stats).alias("fields"))
    return shard_stats.select(
        F.lit(table).alias("table_name"), "shard_no", F.inline("fields")
    )


def export_event_log(
    task_events: DataFrame, log_folder: str, rejects_folder: str
) -> DataFrame:
    """Append events to a log with their original timestamps, and return their ``seq`` and ``line_text``.

    Rows that cannot be encoded as log lines are appended to ``rejects_folder`` as Parquet instead.
    """
    encodable_events = task_events.filter(is_encodable()).withColumn(
        "time_ms", F.floor(F.col("time_us") / 1_000)
    )
    lines = encodable_events.select("seq", encode_line().alias("line_text"))
    append_lines(lines, log_folder)
    task_events.filter(~is_encodable()).write.mode("append").parquet(rejects_folder)
    return lines


class ReplayResult(NamedTuple):
    """The retimed ``events`` and the number of quarantined source rows (``set_aside``)."""

    events: DataFrame
    set_aside: int


def replay_trace(
    task_events: DataFrame,
    origin: datetime,
    rate: float,
    log_folder: str,
    rejects_folder: str | None = None,
) -> ReplayResult:
    """Retime events with non-null timestamps to start at ``origin``, and append them to a log.

    Files cover ascending time ranges and are published in that order, so readers see no late events at any batch
    size. A ``user_hash`` that cannot be encoded is logged as empty, and the original row is quarantined in
    ``rejects_folder``. This defaults to ``_rejects/rows`` under the log folder, which log readers skip.
    """
    retimed = retime(task_events, origin, ReplayPacing(rate))
    quarantined_count = set_aside(
        drop_null_keys(task_events, ["time_us"]),
        rejects_folder or f"{log_folder}/_rejects/rows",
    )
    append_lines(
        retimed.select("slice_no", "seq", encode_log_line()),
        log_folder,
        file_no="slice_no",
    )
    return ReplayResult(retimed.drop("slice_no"), quarantined_count)

"""Ingestion jobs that consume every topic message: one lands them as typed events, the other counts arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, floor_to, utc_date
from faultlens.functions.events import sum_columns
from faultlens.operators.lines import decode_payload, parse_messages
from faultlens.operators.ordered import with_ordered_scans, sum_before
from faultlens.schemas import MACHINE_JOB_KEY, WIRE_LAYOUT, to_ddl
from faultlens.session import materialize
from faultlens.sinks.archive import ArchiveSpec
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.runner import (
    EVERY_SECOND,
    Batch,
    RunReport,
    run_batches,
    run_queries,
)

_POSITION_DDL = "partition_id bigint, msg_offset bigint"

LANDED_EVENTS = ArchiveSpec(
    f"{_POSITION_DDL}, broker_ts timestamp, {to_ddl(WIRE_LAYOUT)}, event_ts timestamp, event_date date",
    partition_by=("event_date",),
)
QUARANTINE = ArchiveSpec(f"{_POSITION_DDL}, reason string, line_text string")
ARRIVAL_COUNTS = TableSpec(
    "period_start_us bigint, messages bigint", self_compacting=True
)


def rejection_reason() -> Column:
    """Return the first reason the metrics job would drop a parsed message, or null if the message is valid."""
    return (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(F.col("event_ts").isNull(), "no_time")
        .when(F.col("job_id").isNull(), "no_job")
        .when(F.col("machine_id").isNull(), "no_machine")
    )


def run_landing(
    spark: SparkSession,
    topic: Topic,
    target: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
) -> RunReport:
    """Write each message once: to a ``LANDED_EVENTS`` archive if valid, or to a ``QUARANTINE`` archive with a reason.

    Each archive has its own streaming query, which parses only the fields it needs and resumes independently.
    """
    messages = topic.stream(spark)
    valid_messages = parse_messages(messages).filter(rejection_reason().isNull())
    events = valid_messages.drop("payload").withColumn(
        "event_date", utc_date("event_ts")
    )
    validation_results = parse_messages(messages, MACHINE_JOB_KEY).select(
        "partition_id",
        "msg_offset",
        rejection_reason().alias("reason"),
        decode_payload().alias("line_text"),
    )
    writers = {
        f"{checkpoint}/events": LANDED_EVENTS.writer(events, target),
        f"{checkpoint}/quarantine": QUARANTINE.writer(
            validation_results.filter(F.col("reason").isNotNull()), quarantine_path
        ),
    }
    return run_queries(spark, writers, trigger)[0]


def run_arrival_counter(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    period_s: int = 5,
) -> RunReport:
    """Append each batch's message counts per arrival period to an ``ARRIVAL_COUNTS`` table. The job is stateless.

    Logs the running count while the job is active, and the total when it stops.
    """
    table = ARRIVAL_COUNTS.at(spark, target)
    period_start = floor_to(F.unix_micros("broker_ts"), period_s * SECOND_US).alias(
        "period_start_us"
    )

    def process_batch(batch: Batch) -> bool:
        return table.append(
            batch.rows.groupBy("period_start_us").agg(F.count("*").alias("messages")),
            batch.label,
        )

    return run_batches(
        topic.stream(spark).select(period_start), process_batch, checkpoint, trigger
    )


def read_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """Return each period's current ``messages`` count and the ``running_total`` through the end of that period."""
    period_counts = materialize(
        ARRIVAL_COUNTS.read(spark, target)
        .groupBy("period_start_us")
        .agg(*sum_columns("messages"))
    )
    return with_ordered_scans(
        period_counts, [], ["period_start_us"], earlier=sum_before("messages")
    ).select(
        F.timestamp_micros("period_start_us").alias("period_start"),
        "messages",
        (F.col("earlier") + F.col("messages")).alias("running_total"),
    )

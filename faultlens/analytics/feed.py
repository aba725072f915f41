"""Live feed health checks, and analyses for tuning the main streaming job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    floor_timestamp,
    floor_to,
)
from faultlens.functions.events import fail_rate, failure_totals, sum_columns
from faultlens.functions.fields import strip_whitespace
from faultlens.functions.fingerprint import fingerprint
from faultlens.functions.percentiles import estimate_percentiles
from faultlens.operators.lines import arrival_lag_ms, live_events
from faultlens.operators.lookup import lookup_join
from faultlens.operators.metrics import DEFAULT_WINDOW_CONFIG, Windowing
from faultlens.operators.ordered import with_ordered_scans, max_before
from faultlens.schemas import MACHINE_JOB_KEY
from faultlens.session import materialize


def reconcile(log_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the log against the topic, counting missing and surplus messages per minute of event time.

    Full payloads are compared by fingerprint. Both sides are counted in one aggregation, which avoids a many-to-many
    join on duplicates.
    """
    logged = F.col("logged")
    delivered = F.col("delivered")
    log_payloads = log_lines.select(
        strip_whitespace("line_text").cast("binary").alias("payload"),
        F.lit(True).alias("in_log"),
    )
    all_payloads = log_payloads.unionByName(
        messages.select("payload", F.lit(False).alias("in_log"))
    )
    hash_columns = fingerprint("payload")
    events = live_events(all_payloads, required=[], optional=[]).withColumns(
        hash_columns
    )
    payload_counts = events.groupBy(
        floor_timestamp("event_ts", MINUTE_US).alias("minute_start"), *hash_columns
    ).agg(
        F.count_if("in_log").alias("logged"),
        F.count_if(~F.col("in_log")).alias("delivered"),
    )
    return payload_counts.groupBy("minute_start").agg(
        *sum_columns("logged", "delivered"),
        F.sum(F.greatest(logged - delivered, F.lit(0))).alias("missing"),
        F.sum(F.greatest(delivered - logged, F.lit(0))).alias("surplus"),
    )


def _assign_batches(messages: DataFrame, batch_us: int) -> DataFrame:
    """Return the events that the main job accepts, with ``event_us`` and a ``batch`` based on arrival time."""
    return live_events(messages).withColumns(
        {
            "event_us": F.unix_micros("event_ts"),
            "batch": floor_to(F.unix_micros("broker_ts"), batch_us),
        }
    )


def _with_high_watermark(df: DataFrame) -> DataFrame:
    """Add ``high_mark_us``, the maximum ``event_us`` across all earlier batches."""
    batches = materialize(
        df.groupBy("batch").agg(F.max("event_us").alias("high_mark_us"))
    )
    return lookup_join(
        df,
        with_ordered_scans(
            batches, [], ["batch"], high_mark_us=max_before("high_mark_us")
        ),
        ["batch"],
    )


def late_events(
    messages: DataFrame,
    batch_us: int = HOUR_US,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Return events that arrive too late for some or all of their windows, given a batch interval of ``batch_us``."""
    watermark_us = F.col("high_mark_us") - windowing.delay_s * SECOND_US
    with_lateness = _with_high_watermark(_assign_batches(messages, batch_us)).select(
        "partition_id",
        "msg_offset",
        *MACHINE_JOB_KEY,
        "event_type",
        "event_ts",
        F.timestamp_micros(watermark_us).alias("watermark_ts"),
        windowing.windows_closed(F.col("event_us"), watermark_us).alias(
            "windows_missed"
        ),
    )
    return with_lateness.filter(F.col("windows_missed") > 0)


def detect_clock_skew(
    messages: DataFrame, windowing: Windowing = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Find machines with events whose event time is later than their arrival time.

    ``beyond_delay`` counts events that are ahead by more than the watermark delay, which makes on-time events late.
    """
    skew_ms = -arrival_lag_ms()
    by_machine = live_events(messages, optional=[]).groupBy("machine_id")
    return by_machine.agg(
        F.count("*").alias("total_events"),
        F.count_if(skew_ms > 0).alias("events_ahead"),
        F.count_if(skew_ms > windowing.delay_s * 1_000).alias("beyond_delay"),
        F.max(skew_ms).alias("max_ahead_ms"),
    ).filter(F.col("events_ahead") > 0)


def compare_watermark_delays(
    messages: DataFrame,
    delays_s: Sequence[int] = (0, 10, 30, 60, 120, 300, 600),
    batch_us: int = SECOND_US,
    windowing: Windowing = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count partially late events, fully late events and dropped failures for each candidate watermark delay.

    Events in the same batch and slide miss the same windows, so they are pre-aggregated before evaluating delays.
    The losses are an upper bound: when batches run back to back, Spark applies a watermark one batch later.
    """
    slide = floor_to("event_us", windowing.slide_s * SECOND_US).alias("slide")
    by_slide = _assign_batches(messages, batch_us).groupBy("batch", slide)
    slide_totals = materialize(
        by_slide.agg(F.max("event_us").alias("event_us"), *failure_totals())
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def summarize_lateness(delay_s: int) -> Column:
        windows_missed = windowing.windows_closed(
            F.col("event_us"), F.col("high_mark_us") - delay_s * SECOND_US
        )
        is_fully_late = windows_missed == windowing.windows_per_event
        return F.struct(
            F.lit(delay_s).alias("delay_seconds"),
            sum_if("total_events", F.lit(True)).alias("total_events"),
            sum_if("total_events", (windows_missed > 0) & ~is_fully_late).alias(
                "partly_late"
            ),
            sum_if("total_events", is_fully_late).alias("wholly_late"),
            sum_if("total_fail_count", is_fully_late).alias("lost_failures"),
        )

    return (
        _with_high_watermark(slide_totals)
        .agg(F.array(*map(summarize_lateness, delays_s)).alias("delays"))
        .select(F.inline("delays"))
    )


def compare_window_sizes(
    messages: DataFrame,
    sizes_s: Sequence[int] = (30, 60, 120, 300, 600),
    slide_s: int = 30,
) -> DataFrame:
    """Compute document counts and the failure rate's mean and standard deviation for each candidate window size.

    The documents are never materialized. A machine-job pair's counts change only when a non-empty slide enters or
    leaves the window, so each change represents a run of documents with identical counts. Each pair has at most
    two changes per slide and window size, regardless of its event rate.
    """
    slide = F.floor(F.col("time_ms") / (slide_s * 1_000)).alias("slide")
    slide_totals = (
        live_events(messages).groupBy(*MACHINE_JOB_KEY, slide).agg(*failure_totals())
    )
    boundaries = [
        F.struct(
            F.lit(size).alias("window_seconds"),
            F.lit(offset).alias("offset"),
            F.lit(sign).alias("sign"),
        )
        for size in sizes_s
        for offset, sign in ((0, 1), (Windowing(size, slide_s).windows_per_event, -1))
    ]
    deltas = slide_totals.repartition(*MACHINE_JOB_KEY).select(
        "*", F.inline(F.array(*boundaries))
    )
    deltas = deltas.withColumn("slide", F.col("slide") + F.col("offset"))

    ordered_window = Window.partitionBy(*MACHINE_JOB_KEY, "window_seconds").orderBy(
        "slide"
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = deltas.select(
        "window_seconds",
        (F.lead("slide").over(ordered_window) - F.col("slide")).alias("documents"),
        *(
            F.sum(F.col("sign") * F.col(name)).over(cumulative_window).alias(name)
            for name in ("total_events", "total_fail_count")
        ),
    ).filter((F.col("documents") > 0) & (F.col("total_events") > 0))

    def count_documents_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("documents")) / F.sum("documents")

    rate = fail_rate()
    return runs.groupBy("window_seconds").agg(
        F.sum("documents").alias("doc_count"),
        count_documents_if(F.col("total_events") == 1).alias("single_event_docs"),
        count_documents_if(rate > 0).alias("failing_docs"),
        weighted_mean(rate).alias("avg_fail_rate"),
        F.sqrt(
            F.greatest(
                weighted_mean(rate * rate) - weighted_mean(rate) ** 2, F.lit(0.0)
            )
        ).alias("stddev_fail_rate"),
    )


def compute_ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of event-to-arrival lag per topic partition and arrival hour."""
    lag = arrival_lag_ms()
    return (
        live_events(messages, required=[], optional=[])
        .groupBy(
            "partition_id", floor_timestamp("broker_ts", HOUR_US).alias("hour_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(lag).alias("max_lag_ms"),
            *estimate_percentiles(lag, [50, 95, 99], "lag_ms"),
        )
    )

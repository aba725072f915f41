"""Command-line interface. Each command is a function whose parameters after ``spark`` map to CLI options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
import signal
import threading
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultlens.analytics import dashboard, views
from faultlens.analytics.cordons import backtest_cordons
from faultlens.analytics.search import (
    PAGE_SIZE,
    count_documents,
    first_page,
    get_top_failing_windows,
)
from faultlens.batch.backfill import SHARD_METRICS, backfill_metrics, merge_shards
from faultlens.batch.cleanse import CLEAN_EVENTS, REJECTED_EVENTS, cleanse
from faultlens.batch.trace import (
    DEFAULT_SHARDS,
    export_event_log,
    ingest_shards,
    replay_trace,
)
from faultlens.batch.upkeep import (
    BULK_EXPORT,
    HOURLY_ROLLUP,
    export_bulks,
    repair_from_replay,
    roll_up_hours,
)
from faultlens.functions.clock import MINUTE_US, SECOND_US
from faultlens.operators.metrics import DEFAULT_WINDOW_CONFIG, Windowing
from faultlens.plans.catalog import get_all_queries
from faultlens.schemas import DEFAULT_TOPIC, METRICS_INDEX
from faultlens.session import build_session
from faultlens.sinks.metrics_store import (
    METRIC_WRITES_SPEC,
    MetricsTable,
    open_index,
    read_writes,
)
from faultlens.sinks.table import Table
from faultlens.sources.tables import read_table, stream_folder, table_path
from faultlens.sources.topic import open_topic
from faultlens.streaming import (
    bursts,
    documents,
    end_to_end,
    heavy_hitters,
    landing,
    scoring,
    silence,
    tasks,
)
from faultlens.streaming import metrics as live_metrics
from faultlens.streaming.producer import first_start_time, publish_log
from faultlens.streaming.runner import AVAILABLE_NOW, EVERY_SECOND
from faultlens.streaming.stamping import publish_stamped

_SHOWN_ROWS = 50

_MONITORS = {
    "change-feed": live_metrics.run_change_feed,
    "closed-windows": live_metrics.run_window_archive,
    "deduplicated-metrics": live_metrics.run_deduplicated_metrics,
    "bursts": bursts.run_burst_detection,
    "task-status": tasks.run_task_status,
    "early-failures": tasks.run_early_failure_alerts,
    "top-jobs": heavy_hitters.run_failure_summary,
    "arrivals": landing.run_arrival_counter,
    "silent-machines": silence.run_silence_alerts,
}
# Jobs that append a small batch to their table on every trigger.
_INCREMENTAL_TABLES = {
    "change-feed": live_metrics.CHANGE_FEED,
    "deduplicated-metrics": live_metrics.DEDUPLICATED_METRICS,
    "platforms": live_metrics.PLATFORM_METRICS,
    "task-status": tasks.TASK_STATUS,
    "arrivals": landing.ARRIVAL_COUNTS,
    "apply-writes": METRIC_WRITES_SPEC,
}
_RESULT_READERS = {
    **{job: spec.read for job, spec in _INCREMENTAL_TABLES.items()},
    "closed-windows": live_metrics.CLOSED_WINDOWS.read,
    "bursts": bursts.read_bursts,
    "early-failures": tasks.EARLY_FAILURES.read,
    "top-jobs": heavy_hitters.read_top_jobs,
    "arrivals": landing.read_arrivals,
    "silent-machines": silence.SILENCE_ALERTS.read,
    "score-placements": scoring.PLACEMENT_SCORES.read,
    "clean": CLEAN_EVENTS.read,
    "merge": SHARD_METRICS.read,
    "summarize-jobs": documents.JOB_SUMMARY.read,
}
_PANELS = {
    "preview": first_page,
    "terms": dashboard.terms_buckets,
    "machines": dashboard.machine_summary,
    "busiest-machines": dashboard.busiest_machines,
    "rate-over-time": dashboard.rate_over_time,
    "rate-breakdown": dashboard.rate_breakdown,
    "counts-over-time": dashboard.counts_over_time,
    "machine-job-rates": dashboard.rate_by_machine_job,
    "job-shares": dashboard.failure_share,
    "top-jobs-by-hour": dashboard.top_jobs_by_hour,
}


def _moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _condition(text: str) -> views.Condition:
    """Parse a filter that compares a field with a number or timestamp, such as ``fail_rate>=0.5``."""
    field, comparison, value = re.fullmatch(
        r"\s*(\w*)\s*([^\w\s.+-]*)\s*(.*?)\s*", text, re.DOTALL
    ).groups()
    parse_value = (
        _moment
        if field in views.TIME_FIELDS
        else int if value.lstrip("+-").isdigit() else float
    )
    return views.Condition(field, comparison, parse_value(value))


def _searches(path: str) -> list[views.Search]:
    """Load a JSON list of ``Search`` definitions. Conditions use the ``--where`` syntax."""
    saved = json.loads(Path(path).read_text())
    return [
        views.Search(
            **spec | {"conditions": list(map(_condition, spec.get("conditions", [])))}
        )
        for spec in saved
    ]


# An option without a default is required.
_OPTIONS: dict[str, dict] = {
    "root": {"help": "folder with one subfolder of compressed shards per trace table"},
    "first": {
        "type": int,
        "default": DEFAULT_SHARDS[0],
        "help": "number of the first shard",
    },
    "last": {
        "type": int,
        "default": DEFAULT_SHARDS[-1],
        "help": "number of the last shard",
    },
    "data": {"help": "data folder, which holds one <table>.parquet per table"},
    "events": {"help": "Parquet events with a column time_us or time_ms"},
    "unit": {
        "choices": ["us", "ms"],
        "default": "us",
        "help": "which of the two columns holds the time",
    },
    "log": {"help": "folder of finished log files"},
    "inbox": {"help": "folder in which Parquet files of document writes arrive"},
    "rejects": {"help": "folder for the rows that are set aside"},
    "origin": {
        "type": _moment,
        "default": None,
        "help": "new time of the first event; by default, now",
    },
    "rate": {"type": float, "default": 1.0, "help": "replay speed; below 1 is slower"},
    "broker": {
        "help": "kafka://host:port, or a folder that stands in for it; ?option=value may follow"
    },
    "topic": {"default": DEFAULT_TOPIC, "help": "name of the topic"},
    "after": {
        "type": _moment,
        "default": None,
        "help": "send files closed after this; by default, the first start",
    },
    "store": {
        "help": "folder of metrics tables; for metrics, search, panel and alerts also elasticsearch://host"
    },
    "index": {
        "default": METRICS_INDEX,
        "help": "name of the metrics table or search index",
    },
    "replayed": {"help": "name of the metrics table that the replay wrote"},
    "target": {"help": "folder of the job's table"},
    "checkpoint": {
        "help": "folder for offsets and state; the same one resumes, a new one replays"
    },
    "trigger": {
        "default": EVERY_SECOND,
        "help": f"time between batches, or {AVAILABLE_NOW} to catch up and stop",
    },
    "window": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.size_s,
        "help": "length of a window in seconds",
    },
    "slide": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.slide_s,
        "help": "seconds between the starts of windows",
    },
    "watermark": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.delay_s,
        "help": "seconds that an event may be late",
    },
    "ahead": {
        "type": int,
        "default": None,
        "help": "leave out events timed more than these seconds after arrival",
    },
    "now": {
        "type": _moment,
        "default": None,
        "help": "time to look back from; by default, now",
    },
    "minutes": {"type": int, "default": 60, "help": "how far to look back"},
    "size": {"type": int, "default": PAGE_SIZE, "help": "number of hits"},
    "day": {
        "type": date.fromisoformat,
        "default": None,
        "help": "UTC date to process; by default, all",
    },
    "since": {
        "type": date.fromisoformat,
        "default": None,
        "help": "first UTC date to read; by default, all",
    },
    "pattern": {
        "default": f"{METRICS_INDEX}*",
        "help": "names of the metrics tables, in which * is any text",
    },
    "start": {
        "type": _moment,
        "default": None,
        "help": "first window start to include",
    },
    "end": {
        "type": _moment,
        "default": None,
        "help": "first window start to leave out",
    },
    "bucket": {"type": int, "default": 60, "help": "width of a time bucket in seconds"},
    "aggregate": {
        "choices": views.AGGREGATES,
        "default": "mean",
        "help": "how to combine a bucket's documents",
    },
    "field": {
        "choices": views.NUMBER_FIELDS,
        "default": "fail_rate",
        "help": "what to chart",
    },
    "by": {
        "choices": views.BREAKDOWNS,
        "default": "none",
        "help": "one series for each of these",
    },
    "where": {
        "type": _condition,
        "nargs": "*",
        "default": [],
        "help": "conditions like machine_id=7 or fail_rate>0.5",
    },
    "saved": {
        "type": _searches,
        "help": "JSON list of searches: name, pattern, conditions, sort_by, descending",
    },
    "model": {"help": "folder of the stored placement model"},
    "failures": {"type": int, "default": 5, "help": "failures that close a machine"},
    "lookback": {
        "type": int,
        "default": 120,
        "help": "seconds within which they must occur",
    },
    "length": {
        "type": int,
        "default": 30,
        "help": "minutes for which a machine stays closed",
    },
    "job": {"choices": _MONITORS, "help": "which job to run"},
    "of": {"choices": _RESULT_READERS, "help": "the job that writes the table"},
    "kind": {"choices": _INCREMENTAL_TABLES, "help": "the job that writes the table"},
    "chart": {"choices": _PANELS, "help": "which panel to compute"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def ingest(spark, root, first, last, data):
    """Load a range of trace shards into a data folder, and report each field's completeness."""
    return ingest_shards(spark, root, data, range(first, last + 1))


def replay(spark, data, log, origin, rate):
    """Append a trace's task events to a log folder with shifted and rescaled timestamps."""
    result = replay_trace(
        read_table(spark, data, "task_events"), origin or datetime.now(UTC), rate, log
    )
    return f"set aside the originals of {result.set_aside} events"


def stamp(spark, data, log, broker, topic, rejects, checkpoint):
    """Stamp a trace's new task events with the current time, append them to a log folder and publish them."""
    return publish_stamped(
        spark,
        table_path(data, "task_events"),
        log,
        open_topic(broker, topic),
        rejects,
        checkpoint,
    )


def clean(spark, data, target, rejects):
    """Write a trace's task events with duplicates merged and missing values filled, and quarantine invalid rows."""
    cleanse(
        read_table(spark, data, "task_events"),
        CLEAN_EVENTS.at(spark, target),
        REJECTED_EVENTS.at(spark, rejects),
    )


def export_log(spark, data, log, rejects):
    """Append a trace's task events to a log folder with their original timestamps."""
    export_event_log(read_table(spark, data, "task_events"), log, rejects)


def publish(spark, log, broker, topic, checkpoint, trigger, after):
    """Tail a log folder and publish each new line to the topic."""
    start_time = after or first_start_time(spark, checkpoint)
    return publish_log(
        spark, log, open_topic(broker, topic), checkpoint, trigger, start_time
    )


def metrics(
    spark,
    broker,
    topic,
    store,
    index,
    checkpoint,
    trigger,
    window,
    slide,
    watermark,
    ahead,
):
    """Run the main job: upsert failure metrics per machine, job and sliding window."""
    source = open_topic(broker, topic)
    target = open_index(spark, store, index)
    window_config = Windowing(window, slide, watermark)
    return live_metrics.run_metrics_job(
        spark, source, target, checkpoint, trigger, window_config, ahead
    )


def catch_up(spark, log, broker, topic, store, checkpoint):
    """Publish an entire log, compute its metrics and summarize them by machine."""
    return end_to_end.catch_up(spark, log, open_topic(broker, topic), store, checkpoint)


def monitor(spark, job, broker, topic, target, checkpoint, trigger):
    """Run an auxiliary streaming job on the topic."""
    return _MONITORS[job](spark, open_topic(broker, topic), target, checkpoint, trigger)


def platforms(spark, broker, topic, data, target, checkpoint, trigger):
    """Upsert live failure rates per hardware platform."""
    load_machines = partial(read_table, spark, data, "machine_events")
    return live_metrics.run_platform_metrics(
        spark, open_topic(broker, topic), load_machines, target, checkpoint, trigger
    )


def learn_placements(spark, data, model):
    """Train a model on a trace to predict placement failure probability, and save it."""
    scoring.train_placement_model(read_table(spark, data, "task_events"), model)


def score_placements(spark, broker, topic, model, target, checkpoint, trigger):
    """Score every placement on the topic with the saved model."""
    return scoring.run_placement_scoring(
        spark, open_topic(broker, topic), model, target, checkpoint, trigger
    )


def land(spark, broker, topic, target, rejects, checkpoint, trigger):
    """Write the topic's messages as typed events, and quarantine invalid ones with a rejection reason."""
    return landing.run_landing(
        spark, open_topic(broker, topic), target, rejects, checkpoint, trigger
    )


def backfill(spark, events, unit, store, index):
    """Backfill the metrics table from historical events in batch mode."""
    backfill_metrics(
        spark.read.parquet(events), unit, MetricsTable(spark, store, index)
    )


def merge(spark, data, target):
    """Merge window counts from a data folder's new shards into a table, and list the merged shards."""
    return merge_shards(
        read_table(spark, data, "task_events"), SHARD_METRICS.at(spark, target)
    )


def apply_writes(spark, inbox, target, checkpoint, trigger):
    """Upsert a stream of document writes into a store with last-write-wins semantics."""
    return documents.run_document_sink(
        stream_folder(spark, inbox, "metric_writes"), target, checkpoint, trigger
    )


def summarize_jobs(spark, inbox, index, target, checkpoint, trigger):
    """Maintain per-job totals from a stream of document writes."""
    return documents.run_job_summary(
        stream_folder(spark, inbox, "metric_writes"), target, checkpoint, trigger, index
    )


def indices(spark, store):
    """List the metrics tables with their document and write counts."""
    return count_documents(read_writes(spark, store))


def search(spark, store, index, now, minutes, size):
    """Find the recent windows with the highest failure rates."""
    now = now or datetime.now(UTC)
    lookback = timedelta(minutes=minutes)
    return get_top_failing_windows(
        open_index(spark, store, index).documents((now - lookback).date()),
        now,
        lookback,
        size,
    )


def panel(spark, chart, store, index, since):
    """Compute the data for a dashboard panel from the stored metrics."""
    return _PANELS[chart](open_index(spark, store, index).documents(since))


def chart(spark, store, pattern, start, end, bucket, aggregate, field, by, where):
    """Compute a custom chart over all metrics tables that match a pattern."""
    bounds = [
        views.Condition("window_start", op, bound)
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    spec = views.Chart(
        f"{aggregate} {field}",
        pattern,
        timedelta(seconds=bucket),
        aggregate,
        field,
        by,
        bounds + where,
    )
    return spec.compute(read_writes(spark, store, pattern, start and start.date()))


def searches(spark, store, saved):
    """Run saved searches, and return all their hits with ranks and totals."""
    return views.compute_all(read_writes(spark, store), saved)


def cordons(spark, data, failures, lookback, length):
    """Backtest a policy that cordons machines (marks them unschedulable) after repeated failures."""
    return backtest_cordons(
        read_table(spark, data, "task_events"),
        failures,
        lookback * SECOND_US,
        length * MINUTE_US,
    )


def alerts(spark, store, index, since, window, slide):
    """Merge consecutive high-failure windows into alert episodes per machine and job."""
    metrics_df = open_index(spark, store, index).documents(since)
    return dashboard.find_alert_episodes(metrics_df, windowing=Windowing(window, slide))


def results(spark, of, target):
    """Read the current output of an auxiliary job."""
    return _RESULT_READERS[of](spark, target)


def repair(spark, store, index, replayed):
    """Merge replayed documents into the live table, and report the differences."""
    return repair_from_replay(
        MetricsTable(spark, store, index),
        MetricsTable(spark, store, replayed).documents(),
    )


def roll_up(spark, store, index, target, day):
    """Write hourly totals per machine, counting each event once."""
    roll_up_hours(
        MetricsTable(spark, store, index).documents(day),
        HOURLY_ROLLUP.at(spark, target),
        day,
    )


def export_bulk(spark, store, index, target):
    """Export the current documents as JSON bulk files, and report the output folder."""
    export_table = BULK_EXPORT.at(spark, target)
    export_bulks(MetricsTable(spark, store, index).documents(), export_table)
    return "\n".join(export_table.live_folders())


def compact(spark, store, index):
    """Compact a metrics table's small batches, and list the superseded folders."""
    return _format_compaction_result(MetricsTable(spark, store, index).table)


def compact_results(spark, kind, target):
    """Compact an auxiliary streaming job's table, and list the superseded folders."""
    return _format_compaction_result(_INCREMENTAL_TABLES[kind].at(spark, target))


def _format_compaction_result(table: Table) -> str:
    table.compact()
    return "\n".join(table.superseded_folders())


def query(spark, name, data):
    """Run a predefined query over a data folder."""
    return get_all_queries()[name](spark, data)


_COMMANDS = (
    *(
        ingest,
        replay,
        export_log,
        publish,
        metrics,
        catch_up,
        monitor,
        platforms,
        land,
        backfill,
    ),
    *(
        merge,
        apply_writes,
        summarize_jobs,
        stamp,
        clean,
        learn_placements,
        score_placements,
        chart,
        searches,
        cordons,
    ),
    *(
        indices,
        search,
        panel,
        alerts,
        results,
        repair,
        roll_up,
        export_bulk,
        compact,
        compact_results,
        query,
    ),
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="faultlens", description="Failure analytics for cluster task events."
    )
    parser.add_argument(
        "--output",
        help=f"write the result to this new Parquet folder, not {_SHOWN_ROWS} rows of it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and print its result or write it to Parquet."""
    options = dict(vars(args))
    command = options.pop("command")
    output = options.pop("output")
    match command(spark, **options):
        case DataFrame() as df if output:
            df.write.parquet(output)
        case DataFrame() as df:
            df.show(_SHOWN_ROWS, truncate=False)
        case report if report:
            print(report)


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Stop streaming queries gracefully on Ctrl-C or SIGTERM, so the job still reports its totals."""

    def stop_streams_loop() -> None:
        while True:
            for stream in spark.streams.active:
                stream.stop()
            time.sleep(1)

    # A signal handler interrupts the main thread during a Spark call, so it must not call Spark itself.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signum,
            lambda *_: threading.Thread(target=stop_streams_loop, daemon=True).start(),
        )


def main() -> None:
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultlens").setLevel(logging.INFO)
    with build_session() as spark:
        if "trigger" in args:
            _stop_streams_on_signal(spark)
        run(spark, args)

"""Test windowed failure metrics and dashboard panels against hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultlens.analytics import dashboard, search
from faultlens.functions.clock import (
    from_epoch,
    from_iso_string,
    timestamp_or_now,
    to_iso_string,
)
from faultlens.operators.events import with_ingest_time
from faultlens.operators.lines import live_events
from faultlens.operators.metrics import (
    Windowing,
    compute_failure_metrics,
    with_document_id,
    with_failure_rate,
)
from faultlens.session import materialize
from tests.rows import START, START_MS, document_write, frame, values

# Synthetic input: float IDs, missing and extra fields, unknown codes, missing keys, and an unparseable line.
LINES = """\
1704067210000,,100,0,7,3,uA,2,9,0.125,0.0625,0.0,0
1704067215000,,100,1,7.0,2,uA,2,9,0.125,0.0625,0.0,1
1704067220000,,100,2,7,4,uA,2,9,,,,1.0
1704067230000,,100,3,7,5
1704067212000,,100,4,,0,uA,2,9,0.125,0.0625,0.0,0
1704067213000,,,0,7,3,uA,2,9,0.125,0.0625,0.0,0
1704067214000,,200,0,7,8,uB,0,0,0.5,0.5,0.0,0,extra
1704067216000,,200,1,7,x,,0,0,0.5,0.5,0.0,0
,,200,2,7,3,uB,0,0,0.5,0.5,0.0,0
1704067229999,,100,5,8,3,uA,2,9,0.125,0.0625,0.0,0
garbage""".splitlines()


def seconds_from_start(timestamp):
    return F.unix_seconds(timestamp) - START_MS // 1_000


@pytest.fixture(scope="module")
def events(spark):
    return live_events(
        frame(spark, "topic_messages", ({"payload": line.encode()} for line in LINES))
    )


@pytest.fixture(scope="module")
def documents(events):
    return materialize(compute_failure_metrics(events))


def test_each_event_counts_in_four_end_exclusive_windows(documents):
    start = seconds_from_start(from_iso_string("window_start"))
    metric_columns = (
        "total_events",
        "fail_count",
        "evict_count",
        "kill_count",
        "fail_rate",
    )
    assert values(documents, "machine_id", "job_id", start, *metric_columns) == [
        (7, 100, -90, 3, 1, 1, 0, 2 / 3),
        *((7, 100, second, 4, 1, 1, 1, 0.75) for second in (-60, -30, 0)),
        (7, 100, 30, 1, 0, 0, 1, 1.0),
        *((7, 200, second, 2, 0, 0, 0, 0.0) for second in (-90, -60, -30, 0)),
        *((8, 100, second, 1, 1, 0, 0, 1.0) for second in (-90, -60, -30, 0)),
    ]


def test_window_bounds_and_ids_use_utc_regardless_of_session_time_zone(documents):
    first = values(documents, "doc_id", "window_end")[0]
    assert first == ("2023-12-31T23:58:30.000Z_7_100", "2024-01-01T00:00:30.000Z")


@pytest.mark.parametrize(
    "text",
    [
        "1969-12-31T23:58:30.001Z",
        "2024-03-10T02:30:00.000Z",
        "9999-12-31T23:59:59.999Z",
    ],
)
def test_iso_formatting_handles_pre_epoch_times_and_dst_gaps(spark, text):
    assert values(
        spark.range(1), to_iso_string(timestamp_or_now(datetime.fromisoformat(text)))
    ) == [(text,)]


def test_tumbling_windows_count_each_event_once(events):
    assert values(
        compute_failure_metrics(events, Windowing(60, 60)), F.sum("total_events")
    ) == [(7,)]


@pytest.mark.parametrize(
    "seconds", [(120, 0, 30), (30, 60, 30), (100, 30, 30), (120, 30, -1)]
)
def test_rejects_invalid_window_config(seconds):
    with pytest.raises(ValueError):
        Windowing(*seconds)


def test_rejects_unknown_time_unit():
    with pytest.raises(ValueError, match="time unit"):
        from_epoch("time", "days")


def test_failure_rate_and_document_id_handle_zero_events_and_null_keys(spark):
    columns = "window_start string, machine_id long, job_id long, total_events long, fail_count long, "
    counts = spark.createDataFrame(
        [("w", None, 3, 0, 0, 0, 0)], columns + "evict_count long, kill_count long"
    )
    assert values(
        with_document_id(with_failure_rate(counts)), "fail_rate", "doc_id"
    ) == [(0.0, "w_null_3")]


def test_machine_summary_weights_rates_and_corrects_for_window_overlap(documents):
    assert values(dashboard.machine_summary(documents)) == [
        (7, 9, pytest.approx(0.435185, abs=1e-6), 12, 0.5, 3),
        (8, 4, 1.0, 4, 1.0, 1),
    ]


def test_failures_are_counted_once_regardless_of_window_size(events):
    summary = dashboard.machine_summary(
        compute_failure_metrics(events, Windowing(300, 60))
    )
    assert values(summary, "machine_id", "total_fails", "non_overlapping_fails") == [
        (7, 15, 3),
        (8, 5, 1),
    ]


def test_time_series_panels_bucket_by_utc_minute(documents):
    bucket = seconds_from_start("bucket_start")
    rates = values(
        dashboard.rate_over_time(documents), bucket, F.round("avg_fail_rate", 6)
    )
    assert rates == [(-120, 0.555556), (-60, 0.583333), (0, 0.6875)]
    assert values(
        dashboard.counts_over_time(documents), bucket, "total_fail_count"
    ) == [(-120, 3), (-60, 8), (0, 5)]


def test_failure_share_is_null_without_failures(documents):
    assert values(dashboard.failure_share(documents.filter("job_id = 200"))) == [
        (200, 0, None)
    ]


def test_search_excludes_superseded_writes(spark):
    writes = [
        document_write(1, job=1, failures=(4, 0, 0)),
        document_write(2, job=1, failures=(0, 0, 0)),
        document_write(3, START - timedelta(seconds=30), job=2),
        document_write(4, START, job=3),
        document_write(5, START + timedelta(days=400), job=4),
    ]
    current = search.get_current_documents(frame(spark, "metric_writes", writes))
    assert values(
        search.get_top_failing_windows(current, now=START + timedelta(hours=1)),
        "job_id",
    ) == [(3,), (4,)]


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("a_b*", ["a_b", "a_b.c"]),
        ("a_b", ["a_b"]),
        ("*.c", ["a_b.c"]),
        ("a*b", ["aXb", "a_b"]),
    ],
)
def test_asterisk_is_the_only_index_pattern_wildcard(spark, pattern, found):
    writes = frame(
        spark,
        "metric_writes",
        (document_write(1, index=name) for name in ("a_b", "a_b.c", "aXb", "A_bxc")),
    )
    assert values(search.scan_indices(writes, pattern), "index_name") == [
        (name,) for name in found
    ]


def test_ingest_time_defaults_to_one_current_timestamp_per_batch(spark):
    before = datetime.now(UTC) - timedelta(milliseconds=1)
    timestamped = with_ingest_time(
        frame(spark, "task_events", [{"time_us": 5}, {}]).repartition(2)
    )
    ((ingest_time,),) = set(values(timestamped, F.timestamp_millis("time_ms")))
    assert before <= ingest_time <= datetime.now(UTC)

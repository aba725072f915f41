"""Tests for shard ingestion, trace export and replay, and metrics backfills."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultlens.batch.backfill import SHARD_METRICS, backfill_metrics, merge_shards
from faultlens.batch.trace import export_event_log, ingest_shards, replay_trace
from faultlens.functions.clock import DAY_US, SECOND_US
from faultlens.operators.events import with_event_time
from faultlens.operators.lines import parse_lines
from faultlens.operators.metrics import (
    WINDOWS_PER_TASK_SETTING,
    Windowing,
    compute_failure_metrics,
)
from faultlens.operators.retime import ReplayPacing, with_event_delays
from faultlens.schemas import WIRE_LAYOUT, names
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.files import Folder
from faultlens.sources.restore import restore_trace_files
from faultlens.sources.shards import list_shards, read_shards, scan_trace
from faultlens.sources.tables import read_table
from faultlens.sources.topic import open_topic
from faultlens.streaming.metrics import run_metrics_job
from faultlens.streaming.producer import publish_log
from faultlens.streaming.runner import AVAILABLE_NOW
from tests.rows import START, START_MS, frame, values

REPLAYED_TIMES = (0, 0, 500, 2_000_500, 4_000_501, 4_000_000, None)


def write_shard(root: Path, table: str, shard_no: int, *lines: str) -> Path:
    path = root / table / f"part-{shard_no:05}-of-00500.csv.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return path


def read_log(spark, log_dir):
    return parse_lines(spark.read.text(str(log_dir)), F.col("value"), WIRE_LAYOUT).drop(
        "value"
    )


@pytest.fixture
def trace(tmp_path) -> str:
    root = tmp_path / "trace"
    for shard_no in (159, 160, 161, 164, 165):
        shard_path = write_shard(
            root,
            "task_events",
            shard_no,
            f"9,,{shard_no},0,7.0,3",
            "",
            f",,{shard_no},1",
        )
    shard_path.with_suffix("").write_text("1,,999,0,7,3")
    write_shard(root, "machine_events", 0, "0,7,0,platform,0.5,0.25")
    return str(root)


def test_shard_range_skips_missing_shards_and_uncompressed_copies_but_includes_single_shard_tables(
    spark, trace
):
    def list_shard_numbers(table):
        return [
            shard.number for shard in list_shards(spark, trace, table, range(160, 165))
        ]

    assert (
        list_shard_numbers("task_events"),
        list_shard_numbers("machine_events"),
        list_shard_numbers("job_events"),
    ) == ([160, 161, 164], [0], [])


def test_missing_trace_raises_file_not_found(spark, trace, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_trace(spark, trace, "task_usage")
    with pytest.raises(FileNotFoundError):
        ingest_shards(spark, str(tmp_path / "nowhere"), str(tmp_path / "data"))


@pytest.mark.parametrize(
    "bytes_per_task", [10**6, 100], ids=["small shards", "large shards"]
)
def test_seq_follows_shard_and_line_order(spark, tmp_path, bytes_per_task):
    for shard_no, line_count in ((1, 30), (2, 200), (3, 5)):
        write_shard(
            tmp_path,
            "job_events",
            shard_no,
            *(f"{-i},,{shard_no * 1_000 + i}" for i in range(line_count)),
        )
    events_df = read_shards(
        spark,
        list_shards(spark, str(tmp_path), "job_events"),
        "job_events",
        bytes_per_task,
    )
    seqs, job_ids = zip(*values(events_df, "seq", "job_id"), strict=True)
    assert len(set(seqs)) == 235
    assert list(job_ids) == sorted(job_ids)


def test_ingest_creates_data_directory_and_rerun_adds_only_new_shards(
    spark, trace, tmp_path
):
    data_dir = str(tmp_path / "data")
    ingest_shards(spark, trace, data_dir, range(160, 162))
    report_df = ingest_shards(spark, trace, data_dir)

    events = values(
        read_table(spark, data_dir, "task_events"),
        "shard_no",
        "task_index",
        "machine_id",
    )
    assert events == [
        (shard_no, *fields)
        for shard_no in (160, 161, 164)
        for fields in ((0, 7), (1, None))
    ]
    assert values(read_table(spark, data_dir, "machine_events").drop("seq")) == [
        (0, 7, 0, "platform", 0.5, 0.25)
    ]
    assert read_table(spark, data_dir, "task_usage").count() == 0
    assert ("task_events", 161, "time_us", True, 2, 1) in values(report_df)


def test_restore_writes_files_only_under_root_directory(spark, tmp_path):
    paths = ("a/b.csv.gz", "a/b.csv.gz", "README", "../outside", "/absolute")
    lines = (
        {"line_id": -i, "file_path": path, "line_text": str(i)}
        for i, path in enumerate(paths)
    )
    restore_trace_files(frame(spark, "trace_lines", lines), str(tmp_path / "root"))
    assert gzip.decompress((tmp_path / "root/a/b.csv.gz").read_bytes()) == b"1\n0\n"
    assert (tmp_path / "root/README").read_text() == "2\n"
    assert [entry.name for entry in tmp_path.iterdir()] == ["root"]


def test_log_export_round_trips_valid_events_and_quarantines_rejects(
    spark, odd_data, tmp_path
):
    events_df = read_table(spark, odd_data, "task_events")
    lines_df = export_event_log(
        events_df, str(tmp_path / "log"), str(tmp_path / "rejects")
    )

    has_comma = F.coalesce(F.col("user_hash").contains(","), F.lit(False))
    expected_df = (
        events_df.filter(~has_comma)
        .withColumn("time_ms", F.expr("time_us div 1000"))
        .fillna("", ["user_hash"])
    )
    parsed_df = parse_lines(lines_df, F.col("line_text"), WIRE_LAYOUT).drop("line_text")
    assert values(parsed_df) == values(expected_df, "seq", *names(WIRE_LAYOUT))
    assert values(read_log(spark, tmp_path / "log")) == values(
        expected_df, *names(WIRE_LAYOUT)
    )
    assert (
        values(spark.read.parquet(str(tmp_path / "rejects")))
        == values(events_df.filter(has_comma))
        != []
    )


@pytest.mark.parametrize(
    ("pacing", "delays"),
    [
        (ReplayPacing(), [0, 500_000, 2_000_000_000, 1_023_757, 0, 0]),
        (ReplayPacing(rate=0.01), [0, 50_000_000, 200_000_000_000, 102_375_700, 0, 0]),
        (ReplayPacing(rate=3, stretch=1), [0, 166, 666_666, 341_252, 0, 0]),
    ],
)
def test_event_delays_cap_long_gaps_scale_short_gaps_and_zero_negative_gaps(
    spark, pacing, delays
):
    events_df = frame(
        spark, "task_events", ({"time_us": time_us} for time_us in REPLAYED_TIMES)
    )
    assert values(with_event_delays(events_df, pacing), "seq", "delay_us") == list(
        enumerate(delays)
    )


@pytest.mark.parametrize("rate", [0, -1, float("nan"), float("inf")])
def test_replay_rate_must_be_positive_and_finite(rate):
    with pytest.raises(ValueError, match="rate"):
        ReplayPacing(rate)


def test_replay_appends_all_timestamped_events_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "older.txt").write_text("1,,,,,,,4\n")
    rows = (
        {"time_us": time_us, "user_hash": "a,b", "scheduling_class": 2}
        for time_us in REPLAYED_TIMES
    )
    assert (
        replay_trace(
            frame(spark, "task_events", rows), START, 1.0, str(tmp_path)
        ).set_aside
        == 6
    )
    rejected_rows = values(
        spark.read.parquet(str(tmp_path / "_rejects/rows")),
        "seq",
        "time_us",
        "user_hash",
    )
    assert rejected_rows == [
        (seq, time_us, "a,b") for seq, time_us in enumerate(REPLAYED_TIMES[:6])
    ]

    offsets_ms = (0, 0, 500, 2_000_500, 2_001_523, 2_001_523)
    logged_rows = values(read_log(spark, tmp_path), "time_ms", "scheduling_class")
    assert logged_rows == [(1, 4), *((START_MS + offset, 2) for offset in offsets_ms)]


def test_replayed_log_is_ordered_and_has_no_late_rows_in_small_micro_batches(
    spark, tmp_path, checkpoint
):
    rows = (
        {"time_us": i * SECOND_US, "machine_id": 7, "job_id": i % 3}
        for i in range(4_000)
    )
    log_dir = tmp_path / "log"
    topic = open_topic(f"{tmp_path}/topics?maxFilesPerTrigger=2")
    replay_trace(
        frame(spark, "task_events", rows).repartition(5), START, 1_000.0, str(log_dir)
    )
    log_files = sorted(log_dir.glob("[!_.]*"), key=lambda path: path.stat().st_mtime_ns)
    timestamps_ms = [
        int(line.split(",")[0])
        for path in log_files
        for line in path.read_text().splitlines()
    ]
    assert timestamps_ms == [START_MS + i * 1_000 for i in range(4_000)]

    table = MetricsTable(spark, str(tmp_path / "store"))
    publish_log(
        spark,
        str(log_dir),
        topic,
        f"{checkpoint}/producer",
        AVAILABLE_NOW,
        max_files_per_batch=5,
    )
    report = run_metrics_job(
        spark, topic, table, f"{checkpoint}/metrics", AVAILABLE_NOW
    )
    assert (report.batches >= 4, report.late_rows) == (True, 0)
    assert values(table.documents(), F.sum("total_events")) == [(16_000,)]


@pytest.mark.parametrize(
    "order", [(0, 1, 2, 1), (2, 0, 1)], ids=["forwards and again", "out of order"]
)
def test_backfills_of_adjacent_time_ranges_match_full_computation(
    spark, tmp_path, order
):
    def make_events(*seconds):
        rows = (
            {"time_us": 2 * DAY_US + second * SECOND_US, "machine_id": 7, "job_id": 1}
            for second in seconds
        )
        return frame(spark, "task_events", rows)

    batches = [(-80_000, -130, -70, -1), (10, 20), (45, 89, 200, 50_000)]
    table = MetricsTable(spark, str(tmp_path))
    for i in order:
        backfill_metrics(
            make_events(*batches[i]).withColumn("time_ms", F.expr("time_us div 1000")),
            "ms",
            table,
        )
    expected_df = compute_failure_metrics(
        with_event_time(make_events(*sum(batches, ())), "time_us", "us")
    )
    assert values(table.documents()) == values(expected_df)


def test_partial_backfill_preserves_boundary_windows(spark, tmp_path):
    rows = (
        {"time_us": 20 * i * SECOND_US, "machine_id": 7, "job_id": 1}
        for i in range(100)
    )
    events_df = frame(spark, "task_events", rows)
    table = MetricsTable(spark, str(tmp_path))
    backfill_metrics(events_df, "us", table)
    full_backfill_rows = values(table.documents())
    backfill_metrics(events_df.filter("seq between 40 and 60"), "us", table)
    assert values(table.documents()) == full_backfill_rows


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(WINDOWS_PER_TASK_SETTING, "500")
    return session


def sparse_and_busy_events(spark):
    """Build events with sparse keys, a hot (machine, job) key duplicated at slide boundaries, and null times or keys."""
    sparse_events = [(i * 7 * SECOND_US, i, i % 5) for i in range(2_000)]
    hot_events = [
        (i * 30 * SECOND_US - offset_us, 7, 9)
        for i in range(600)
        for offset_us in (0, 1)
    ] * 2
    rows = (
        {
            "time_us": time_us,
            "machine_id": machine,
            "job_id": job,
            "event_type": i % 7 or None,
            "shard_no": i % 2,
        }
        for i, (time_us, machine, job) in enumerate(
            [*sparse_events, *hot_events, (None, 7, 9), (0, None, 9), (0, 7, None)]
        )
    )
    return frame(spark, "task_events", rows)


@pytest.mark.parametrize(
    "windowing", [Windowing(), Windowing(60, 60), Windowing(70, 10)], ids=str
)
def test_large_backfill_limits_windows_per_task(
    spark, small_tasks, tmp_path, windowing
):
    table = MetricsTable(small_tasks, str(tmp_path))
    backfill_metrics(sparse_and_busy_events(small_tasks), "us", table, windowing)
    expected_df = compute_failure_metrics(
        with_event_time(sparse_and_busy_events(spark), "time_us", "us"), windowing
    )
    assert values(table.documents()) == values(expected_df)
    # Each task writes one file per date.
    assert max(
        values(table.documents().groupBy(F.input_file_name()).count(), "count")
    ) <= (500,)


def test_shard_merge_result_is_independent_of_task_size(spark, small_tasks, tmp_path):
    def merge_and_collect(session, dir_name: str) -> list[tuple]:
        merge_shards(
            sparse_and_busy_events(session),
            table := SHARD_METRICS.at(session, str(tmp_path / dir_name)),
        )
        return values(table.read())

    assert merge_and_collect(small_tasks, "dealt") == merge_and_collect(
        spark, "combined"
    )


def test_large_batch_metrics_use_single_shuffle(small_tasks, capsys):
    compute_failure_metrics(
        with_event_time(sparse_and_busy_events(small_tasks), "time_us", "us")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_shard_parts_stay_within_shard_seq_range_or_raise(spark, tmp_path):
    def add_part(part_no: int) -> None:
        (parts_dir / f"part-{part_no}.txt.gz").write_bytes(gzip.compress(b"1,,1"))

    (
        parts_dir := write_shard(tmp_path, "job_events", 2, "1,,2").with_name(
            "part-00001-of-00500.csv.gz"
        )
    ).mkdir()
    add_part(200_000)
    assert [
        job
        for _, job in values(
            scan_trace(spark, str(tmp_path), "job_events"), "seq", "job_id"
        )
    ] == [1, 2]
    add_part(300_000)
    with pytest.raises(PySparkException, match="too many parts"):
        scan_trace(spark, str(tmp_path), "job_events").collect()


def test_ingest_recovers_from_failure_between_moves(
    spark, trace, tmp_path, monkeypatch
):
    def move_then_fail(*args, original_move_to=Folder.move_to):
        original_move_to(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", move_then_fail)
        ingest_shards(spark, trace, str(tmp_path / "data"))
    ingest_shards(spark, trace, str(tmp_path / "data"))
    assert read_table(spark, str(tmp_path / "data"), "task_events").count() == 6


def test_shard_merge_into_shared_windows_is_idempotent_and_order_independent(
    spark, tmp_path
):
    def make_shard_events(*shard_numbers):
        rows = (
            {"time_us": 0, "machine_id": 7, "job_id": 1, "event_type": n, "shard_no": n}
            for n in shard_numbers
        )
        return frame(spark, "task_events", rows)

    def open_metrics_table():
        return SHARD_METRICS.at(spark, str(tmp_path))

    assert merge_shards(make_shard_events(3, 3), open_metrics_table()) == [3]
    assert merge_shards(make_shard_events(3, 3, 1), open_metrics_table()) == [1]
    assert merge_shards(make_shard_events(1), open_metrics_table()) == []
    merged_rows = values(
        open_metrics_table().read(),
        "window_start_us",
        "total_events",
        "total_fail_count",
        "shard_count",
    )
    assert merged_rows == [
        (second * 1_000_000, 3, 2, 2) for second in (-90, -60, -30, 0)
    ]

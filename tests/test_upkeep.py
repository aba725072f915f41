"""Tests for repairing, compacting, exporting and downsampling stored metrics."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultlens.analytics.search import get_current_documents
from faultlens.batch import upkeep
from faultlens.plans.store import metrics_bulk_export
from faultlens.schemas import DOCUMENT_COLUMNS
from faultlens.sinks.metrics_store import (
    METRIC_WRITES_SPEC,
    MetricsTable,
    with_partition_columns,
)
from faultlens.sources.tables import read_table
from tests.rows import START, document_write, frame, values

NEXT_DAY = START + timedelta(days=1)


def documents(spark, *writes):
    return frame(spark, "metric_writes", writes).select(*DOCUMENT_COLUMNS)


def bulk_files(export) -> list[Path]:
    return list(Path(export.path).rglob("part-*.json"))


def test_repair_merges_replay_and_is_idempotent(spark, tmp_path):
    live_table = MetricsTable(spark, str(tmp_path))
    out_of_range_write = document_write(0, NEXT_DAY, job=9)
    live_table.upsert(
        documents(
            spark,
            *(document_write(0, job=job) for job in (1, 2, 3)),
            out_of_range_write,
        )
    )
    replay_df = documents(
        spark,
        document_write(0, job=1),
        document_write(0, job=2, events=6),
        document_write(0, job=4),
    )

    report = values(
        upkeep.repair_from_replay(live_table, replay_df),
        "status",
        "live_events",
        "replay_events",
    )
    assert report == [
        ("changed", 4, 6),
        ("only_live", 4, None),
        ("only_replay", None, 4),
    ]
    assert values(upkeep.repair_from_replay(live_table, replay_df), "status") == [
        ("only_live",)
    ]
    assert values(upkeep.repair_from_replay(live_table, documents(spark))) == []
    assert values(live_table.documents(), "job_id", "total_events") == [
        (1, 4),
        (2, 6),
        (3, 4),
        (4, 4),
        (9, 4),
    ]


def test_compaction_drops_superseded_writes_only_for_closed_windows(spark, tmp_path):
    closed_start = START
    open_start = START + timedelta(seconds=30)
    writes = [
        document_write(i, start, events=9 - i)
        for i, start in enumerate([closed_start, open_start] * 3)
    ]
    store = METRIC_WRITES_SPEC.at(spark, str(tmp_path))
    store.append_batches(
        with_partition_columns(frame(spark, "metric_writes", writes)), F.col("write_id")
    )
    rows_before_compaction = values(store.read())
    assert len(store.history().inputFiles()) == 6

    size_snapshots = [
        {path: path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()}
    ]
    for _ in range(2):
        upkeep.compact_writes(store, cutoff=START + timedelta(minutes=2))
        store.clean_up(grace_s=0)
        size_snapshots.append(
            {
                path: path.stat().st_size
                for path in tmp_path.rglob("*")
                if path.is_file()
            }
        )
        assert values(store.history(), "write_id") == [(1,), (3,), (4,), (5,)]
        assert len(store.history().inputFiles()) == 1
    assert values(store.read()) == rows_before_compaction
    assert sum(size_snapshots[1].values()) < sum(size_snapshots[0].values()) / 2
    assert size_snapshots[2] == size_snapshots[1]


def test_fully_compacted_date_partition_is_read_without_shuffle(
    spark, tmp_path, capsys
):
    store = METRIC_WRITES_SPEC.at(spark, str(tmp_path))
    store.append(
        with_partition_columns(
            frame(spark, "metric_writes", map(document_write, range(3)))
        )
    )
    upkeep.compact_writes(store, cutoff=START + timedelta(days=2))
    store.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(store.read(), "write_id") == [(2,)]


def test_bulk_export_round_trips_current_documents(spark, odd_data):
    current_df = get_current_documents(read_table(spark, odd_data, "metric_writes"))
    assert values(metrics_bulk_export(spark, odd_data).drop("bulk_name")) == values(
        current_df
    )


@pytest.mark.parametrize(
    ("max_documents", "max_bytes"), [(1_000, 1_048_576), (1_000, 100_000)]
)
def test_bulk_export_respects_limits_and_overwrites_previous_export(
    spark, tmp_path, max_documents, max_bytes
):
    job_ids = range(2**62, 2**62 + 2_100)
    export = upkeep.BULK_EXPORT.at(spark, str(tmp_path))
    upkeep.export_bulks(documents(spark, document_write(0)), export)
    documents_df = documents(
        spark, *(document_write(0, job=job) for job in job_ids)
    ).coalesce(1)
    upkeep.export_bulks(documents_df, export, max_documents, max_bytes)

    payloads = [path.read_bytes() for path in bulk_files(export)]
    assert max(map(len, payloads)) <= max_bytes
    assert max(payload.count(b"\n") for payload in payloads) <= max_documents
    assert sorted(
        json.loads(line)["job_id"]
        for payload in payloads
        for line in payload.splitlines()
    ) == list(job_ids)


def test_bulk_export_rejects_oversized_document(spark, tmp_path):
    with pytest.raises(ValueError, match="bulk holds only"):
        upkeep.export_bulks(
            documents(spark, document_write(0)),
            upkeep.BULK_EXPORT.at(spark, str(tmp_path)),
            10,
            100,
        )


def test_rollup_rerun_overwrites_only_requested_day(spark, tmp_path):
    def make_two_day_documents(events):
        window_starts = (
            START,
            START + timedelta(seconds=30),
            START + timedelta(minutes=2),
            NEXT_DAY,
        )
        return documents(
            spark, *(document_write(0, start, events=events) for start in window_starts)
        )

    rollup = upkeep.HOURLY_ROLLUP.at(spark, str(tmp_path))
    upkeep.roll_up_hours(make_two_day_documents(events=4), rollup)
    upkeep.roll_up_hours(make_two_day_documents(events=5), rollup, day=NEXT_DAY.date())
    assert values(rollup.read(), "hour_start", "total_events") == [
        (START, 8),
        (NEXT_DAY, 5),
    ]

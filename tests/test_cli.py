"""End-to-end CLI tests, from ingesting compressed trace shards to querying the dashboard."""

from __future__ import annotations

import gzip
import json
import uuid
from datetime import timedelta
from pathlib import Path

import pytest

from faultlens import cli
from faultlens.batch.upkeep import HOURLY_ROLLUP
from faultlens.functions.events import FAIL
from faultlens.sinks.metrics_store import MetricsTable
from faultlens.sources.topic import open_topic
from tests.rows import START, add_file, document_write, frame, send, values, wire_line

# Synthetic lifecycle of one task: submitted, scheduled, failed, rescheduled and finished.
SHARD = "0,,100,0,,0\n1000,,100,0,7.0,1\n2000,,100,0,7.0,3\n3000,,100,0,7.0,1\n4000,,100,0,7.0,4\n"
AVAILABLE_NOW_ARGS = "--trigger available-now"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to a temporary directory and returns the output path."""

    def run_command(command: str) -> str:
        output_dir = str(tmp_path / uuid.uuid4().hex)
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.run(spark, cli.parse_arguments(["--output", output_dir, *args]))
        return output_dir

    shard_dir = tmp_path / "trace" / "task_events"
    shard_dir.mkdir(parents=True)
    (shard_dir / "part-00161-of-00500.csv.gz").write_bytes(
        gzip.compress(SHARD.encode())
    )
    run_command("ingest --root @trace --data @data")
    return run_command


def test_replays_trace_through_log_and_topic_to_dashboard(spark, tmp_path, run):
    run(
        f"publish --log @log --broker @broker --checkpoint @producer {AVAILABLE_NOW_ARGS}"
    )
    run("replay --data @data --log @log --origin 2024-01-01T00:00:00")
    run(
        f"publish --log @log --broker @broker --checkpoint @producer {AVAILABLE_NOW_ARGS}"
    )
    run(
        f"metrics --broker @broker --store @store --checkpoint @metrics {AVAILABLE_NOW_ARGS}"
    )
    run(
        f"monitor --job task-status --broker @broker --target @status --checkpoint @monitor {AVAILABLE_NOW_ARGS}"
    )
    run("compact-results --kind task-status --target @status")

    assert values(spark.read.parquet(run("panel --chart machines --store @store"))) == [
        (7, 4, 0.25, 4, 0.25, 1)
    ]
    hits = spark.read.parquet(
        run("search --store @store --now 2024-01-01T02:00:00+01:00")
    )
    assert values(hits, "doc_id") == [("2024-01-01T00:00:00.000Z_7_100",)]
    status = spark.read.parquet(run("results --of task-status --target @status"))
    assert values(status, "last_type", "failures") == [(4, 1)]


def test_repairs_compacts_rolls_up_and_exports_backfilled_store(
    spark, tmp_path, run, capsys
):
    run("backfill --events @data/task_events.parquet --store @store --index replayed")
    run("repair --store @store --replayed replayed")
    run("compact --store @store")
    run("roll-up --store @store --target @hours --day 1970-01-01")
    run("export-bulk --store @store --target @bulks")

    bulk_files = Path(capsys.readouterr().out.strip()).glob("*.json")
    assert sum(len(path.read_text().splitlines()) for path in bulk_files) == 4
    assert values(
        HOURLY_ROLLUP.read(spark, str(tmp_path / "hours")), "total_events"
    ) == [(4,)]
    doc_counts = values(
        spark.read.parquet(run("indices --store @store")), "index_name", "doc_count"
    )
    assert doc_counts == [("replayed", 4), ("task_events_metrics", 4)]


def test_exported_log_feeds_catch_up_landing_and_platform_metrics(spark, tmp_path, run):
    run("export-log --data @data --log @log --rejects @unencodable")
    summary_dir = run(
        "catch-up --log @log --broker @broker --store @store --checkpoint @stages"
    )
    run(
        f"land --broker @broker --target @events --rejects @quarantine --checkpoint @landing {AVAILABLE_NOW_ARGS}"
    )
    run(
        f"platforms --broker @broker --data @data --target @rates --checkpoint @platforms {AVAILABLE_NOW_ARGS}"
    )

    assert values(spark.read.parquet(summary_dir), "machine_id", "total_fails") == [
        (7, 4)
    ]
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "reason") == [
        ("no_machine",)
    ]
    assert (
        values(
            spark.read.parquet(run("results --of platforms --target @rates")),
            "fail_rate",
        )
        == [(0.25,)] * 4
    )


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("merge --data @data", 4),
        (f"apply-writes --inbox @inbox --checkpoint @state {AVAILABLE_NOW_ARGS}", 1),
        (f"summarize-jobs --inbox @inbox --checkpoint @state {AVAILABLE_NOW_ARGS}", 1),
    ],
)
def test_incremental_tables_are_written_and_read_back(
    spark, tmp_path, run, command, rows
):
    add_file(
        tmp_path / "inbox",
        "metric_writes",
        [document_write(1, events=9), document_write(2, events=4)],
    )
    run(f"{command} --target @table")
    stored = spark.read.parquet(
        run(f"results --of {command.split()[0]} --target @table")
    )
    assert values(stored, "total_events") == [(4,)] * rows


def test_alerts_use_store_window_settings(spark, tmp_path, run):
    send(open_topic(str(tmp_path / "broker")), wire_line(0, FAIL), wire_line(1, FAIL))
    run(
        f"metrics --broker @broker --store @store --checkpoint @metrics --window 300 --slide 60 {AVAILABLE_NOW_ARGS}"
    )
    episodes = spark.read.parquet(run("alerts --store @store --window 300 --slide 60"))
    assert values(episodes, "window_count", "peak_fail_rate") == [(5, 1.0)]


def test_predefined_queries_run_on_ingested_trace(spark, run):
    attempts = spark.read.parquet(run("query --name task_attempts --data @data"))
    assert values(attempts, "attempt_no", "duration_us", "outcome") == [
        (1, 1_000, 3),
        (2, 1_000, 4),
    ]


def test_custom_charts_and_searches_support_wildcard_index_patterns(
    spark, tmp_path, run
):
    for index, events in (("live", 4), ("live.old", 2), ("Live", 9)):
        writes = [
            document_write(
                0, START + timedelta(minutes=n), machine=7 + n % 2, events=events
            )
            for n in range(5)
        ]
        MetricsTable(spark, str(tmp_path / "store"), index).upsert(
            frame(spark, "metric_writes", writes)
        )

    chart = "chart --store @store --aggregate sum --field total_events --bucket 120 --end 2024-01-01T00:04 --pattern"
    points = values(
        spark.read.parquet(
            run(f"{chart} live* --by machine --where machine_id=7")
        ).drop("chart_name")
    )
    assert points == [
        (START + timedelta(minutes=minute), 7, None, 2, 2, 6.0) for minute in (0, 2)
    ]
    assert spark.read.parquet(run(f"{chart} live.")).isEmpty()

    conditions = ["fail_rate >= 0.25", "window_start > 2024-01-01T01:02:59.9999+01:00"]
    saved = [
        {
            "name": "mine",
            "pattern": "*",
            "conditions": conditions,
            "sort_by": "window_end",
            "descending": True,
        }
    ]
    (tmp_path / "saved.json").write_text(json.dumps(saved))
    hits = spark.read.parquet(run("searches --store @store --saved @saved.json"))
    expected = [
        (1, 4, "live", 7),
        (2, 4, "live.old", 7),
        (3, 4, "live", 8),
        (4, 4, "live.old", 8),
    ]
    assert values(hits, "rank_no", "total_hits", "index_name", "machine_id") == expected


def test_cleans_timestamps_and_scores_trace(spark, run):
    for _ in range(2):
        run("clean --data @data --target @clean --rejects @unusable")
    run(
        "stamp --data @data --log @log --broker @broker --rejects @originals --checkpoint @stamping"
    )
    run("learn-placements --data @data --model @model")
    run(
        f"score-placements --broker @broker --model @model --target @scores --checkpoint @scoring {AVAILABLE_NOW_ARGS}"
    )
    assert spark.read.parquet(run("results --of clean --target @clean")).count() == 5
    assert (
        spark.read.parquet(
            run("results --of score-placements --target @scores")
        ).count()
        == 2
    )
    assert values(spark.read.parquet(run("cordons --data @data --failures 1"))) == [
        (7, 2_000, 0, 1)
    ]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "metrics --broker b",
        "query --name nothing --data d",
        "chart --store s --where nothing>1",
        "chart --store s --where fail_rate~1",
    ],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())

"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faultlens.functions.clock import to_unix_micros
from faultlens.schemas import METRICS_INDEX, TABLE_SCHEMAS
from faultlens.sources.tables import table_path
from faultlens.sources.topic import FolderTopic

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = to_unix_micros(START) // 1_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``name``. ``seq`` defaults to the row index, other columns to null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [{"seq": position, **row} for position, row in enumerate(rows)], schema
    )


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def add_file(source_dir: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file for table ``name`` to a streaming source directory."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    temp_path = Path(source_dir) / f"_{uuid.uuid4().hex}"
    pq.write_table(arrow_table(name, rows), temp_path)
    temp_path.rename(temp_path.with_name(f"part{temp_path.name}.parquet"))


def wire_line(
    offset_s: float,
    event_type: int,
    machine: int | str = 7,
    job: int | str = 100,
    task: int = 0,
) -> str:
    """Build a wire-format live event timestamped ``offset_s`` seconds after ``START``."""
    return f"{START_MS + round(offset_s * 1_000)},,{job},{task},{machine},{event_type},user,2,9,0.125,0.0625,0.0,0"


def send(topic: FolderTopic, *lines: str | None) -> None:
    """Publish messages to a new partition of ``topic``."""
    partition = len(list(Path(topic.path).glob("*.parquet")))
    messages = (
        {
            "partition_id": partition,
            "msg_offset": offset,
            "broker_ts": START,
            "payload": line,
        }
        for offset, line in enumerate(lines)
    )
    add_file(topic.path, "topic_messages", messages)


def utc_text(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def document_write(
    write_id: int,
    start: datetime = START,
    machine: int = 7,
    job: int = 100,
    events: int = 4,
    failures: tuple[int, int, int] = (1, 0, 0),
    index: str = METRICS_INDEX,
) -> dict:
    """Build a ``metric_writes`` row. ``failures`` holds the FAIL, EVICT and KILL counts."""
    return {
        "write_id": write_id,
        "index_name": index,
        "written_at": start,
        "window_start": utc_text(start),
        "window_end": utc_text(start + timedelta(minutes=2)),
        "machine_id": machine,
        "job_id": job,
        "total_events": events,
        **dict(zip(("fail_count", "evict_count", "kill_count"), failures, strict=True)),
        "total_fail_count": sum(failures),
        "fail_rate": sum(failures) / events,
        "doc_id": f"{utc_text(start)}_{machine}_{job}",
    }


def values(rows: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first. Timestamps are UTC-aware."""
    table = rows.select(*(columns or ["*"])).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])

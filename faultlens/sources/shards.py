"""Readers for a recorded trace, stored as one directory of headerless, gzip-compressed CSV shards per table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.lines import parse_trace_lines
from faultlens.sources.files import Folder

_SHARD_NAME_PATTERN = r"part-([0-9]{5})-of-[0-9]{5}\.csv\.gz"
_SHARD_FILE_PATTERN = rf"/{_SHARD_NAME_PATTERN}(?:/part-([0-9]+)[^/]*)?$"

# Limits that let the part and line numbers fit in ``seq`` alongside the five-digit shard number.
_PARTS_PER_SHARD = 1 << 18
_LINES_PER_PART = 1 << 28
_ROWS_PER_TASK = 1 << 33


class Shard(NamedTuple):
    number: int
    path: str
    size: int


def list_shards(
    spark: SparkSession, root: str, table: str, shard_range: range | None = None
) -> list[Shard]:
    """List the shards of ``table``, optionally within ``shard_range``. Ignores uncompressed copies and other files.

    A single-shard table is not split by time, so its shard is returned regardless of ``shard_range``.
    """
    table_dir = Folder(spark, root) / table
    matches = (re.fullmatch(_SHARD_NAME_PATTERN, name) for name in table_dir.names())
    shards = [
        Shard(
            int(match[1]), f"{table_dir.path}/{match[0]}", table_dir.size_of(match[0])
        )
        for match in matches
        if match
    ]
    if shard_range is None or len(shards) == 1:
        return shards
    return [shard for shard in shards if shard.number in shard_range]


def read_shards(
    spark: SparkSession,
    shards: Sequence[Shard],
    table: str,
    bytes_per_task: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Parse each non-blank line into ``seq``, ``shard_no`` and typed fields. Malformed lines produce null fields.

    ``seq`` increases monotonically in shard and line order but is not consecutive. Gzip is not splittable, so a
    shard larger than ``bytes_per_task`` is decompressed by a single task and then repartitioned to parallelize
    parsing, which is the expensive step.
    """
    lines = _read_lines(
        spark, [shard for shard in shards if shard.size <= bytes_per_task]
    )
    if large_shards := [shard for shard in shards if shard.size > bytes_per_task]:
        num_partitions = sum(shard.size for shard in large_shards) // bytes_per_task + 1
        lines = lines.unionByName(
            _read_lines(spark, large_shards).repartition(num_partitions, "seq")
        )
    return parse_trace_lines(lines, table)


def scan_trace(
    spark: SparkSession, root: str, table: str, shard_range: range | None = None
) -> DataFrame:
    """Read a trace table, optionally limited to ``shard_range``. Fails if the table directory is missing."""
    if not (Folder(spark, root) / table).exists():
        raise FileNotFoundError(f"the trace at {root} has no folder {table}")
    return read_shards(spark, list_shards(spark, root, table, shard_range), table)


def _read_lines(spark: SparkSession, shards: Sequence[Shard]) -> DataFrame:
    """Read and number lines. A shard is a file or a directory of numbered parts; one task reads each file in order."""

    def extract_path_number(group: int) -> Column:
        return F.nullif(
            F.regexp_extract("_metadata.file_path", _SHARD_FILE_PATTERN, group),
            F.lit(""),
        ).cast("bigint")

    position_cols = [
        extract_path_number(1),
        extract_path_number(2),
        F.monotonically_increasing_id() % _ROWS_PER_TASK,
    ]
    lines = spark.read.text([shard.path for shard in shards]).select(
        *position_cols, "value"
    )
    shard_no, part_no, line_no = map(F.col, ("shard_no", "part_no", "line_no"))
    # A single-file shard has no part number, so its line numbers can use the shard's entire ``seq`` range.
    in_bounds = part_no.isNull() | (part_no < _PARTS_PER_SHARD) & (
        line_no < _LINES_PER_PART
    )
    seq = F.when(
        in_bounds,
        (shard_no * _PARTS_PER_SHARD + F.zeroifnull(part_no)) * _LINES_PER_PART
        + line_no,
    )
    seq = seq.otherwise(
        F.raise_error(
            "a shard has too many parts, or a part too many lines, to number them"
        )
    )
    return lines.toDF("shard_no", "part_no", "line_no", "value").select(
        seq.alias("seq"), shard_no.cast("int"), "value"
    )

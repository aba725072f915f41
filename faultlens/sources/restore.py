"""Restore archived lines and messages to files so that the file-based jobs can replay them.

Spark writes the data; only the renames are done file by file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.sources.files import Folder

log = logging.getLogger(__name__)


def restore_trace_files(trace_lines: DataFrame, root: str) -> None:
    """Write each ``file_path`` under ``root``, gzip-compressed if its name ends in ``.gz``.

    A file too large for one task is written as a same-named directory of part files, which Spark reads the same way.
    """
    trace_dir = Folder(trace_lines.sparkSession, root)
    for codec, is_compressed in (("gzip", True), ("none", False)):
        staging_dir = trace_dir.staging()
        lines = trace_lines.filter(F.col("file_path").endswith(".gz") == is_compressed)
        sorted_lines = lines.hint("rebalance", "file_path").sortWithinPartitions(
            "file_path", "line_id"
        )
        sorted_lines.select("file_path", "line_text").write.partitionBy(
            "file_path"
        ).text(staging_dir.path, compression=codec)
        for name in staging_dir.names():
            file_path = _partition_value(name)
            if {"", ".", ".."} & set(file_path.split("/")):
                log.warning("skipped %r, which is not a plain relative path", file_path)
                continue
            partition_dir = staging_dir / name
            part_files = partition_dir.names()
            (
                partition_dir / part_files[0] if len(part_files) == 1 else partition_dir
            ).move_to(trace_dir / file_path)


def restore_log_files(log_lines: DataFrame, log_dir: str) -> None:
    """Write the lines to a new log directory, partitioned by ``file_modified_at`` in epoch microseconds."""
    lines = log_lines.select(
        F.unix_micros("file_modified_at").alias("closed_us"), "line_text"
    )
    lines.hint("rebalance", "closed_us").write.partitionBy("closed_us").text(log_dir)


def deliver_in_batches(
    df: DataFrame, batch_col: Column, target_path: str
) -> Iterator[int]:
    """Deliver ``df`` to ``target_path`` in one batch per value of ``batch_col``, in ascending order.

    Yields each value once its files are in place, so that the caller can run a streaming job between batches.
    The rows are written once, without a shuffle.
    """
    target_dir = Folder(df.sparkSession, target_path)
    staging_dir = target_dir.staging()
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    for batch_no in sorted(int(_partition_value(name)) for name in staging_dir.names()):
        (staging_dir / f"delivery={batch_no}").move_to(
            target_dir / f"delivery-{batch_no}"
        )
        yield batch_no


def _partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])

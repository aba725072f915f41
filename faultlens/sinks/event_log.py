"""Append events to a log folder as headerless CSV lines."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.operators.lines import encode_line, is_encodable
from faultlens.sinks.release import publish_files
from faultlens.sources.files import Folder

log = logging.getLogger(__name__)


def append_lines(
    df: DataFrame, log_folder: str, label: str | None = None, file_no: str | None = None
) -> bool:
    """Write ``line_text`` to new files without modifying existing ones. Idempotent per ``label``.

    If ``file_no`` names a column, the output is partitioned by it and each file is sorted by ``seq``. Streaming
    readers pick up the files in ``file_no`` order.
    """
    if file_no is None:
        writer = df.select("line_text").write
    else:
        numbered_df = df.withColumn(
            "file", F.lpad(F.col(file_no).cast("string"), 10, "0")
        )
        writer = (
            numbered_df.sortWithinPartitions("file", "seq")
            .select("file", "line_text")
            .write.partitionBy("file")
        )
    return publish_files(
        Folder(df.sparkSession, log_folder), label or uuid.uuid4().hex, writer.text
    )


def encode_log_line() -> Column:
    """Encode an event as ``line_text``. An unencodable ``user_hash`` is left empty; see ``set_aside``."""
    return encode_line(user_hash=F.when(is_encodable(), F.col("user_hash"))).alias(
        "line_text"
    )


def set_aside(
    events_df: DataFrame, rejects_folder: str, label: str | None = None
) -> int:
    """Quarantine unencodable events as Parquet and return their count. Idempotent per ``label``."""
    rejected_df = events_df.filter(~is_encodable())
    if count := rejected_df.count():
        publish_files(
            Folder(events_df.sparkSession, rejects_folder),
            label or uuid.uuid4().hex,
            rejected_df.write.parquet,
        )
        log.warning(
            "%d events were logged without their user_hash; the originals are in %s",
            count,
            rejects_folder,
        )
    return count

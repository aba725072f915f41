"""Streaming source for a folder of completed log files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import to_unix_micros
from faultlens.functions.fields import strip_whitespace
from faultlens.sources.files import Folder
from faultlens.sources.tables import ALL_FILES_OPTIONS


def stream_log(
    spark: SparkSession,
    log_folder: str,
    after: datetime | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each log line as whitespace-trimmed ``line_text`` with its ``origin``.

    If ``after`` is set, only files closed strictly later are read. A file's close time comes from an ancestor folder
    named ``closed_us=<Unix microseconds>``, falling back to its modification time. ``origin`` sorts by close time,
    then by file name and block offset.

    Each file is read once, regardless of age. Writers must add only complete files to the folder, so partial lines
    are never read. The stream can be started before any writer.
    """
    Folder(spark, log_folder).create_if_absent()
    reader = spark.readStream.options(**ALL_FILES_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines_df = reader.text(log_folder, lineSep="\n")

    path_closed_us = F.substring_index(
        F.substring_index("_metadata.file_path", "/closed_us=", -1), "/", 1
    )
    closed_us = F.when(
        F.col("_metadata.file_path").contains("/closed_us="),
        path_closed_us.try_cast("bigint"),
    )
    closed_us = F.coalesce(closed_us, F.unix_micros("_metadata.file_modification_time"))
    if after is not None:
        lines_df = lines_df.filter(closed_us > to_unix_micros(after))
    padded_time, padded_offset = (
        F.lpad(col.cast("string"), 18, "0")
        for col in (closed_us, F.col("_metadata.file_block_start"))
    )
    origin = F.concat_ws(
        "-",
        padded_time,
        F.hex(F.substring(F.col("_metadata.file_name").cast("binary"), 1, 50)),
        padded_offset,
    )
    return lines_df.select(
        strip_whitespace("value").alias("line_text"), origin.alias("origin")
    )

"""Append-only Parquet tables written by Spark's built-in exactly-once streaming file sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faultlens.sources.files import Folder


@dataclass(frozen=True)
class ArchiveSpec:
    """Schema and partitioning of an archive, which is also readable with ``spark.read.parquet``.

    The sink skips batch IDs it has already committed, so a new checkpoint requires a new archive.
    """

    schema: str
    partition_by: tuple[str, ...] = ()

    def writer(self, stream_df: DataFrame, path: str) -> DataStreamWriter:
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", path)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all committed batches, or return an empty DataFrame if the job has not run yet."""
        return spark.read.schema(self.schema).load(
            [path] if Folder(spark, path).exists() else [], "parquet"
        )

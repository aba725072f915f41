"""Topics of keyless messages, backed by Kafka or by a directory.

Both backends expose messages as ``partition_id``, ``msg_offset``, ``broker_ts`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.schemas import DEFAULT_TOPIC, TABLE_SCHEMAS
from faultlens.sinks.release import publish_files
from faultlens.sources.files import Folder
from faultlens.sources.tables import stream_folder

_KAFKA_SCHEME = "kafka://"

# In a directory-backed topic, each published batch gets its own offset range.
_OFFSETS_PER_BATCH = 1 << 33


class Topic(Protocol):
    """Topic interface used by producers and consumers."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""

    def publish(self, lines: DataFrame, label: str, batch_no: int = 0) -> bool:
        """Publish each ``line_text`` as a UTF-8 message. Return False if batch ``label`` was already published."""


def open_topic(address: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Open topic ``name`` at ``kafka://host:port[,host:port]``, or as a subdirectory of any other ``address``.

    Spark connector options can be appended as a URL query string. Use ``?maxOffsetsPerTrigger=1000000`` for Kafka,
    or ``?maxBytesPerTrigger=10g`` for a directory, to process a backlog in bounded micro-batches.
    """
    location, _, query_string = address.partition("?")
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopic(
            location.removeprefix(_KAFKA_SCHEME), name, dict(parse_qsl(query_string))
        )
    return FolderTopic(f"{location}/{name}", dict(parse_qsl(query_string)))


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic with at-least-once delivery. Requires ``spark-sql-kafka-0-10`` on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **self.extra_options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, lines: DataFrame, label: str, batch_no: int = 0) -> bool:
        to_kafka_records(lines).write.format("kafka").options(
            **self.write_options()
        ).save()
        return True


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema, dropping their keys."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(lines: DataFrame) -> DataFrame:
    """Convert each ``line_text`` to a keyless Kafka record with a UTF-8 value."""
    return lines.select(F.col("line_text").cast("binary").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """Topic backed by a directory of Parquet files. Each batch is committed at most once, when fully written.

    Like a broker topic, it is auto-created on first use, so consumers can start before the producer.
    """

    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create_if_absent()
        return stream_folder(spark, self.path, "topic_messages", **self.stream_options)

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create_if_absent()
        return spark.read.schema(TABLE_SCHEMAS["topic_messages"]).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, lines: DataFrame, label: str, batch_no: int = 0) -> bool:
        """Publish a batch. Consumers get lines in ``origin`` order, if present, even when reading few files at a time."""
        partition_cols = ["origin"] if "origin" in lines.columns else []
        relative_offset = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        messages = lines.select(
            *partition_cols,
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (relative_offset + batch_no * _OFFSETS_PER_BATCH).alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("line_text").cast("binary").alias("payload"),
        )
        return publish_files(
            Folder(lines.sparkSession, self.path),
            label,
            messages.write.partitionBy(partition_cols).parquet,
        )

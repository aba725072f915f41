"""Tests for Kafka and Elasticsearch connector options and records. No running services are required."""

from __future__ import annotations

from faultlens.sinks.metrics_store import MetricsTable, open_index
from faultlens.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.rows import START, frame, values

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_address_selects_service_or_file_backend(spark, target):
    assert open_topic("kafka://a:9092,b:9092") == KafkaTopic(
        "a:9092,b:9092", "cluster-metrics"
    )
    assert open_topic("/topics", "events") == FolderTopic("/topics/events")
    assert isinstance(open_index(spark, target), MetricsTable)


def test_kafka_options_default_to_earliest_offsets():
    topic = open_topic("kafka://a:9092?kafka.security.protocol=SSL")
    common_options = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.read_options() == {
        **common_options,
        "subscribe": "cluster-metrics",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**common_options, "topic": "cluster-metrics"}


def test_converts_kafka_records_to_topic_message_schema(spark):
    messages = from_kafka_records(
        spark.createDataFrame(
            [(None, b"line", "events", 3, 8, START)], KAFKA_RECORD_SCHEMA
        )
    )
    assert messages.dtypes == frame(spark, "topic_messages", []).dtypes
    assert values(messages) == [(3, 8, START, b"line")]


def test_serializes_lines_as_keyless_utf8_records(spark):
    records = to_kafka_records(frame(spark, "log_lines", [{"line_text": "zoë"}]))
    assert (records.columns, values(records)) == (["value"], [("zoë".encode(),)])


def test_elasticsearch_options_set_document_id_and_bulk_limits(spark):
    options = open_index(spark, "elasticsearch://search:9200?es.net.ssl=true").options()
    assert options["es.net.ssl"] == "true"
    assert (options["es.nodes"], options["es.resource"]) == (
        "search:9200",
        "task_events_metrics",
    )
    assert options["es.mapping.id"] == "doc_id"
    assert (options["es.batch.size.entries"], options["es.batch.size.bytes"]) == (
        "1000",
        "1048576b",
    )

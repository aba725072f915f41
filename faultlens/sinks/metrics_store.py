"""Upsert sinks for metrics documents: a file-based table or a search index."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.clock import from_iso_string, utc_date
from faultlens.functions.wildcards import wildcard_to_regex
from faultlens.schemas import (
    DOCUMENT_COLUMNS,
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    METRICS_INDEX,
    TABLE_SCHEMAS,
)
from faultlens.sinks.table import COMMIT_NO, PartitionFilter, TableSpec
from faultlens.sources.files import Folder

# Size limits for a single bulk request to the search index.
MAX_BULK_DOCUMENTS = 1_000
MAX_BULK_BYTES = 1_048_576

# Documents that a job upserts into a single index.
DOCUMENTS_SPEC = TableSpec(
    f"{DOCUMENT_SCHEMA}, window_date date",
    key=DOCUMENT_KEY,
    partition_by=("window_date",),
    self_compacting=True,
)
# Writes to any index, versioned by write_id. They may arrive out of order.
METRIC_WRITES_SPEC = TableSpec(
    f"{TABLE_SCHEMAS['metric_writes']}, index_folder string, window_date date",
    key=("index_name", *DOCUMENT_KEY),
    newest_by="write_id",
    partition_by=("index_folder", "window_date"),
    self_compacting=True,
)

_ELASTICSEARCH_SCHEME = "elasticsearch://"
_ELASTICSEARCH_FORMAT = "org.elasticsearch.spark.sql"


def with_window_date(documents_df: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date of ``window_start``."""
    return documents_df.withColumn(
        "window_date", utc_date(from_iso_string("window_start"))
    )


def with_partition_columns(writes_df: DataFrame) -> DataFrame:
    """Add the ``METRIC_WRITES_SPEC`` partition columns. ``index_name`` is kept as partition values cannot be empty."""
    return with_window_date(writes_df.withColumn("index_folder", F.col("index_name")))


class DocumentSink(Protocol):
    """Storage interface used by the main job. Implement it to upsert into another table format."""

    def upsert(self, documents_df: DataFrame, label: str | None = None) -> bool:
        """Upsert by ``doc_id``. Return False if the batch was skipped, without being read, as a duplicate."""

    def documents(self, since: date | None = None) -> DataFrame:
        """Return the current documents, optionally only for windows starting on or after the UTC date ``since``."""


def open_index(
    spark: SparkSession, uri: str, index: str = METRICS_INDEX
) -> DocumentSink:
    """Open ``index`` at ``elasticsearch://host:port[,host:port][?option=value]``, or as a table under a folder path."""
    if uri.startswith(_ELASTICSEARCH_SCHEME):
        nodes, _, query = uri.removeprefix(_ELASTICSEARCH_SCHEME).partition("?")
        return ElasticsearchIndex(spark, nodes, index, dict(parse_qsl(query)))
    return MetricsTable(spark, uri, index)


class MetricsTable:
    """An index stored as a table at ``<root>/<index>``, partitioned by window date."""

    def __init__(self, spark: SparkSession, root: str, index: str = METRICS_INDEX):
        self.index = index
        self.table = DOCUMENTS_SPEC.at(spark, f"{root}/{index}")

    def upsert(self, documents_df: DataFrame, label: str | None = None) -> bool:
        return self.table.append(
            with_window_date(documents_df.select(*DOCUMENT_COLUMNS)), label
        )

    def documents(self, since: date | None = None) -> DataFrame:
        return self.table.read(partitions=_build_date_filter(since)).select(
            *DOCUMENT_COLUMNS
        )

    def writes(self, since: date | None = None) -> DataFrame:
        """Return all stored document versions, with ``index_name`` and an increasing ``write_id``."""
        metadata_cols = (
            F.col(COMMIT_NO).alias("write_id"),
            F.lit(self.index).alias("index_name"),
        )
        return self.table.history(_build_date_filter(since)).select(
            *metadata_cols, *DOCUMENT_COLUMNS
        )


def read_writes(
    spark: SparkSession, root: str, pattern: str = "*", since: date | None = None
) -> DataFrame:
    """Union the ``writes`` of tables under ``root`` whose names match ``pattern``. The result is empty if none do."""
    table_names = Folder(spark, root).names()
    if not table_names:
        raise FileNotFoundError(f"no metrics table below {root}")
    matching_names = [
        name for name in table_names if re.fullmatch(wildcard_to_regex(pattern), name)
    ]
    if not matching_names:
        return MetricsTable(spark, root, table_names[0]).writes(since=date.max).limit(0)
    return reduce(
        DataFrame.unionByName,
        (MetricsTable(spark, root, name).writes(since) for name in matching_names),
    )


def _build_date_filter(since: date | None) -> PartitionFilter:
    return (
        lambda partition: since is None or partition["window_date"] >= since.isoformat()
    )


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index. Requires the ``elasticsearch-spark`` connector on the classpath."""

    spark: SparkSession
    nodes: str
    index: str = METRICS_INDEX
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.mapping.id": "doc_id",
            # Read window bounds back as the original strings instead of parsing them as dates.
            "es.mapping.date.rich": "false",
            "es.batch.size.entries": str(MAX_BULK_DOCUMENTS),
            "es.batch.size.bytes": f"{MAX_BULK_BYTES}b",
            **self.extra_options,
        }

    def upsert(self, documents_df: DataFrame, label: str | None = None) -> bool:
        """Index documents by ID. This is idempotent, so ``label`` is ignored."""
        documents_df.write.format(_ELASTICSEARCH_FORMAT).options(**self.options()).mode(
            "append"
        ).save()
        return True

    def documents(self, since: date | None = None) -> DataFrame:
        df = (
            self.spark.read.format(_ELASTICSEARCH_FORMAT)
            .options(**self.options())
            .load()
            .select(*DOCUMENT_COLUMNS)
        )
        return (
            df
            if since is None
            else df.filter(F.col("window_start") >= since.isoformat())
        )

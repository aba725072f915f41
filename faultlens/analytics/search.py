"""Queries over the metrics indices. The current document is the write with the highest ``write_id`` per index and ID."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import from_iso_string, timestamp_or_now, to_iso_string
from faultlens.functions.wildcards import wildcard_to_regex
from faultlens.operators.latest import get_latest_per_key
from faultlens.schemas import (
    DOCUMENT_COLUMNS,
    DOCUMENT_KEY,
    MACHINE_JOB_KEY,
    METRICS_INDEX,
)

PAGE_SIZE = 10
ONE_HOUR = timedelta(hours=1)


def index_matches(pattern: str) -> Column:
    """Return a predicate matching ``index_name`` against ``pattern``, where ``*`` is the only wildcard."""
    index_name = F.col("index_name")
    literal_parts = pattern.split("*")
    if len(literal_parts) == 1:
        return index_name == pattern
    return index_name.startswith(literal_parts[0]) & index_name.rlike(
        rf"\A{wildcard_to_regex(pattern)}\z"
    )


def scan_indices(writes: DataFrame, pattern: str) -> DataFrame:
    """Return the current documents in all indices matching ``pattern``, with ``window_ts`` as the time field."""
    documents = get_latest_per_key(
        writes.filter(index_matches(pattern)),
        ["index_name", *DOCUMENT_KEY],
        ["write_id"],
    )
    return documents.select(
        "index_name",
        *DOCUMENT_COLUMNS,
        from_iso_string("window_start").alias("window_ts"),
    )


def get_current_documents(writes: DataFrame, index: str = METRICS_INDEX) -> DataFrame:
    """Return the current documents in one index. Filter on counts afterward to avoid returning superseded writes."""
    index_writes = writes.filter(F.col("index_name") == index)
    return get_latest_per_key(index_writes, DOCUMENT_KEY, ["write_id"]).select(
        *DOCUMENT_COLUMNS
    )


def get_current_counts(writes: DataFrame, index: str = METRICS_INDEX) -> DataFrame:
    """Like ``get_current_documents``, but prune ``doc_id`` and ``window_end`` so charts don't read or shuffle them."""
    index_writes = (
        writes.filter(F.col("index_name") == index)
        .select("write_id", *DOCUMENT_COLUMNS)
        .drop("doc_id", "window_end")
    )
    return get_latest_per_key(
        index_writes, ["window_start", *MACHINE_JOB_KEY], ["write_id"]
    ).drop("write_id")


def count_documents(writes: DataFrame) -> DataFrame:
    """Count current documents and total writes per index."""
    return writes.groupBy("index_name").agg(
        F.count_distinct("doc_id").alias("doc_count"), F.count("*").alias("write_count")
    )


def first_page(documents: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``size`` documents ordered by ``doc_id``."""
    return documents.orderBy("doc_id").limit(size)


def filter_recent_documents(
    documents: DataFrame,
    *conditions: Column,
    now: datetime | None = None,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Return documents whose window starts at or after ``now - lookback`` and that meet all ``conditions``.

    UTC ISO strings sort chronologically, so the bound is compared as a string to allow Parquet predicate pushdown.
    """
    recent = documents.filter(
        F.col("window_start") >= to_iso_string(timestamp_or_now(now) - F.lit(lookback))
    )
    return reduce(DataFrame.where, conditions, recent)


def get_top_failing_windows(
    documents: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = ONE_HOUR,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the recent documents with the highest nonzero failure rates, breaking ties by ascending ``doc_id``."""
    failing = filter_recent_documents(
        documents, F.col("fail_rate") > 0, now=now, lookback=lookback
    )
    return failing.orderBy(F.desc("fail_rate"), "doc_id").limit(size)

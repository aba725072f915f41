"""User-defined charts and searches over data views: the current documents of all indices matching a pattern."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.analytics.search import scan_indices
from faultlens.functions.clock import floor_timestamp, to_iso_string, to_unix_micros
from faultlens.operators.ordered import with_ordered_scans, sum_before
from faultlens.schemas import DOCUMENT_COLUMNS, DOCUMENT_LAYOUT, MACHINE_JOB_KEY
from faultlens.session import materialize

TIME_FIELDS = ("window_start", "window_end")
NUMBER_FIELDS = tuple(field.name for field in DOCUMENT_LAYOUT if field.type != "string")
COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
BREAKDOWNS = {
    "none": (),
    "machine": ("machine_id",),
    "job": ("job_id",),
    "both": MACHINE_JOB_KEY,
}
AGGREGATES = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}


def _validate_choice(kind: str, name: str, choices: Collection[str]) -> None:
    if name not in choices:
        raise ValueError(f"unknown {kind} {name!r}; choose from {', '.join(choices)}")


@dataclass(frozen=True)
class Condition:
    """A filter condition on a numeric or time field of the documents."""

    field: str
    comparison: str
    value: float | datetime

    def __post_init__(self) -> None:
        _validate_choice("field", self.field, (*TIME_FIELDS, *NUMBER_FIELDS))
        _validate_choice("comparison", self.comparison, COMPARISONS)
        if isinstance(self.value, datetime) != (self.field in TIME_FIELDS):
            raise ValueError(f"{self.field} cannot be compared with {self.value!r}")

    def holds(self) -> Column:
        """Build the predicate. Times are compared as UTC strings, which sort chronologically and allow Parquet pushdown."""
        bound = F.lit(self.value)
        if self.field in TIME_FIELDS:
            milliseconds, remainder_us = divmod(to_unix_micros(self.value), 1_000)
            # For sub-millisecond bounds, a suffix makes the string sort between this millisecond and the next.
            bound = F.concat(
                to_iso_string(F.timestamp_millis(F.lit(milliseconds))),
                F.lit("+" if remainder_us else ""),
            )
        return COMPARISONS[self.comparison](F.col(self.field), bound)


@dataclass(frozen=True)
class Chart:
    """A time series chart that aggregates ``field`` in buckets of ``width``, split into series by ``breakdown``."""

    name: str
    pattern: str
    width: timedelta
    aggregate: str = "mean"
    field: str = "fail_rate"
    breakdown: str = "none"
    conditions: Sequence[Condition] = ()

    def __post_init__(self) -> None:
        _validate_choice("aggregate", self.aggregate, AGGREGATES)
        _validate_choice("field", self.field, NUMBER_FIELDS)
        _validate_choice("breakdown", self.breakdown, BREAKDOWNS)
        if self.width <= timedelta(0):
            raise ValueError("the width of a bucket must be positive")

    def compute(self, writes: DataFrame) -> DataFrame:
        """Return one row per non-empty bucket and series. ID columns outside the breakdown are null."""
        series_keys = BREAKDOWNS[self.breakdown]
        bucket = floor_timestamp(
            "window_ts", self.width // timedelta(microseconds=1)
        ).alias("bucket_start")
        id_columns = (
            F.when(F.lit(key in series_keys), F.col(key)).alias(key)
            for key in MACHINE_JOB_KEY
        )
        grouped = _build_view(writes, self.pattern, self.conditions).groupBy(
            bucket, *id_columns
        )
        return grouped.agg(
            F.count("*").alias("doc_count"),
            F.count_distinct("index_name").alias("index_count"),
            AGGREGATES[self.aggregate](self.field).cast("double").alias("metric_value"),
        ).select(F.lit(self.name).alias("chart_name"), "*")


@dataclass(frozen=True)
class Search:
    """A search for documents matching all ``conditions``, sorted by one field."""

    name: str
    pattern: str
    conditions: Sequence[Condition]
    sort_by: str
    descending: bool = False

    def __post_init__(self) -> None:
        _validate_choice("field", self.sort_by, (*TIME_FIELDS, *NUMBER_FIELDS))

    def compute(self, writes: DataFrame) -> DataFrame:
        """Return all hits with ``rank_no`` and ``total_hits``, breaking ties by ascending index name, then ``doc_id``.

        Ranking is distributed across sort key ranges, so it scales to any number of hits.
        """
        sort_key = F.col(self.sort_by)
        sort_key = (
            F.unix_micros(sort_key.cast("timestamp"))
            if self.sort_by in TIME_FIELDS
            else sort_key
        )
        if self.descending:
            sort_key = (
                -sort_key if self.sort_by == "fail_rate" else F.bitwise_not(sort_key)
            )
        hits = materialize(
            _build_view(writes, self.pattern, self.conditions).withColumn(
                "sort_key", sort_key
            )
        )
        ranked = with_ordered_scans(
            hits, [], ["sort_key", "index_name", "doc_id"], ahead=sum_before(F.lit(1))
        )
        return ranked.select(
            F.lit(self.name).alias("search_name"),
            (F.col("ahead") + 1).alias("rank_no"),
            F.lit(hits.count()).cast("bigint").alias("total_hits"),
            "index_name",
            *DOCUMENT_COLUMNS,
        )


def compute_all(
    writes: DataFrame, requests: Sequence[Chart] | Sequence[Search]
) -> DataFrame:
    """Compute multiple charts or multiple searches and union the results."""
    return reduce(DataFrame.union, (request.compute(writes) for request in requests))


def _build_view(
    writes: DataFrame, pattern: str, conditions: Sequence[Condition]
) -> DataFrame:
    return reduce(
        DataFrame.where,
        (condition.holds() for condition in conditions),
        scan_indices(writes, pattern),
    )

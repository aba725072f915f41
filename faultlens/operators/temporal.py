"""Temporal joins that avoid a per-key Cartesian product.

A range join compares every pair of rows that share a key. Here both sides are unioned into one timeline per
key instead, and results are computed with window functions. The cost is one sort of both inputs, and hot
keys are split by ``OrderedGroups``.

Every input must have non-null key columns, ``time_us`` and ``seq``, the tiebreaker for equal timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.clock import floor_to
from faultlens.operators.ordered import WindowScan, OrderedGroups, max_after, max_before

_ORDER = ("time_us", "_side", "seq")


def timeline_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    others_first: bool = True,
    spread_like: DataFrame | None = None,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan to ``left``, evaluated over the ``right`` rows with the same key.

    With ``last_before`` or ``first_after`` this is an as-of join; with ``sum_before``, a running total.
    On equal timestamps, ``right`` rows sort before ``left`` rows if ``others_first``, and after them otherwise.

    Detecting hot keys requires an extra read of both inputs. If that is expensive, pass ``spread_like``: a cheap
    DataFrame with a similar distribution of keys and timestamps.
    """
    left_side = int(others_first)
    right_values = right.select(
        *keys,
        "time_us",
        "seq",
        *(spec.column.alias(name) for name, spec in scans.items()),
    )
    timeline = left.withColumn("_side", F.lit(left_side)).unionByName(
        right_values.withColumn("_side", F.lit(1 - left_side)), allowMissingColumns=True
    )
    to_sample = (
        timeline
        if spread_like is None
        else spread_like.withColumn("_side", F.pmod(F.hash("seq"), F.lit(2)))
    )
    groups = OrderedGroups.measure(to_sample, keys, _ORDER)
    annotated = groups.annotate(
        timeline, **{name: spec.at(name) for name, spec in scans.items()}
    )
    return annotated.filter(F.col("_side") == left_side).drop("_side")


def trailing_max(
    df: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookback_us: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` of the samples in ``[time_us - lookback_us, time_us]``.

    Time is bucketed into blocks of ``lookback_us``, so each window covers the end of one block and the start of
    the next. Each sample is emitted twice: in its own block at its timestamp, and in the next block at its expiry.
    A row then needs only the maximum of the samples already seen and of those not yet expired in its own block.
    Samples with the same key and timestamp are aggregated first, so they do not need a ``seq``.
    """
    time = F.col("time_us")
    null_value = F.lit(None).cast(samples.schema[value_col].dataType)
    block = floor_to(time, lookback_us)
    samples = samples.withColumn("seq", F.lit(0).cast("bigint"))
    aggregated = samples.groupBy(*keys, "time_us", "seq").agg(
        F.max(value_col).alias(value_col)
    )
    entries = aggregated.select(
        *keys,
        "seq",
        F.stack(
            F.lit(2),
            *(block, time, F.col(value_col), null_value),
            *(
                block + lookback_us,
                time + lookback_us + 1,
                null_value,
                F.col(value_col),
            ),
        ).alias("_block", "time_us", "_appears", "_expires"),
    )
    joined = timeline_join(
        df.withColumn("_block", block),
        entries,
        [*keys, "_block"],
        spread_like=df.unionByName(samples, allowMissingColumns=True).withColumn(
            "_block", block
        ),
        _appeared=max_before("_appears"),
        _unexpired=max_after("_expires"),
    )
    return joined.select(
        *df.columns, F.greatest("_appeared", "_unexpired").alias(output_col)
    )
